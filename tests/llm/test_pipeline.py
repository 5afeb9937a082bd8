"""The corpus pipeline on made-up documents, stage by stage against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import corpus_pipeline

from test_corpus_operators import tokenizer


SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "_id long, _sha string, _copy int, _times string, id string, row string, key int")


def write_tables(spark, folder, docs):
    """Documents with columns named like those a stage may add, and labels for two thirds of them."""
    rows = [(k, text, "en", source, 0, k and -k, "sha", 7, "times", "id", "row", 3) for k, text, source in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int("blarg" in (text or ""))) for k, text, _ in docs if k and k % 3]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def stages(spark, folder):
    """What each stage returns for the stored result of the one before."""
    before = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, before, folder).write.parquet(f"{folder}/{number}")
        after = spark.read.parquet(f"{folder}/{number}")
        yield name, before, after
        before = after


def test_every_stage_keeps_what_it_should(spark, tmp_path):
    """Invented words; the toxic ones hold an invented insult."""
    from engagekit.llm import mixing, simhash
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(240)]
    made[::8] = [f"{text} blarg{rng.choice(words)} blarg" for text in made[::8]]
    made[100:110] = [made[99].replace(" ", "\n", 2)] * 10
    long = " ".join(rng.choices(words, k=900))
    made += [long, long + " end", "", None, None, " \n", made[51], made[52] + "!"]
    docs = [(k, text, rng.choice(["a", "b", None])) for k, text in enumerate(made)]
    docs += [(3, made[30], "a"), (None, made[31] + " only here", "b"), docs[17], docs[17]]
    write_tables(spark, tmp_path, docs)
    kept = {}
    for name, before, after in stages(spark, str(tmp_path)):
        given, kept[name] = before.collect(), after.collect()
        if name != "packing":
            assert after.columns == before.columns and set(kept[name]) <= set(given), name
        texts = Counter((r.doc_id, r.text) for r in kept[name]) if name != "packing" else None
        if name == "toxicity":
            assert texts == Counter((k, text) for k, text, _ in docs if "blarg" not in (text or ""))
        elif name == "exact dedup":
            first = defaultdict(list)
            for r in given:
                first[re.sub(r"[\x20\x09-\x0d]+", " ", r.text or "")].append((r.doc_id is None, r.doc_id))
            assert sorted((r.doc_id is None, r.doc_id) for r in kept[name]) == sorted(map(min, first.values()))
        elif name == "near dedup":
            prints = {(r.doc_id is None, r.doc_id, r.text): simhash.majority_bits(
                np.array(hashes := simhash.shingle_hashes((r.text or "").encode(), 3), np.uint64), np.array([len(hashes)]))[0] for r in given}
            left, groups = set(prints), []
            while left:
                todo = [left.pop()]
                groups.append(list(todo))
                while todo:
                    one = prints[todo.pop()]
                    near = {k for k in left if int(one ^ prints[k]).bit_count() <= 2}
                    left -= near
                    todo += near
                    groups[-1] += near
            assert sorted((r.doc_id is None, r.doc_id) for r in kept[name]) == sorted(min(g, key=lambda k: k[:2])[:2] for g in groups)
            assert len(kept[name]) < len(given)
        elif name == "mixing":
            size = lambda text: len((text or "").split())
            taken = {r.doc_id: r for r in mixing.mix_documents(before).collect()}
            want = {k: r.copies + (r.size <= 2 * r.part) for k, r in taken.items() if r.size and r.copies + (r.size <= 2 * r.part)}
            assert {k: n for (k, _), n in texts.items()} == want
            total, most = sum(size(r.text) for r in given), max(size(r.text) for r in given)
            assert abs(sum(size(r.text) for r in kept[name]) - 1.5 * total) <= 3 * most + 3
        else:
            from tokenizers import Tokenizer
            count = Tokenizer.from_file(tokenizer()).encode
            assert sum(r.length for r in kept[name]) == sum(len(count(r.text, add_special_tokens=False).ids) + 1 for r in given)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == after.columns and packed.agg({"length": "sum"}).first()[0] == sum(r.length for r in kept["packing"])


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
