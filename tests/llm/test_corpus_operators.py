"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from engagekit.llm import (exact_dedup, fingerprints, languages, mixing, packing, repeats, simhash, tokens,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def texts(seed=3, n=60):
    """Invented texts with copies, near copies, shared passages, empty, null and very long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(n)]
    passage = " ".join(rng.choice(words) for _ in range(25))
    made[5] = made[4]
    made[6] = made[4].replace(" ", "\n\t ", 3)
    made[9] = passage + made[9]
    made[11] = made[11] + passage + made[12][:70]
    made[13:16] = [made[20] + f" {k}" for k in range(3)]
    return [*made, None, "", "", " \n ", "ß", "a" * 3000, "word " * 2500, "<|endoftext|> x  y\n\n z ", "é" * 49 + "é1"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 7 % 101, text, "en", None if k % 5 == 0 else f"s{k % 3}", 0, "clash", "clash")
            for k, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def given(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_exact_groups_match_brute_force(docs):
    plain = {k: re.sub(r"[\x20\x09-\x0d]+", " ", t) for k, t in given(docs).items()}
    groups = defaultdict(list)
    for k, t in plain.items():
        groups[t].append(k)
    for hash_text in (exact_dedup.content_hash, lambda text: text.substr(1, 1).cast("binary")):  # the second collides
        got = by_id(exact_dedup.duplicate_groups(docs, hash_text=hash_text))
        assert got.keys() == plain.keys()
        for k, row in got.items():
            members = groups[plain[k]]
            assert (row.keep_id, row.group_size, row.kept) == (min(members), len(members), k == min(members))
            assert row.text_sha256 == hashlib.sha256(plain[k].encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_simhash_links_match_all_pairs(spark, docs):
    got = by_id(simhash.near_duplicates(docs))
    prints = {k: int(row.fingerprint, 16) for k, row in got.items()}
    for k, text in given(docs).items():
        hashes = simhash.shingle_hashes(text.encode(), 3)
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert prints[k] == want
    component = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    assert {k: row.component_id for k, row in got.items()} == component
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(component.values()) and kept.columns == docs.columns


def test_simhash_full_blocks_keep_every_link(spark):
    """A crowd of fingerprints that differ in a few low bits, more than are compared pair by pair."""
    values = {(0xABCD << 48) | (1 << a) | (1 << b) for a in range(14) for b in range(14)} | {5, 6, 1 << 40}
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    from engagekit.llm.components import smallest_reachable
    rows = smallest_reachable(simhash.close_links(prints)).collect()
    groups = defaultdict(set)
    for row in rows:
        groups[row.component].add(row.node % (1 << 64))
    want = defaultdict(set)
    left = set(values)
    while left:
        todo = [left.pop()]
        seen = set(todo)
        while todo:
            near = {v for v in left if (v ^ todo[-1]).bit_count() <= 2}
            todo.pop()
            left -= near
            seen |= near
            todo += near
        want[min(seen)] = seen
    assert sorted(map(sorted, groups.values())) == sorted(sorted(s) for s in want.values() if len(s) > 1)


def test_repeats_match_brute_force(docs):
    got, seen, length = by_id(repeats.cut_repeats(docs)), set(), 50
    for k, text in sorted(given(docs).items()):
        raw = text.encode()
        gone, own = bytearray(len(raw)), set()
        for at in range(len(raw) - length + 1):
            piece = raw[at:at + length]
            own.add(piece)
            if piece in seen:
                gone[at:at + length] = b"\1" * length
        seen |= own
        assert got[k].kept == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(s.length for s in got[k].spans) == sum(gone) and got[k].n_bytes == len(raw)


def test_fingerprints_ignore_order_and_update(spark):
    one, other = "first line here\nsecond line there", "second line there\nfirst line here"
    rows = spark.createDataFrame([(one, other, "first line here", "second line there", None)], "a string, b string, c string, d string, e string")
    f = fingerprints.fingerprint
    row = rows.select(f("a").alias("a"), f("b").alias("b"), f("e").alias("e"), fingerprints.merged(f("c"), f("d")).alias("sum"),
                      fingerprints.removed(f("a"), f("c")).alias("rest"), f("d").alias("d"),
                      fingerprints.likeness(f("a"), f("c")).alias("half"), fingerprints.likeness(f("a"), f("b")).alias("same")).first()
    assert row.a == row.b == row["sum"] and row.rest == row.d and row.a != row.e
    assert row.same == 1 and 0.3 < row.half < 1


def test_fingerprints_of_very_repetitive_texts(spark):
    pair = spark.createDataFrame([("word " * 40_000, "word " * 20_000)], "one string, other string")
    near = pair.select(fingerprints.likeness(fingerprints.fingerprint("one"), fingerprints.fingerprint("other"))).first()[0]
    assert abs(near - 0.8) < 0.01


def tokenizer(name="byte_bpe_50k.json"):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_path(name)


def test_plain_texts_are_encoded_in_one_call():
    """Made-up texts with runs of white space; no word of theirs is looked up on its own."""
    from tokenizers import Tokenizer
    encoder, library = tokens.TextEncoder(tokenizer()), Tokenizer.from_file(tokenizer())
    for text in ("It's  two\n\n words \n here ", " \t a1!? \u00e9\u00e8 \u3000x", "we'll   ", "\n", "a" * 300 + " b\r\n c"):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert not encoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_are_the_library_s(docs, name):
    path = tokenizer(name)
    if name.endswith(".model"):
        import sentencepiece
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        encode = lambda text: library.encode(text, add_special_tokens=False).ids
    got = by_id(tokens.count_tokens(docs, path))
    assert {k: row.n_tokens for k, row in got.items()} == {k: len(encode(t)) for k, t in given(docs).items()}


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer())
    pieces = packing.pack_documents(docs, tokenizer(), window=64).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        found[p.doc_id][p.start] = p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
    for k, text in given(docs).items():
        whole = b"".join(ids for _, ids in sorted(found[k].items()))
        assert np.frombuffer(whole, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= sum(p.length for p in pieces) / 64 + 9  # one open sequence per shard


def test_packing_leaves_little_room_at_any_partition_count(spark):
    """Made-up texts, packed with far more partitions than there are windows."""
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, " ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 90)))) for k in range(1500)],
                                 "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        pieces = packing.pack_documents(docs, tokenizer(), window=128, keep_ids=False).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert pieces.length.sum() >= 0.98 * 128 * pieces.sequence_id.nunique()


def test_packing_finds_neighbours_beyond_a_block(spark, monkeypatch):
    """Invented texts on 300 subjects, two each; most of the words of a text are its subject's."""
    monkeypatch.setattr(packing, "INDEX_ROWS", 40)
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(1500)]
    subjects = [rng.sample(words, 12) for _ in range(300)]
    rows = [(k, " ".join(rng.sample(subjects[k % 300], 9) + rng.sample(words, 3))) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokenizer(), window=128, keep_ids=False).collect()
    windows = defaultdict(set)
    for p in pieces:
        windows[p.doc_id].add(p.sequence_id)
    terms = [set(text.split()) for _, text in rows]
    best = [max((j for j in range(600) if j != k), key=lambda j: len(terms[k] & terms[j])) for k in range(600)]
    found = sum(bool(windows[k] & windows[j]) for k, j in enumerate(best)) / 600
    assert found >= 0.5, found


def test_packing_matches_long_documents_by_all_their_words(spark):
    """Invented texts of over one window; the two on a subject end in the same words as all others."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(1500)]
    subjects = [rng.sample(words, 30) for _ in range(100)]
    rows = [(k, " ".join(rng.sample(subjects[k % 100], 25)) + " and so on" * 8) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokenizer(), window=64, keep_ids=False).collect()
    windows = defaultdict(set)
    for p in pieces:
        windows[p.doc_id].add(p.sequence_id)
    assert sum(bool(windows[k] & windows[k + 100]) for k in range(100)) >= 50


def test_mix_meets_targets(docs):
    rows = mixing.mix_documents(docs.select("doc_id", "text", "source")).collect()
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0d]+", t)) for k, t in given(docs).items()}
    assert all(r.size == sizes[r.doc_id] and r.taken <= 2 * r.size and r.taken == r.copies * r.size + r.part for r in rows)
    taken, held, aim = defaultdict(int), {}, {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        held[source[r.doc_id]], aim[source[r.doc_id]] = r.source_size, r.target
    assert all(abs(taken[s] - aim[s]) <= 1 for s in taken)
    weight = dict(zip(sorted(held, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    free, wanted, target = set(held), 1.5 * sum(held.values()), {}
    while True:
        unit = (wanted - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 2 * held[s]}
        if not full:
            break
        target |= {s: 2 * held[s] for s in full}
        free -= full
    target |= {s: weight[s] * unit for s in free}
    assert aim == pytest.approx(target)
    again = mixing.mix_documents(docs.select("doc_id", "text", "source").repartition(3)).collect()
    assert sorted(rows) == sorted(again)


def test_word_posteriors_equal_plain_forward_backward():
    rng = np.random.default_rng(1)
    sizes, change = np.array([1, 70, 32, 33]), rng.normal(size=(3, 3))
    emission = rng.normal(size=(sizes.sum(), 3))
    got, at = languages.word_posteriors(emission, sizes, change), 0
    for n in sizes:
        ahead, behind = languages._chain(np.exp(emission[None, at:at + n]), np.exp(change))
        want = (ahead * behind)[0]
        assert np.allclose(got[at:at + n], want / want.sum(1, keepdims=True))
        at += n


def test_languages_on_held_out_and_mixed_texts(spark):
    """Invented languages: one of short vowel-rich words, one of long consonant-rich words."""
    rng = random.Random(5)
    word = {"aa": lambda: "".join(rng.choice("bdlm") + rng.choice("aeiou") for _ in range(2)),
            "zz": lambda: "".join(rng.choice("krstz") for _ in range(4)) + "en"}
    rows = [(k, " ".join(word[lang]() for _ in range(40)), lang) for k in range(80) for lang in [("aa", "zz")[k % 2]]]
    mixed = " ".join([word["aa"]() for _ in range(30)] + [word["zz"]() for _ in range(20)])
    odd = [(900, None, "aa"), (901, "12 !", "zz"), (902, mixed, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = by_id(languages.label_texts(docs, languages.fit(docs)))
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert [(s.lang, s.words) for s in got[902].spans] == [("aa", 30), ("zz", 20)]


def test_languages_learn_from_short_texts(spark):
    """Invented languages; one has only texts of a single word, one only of three."""
    rng = random.Random(5)
    letters = {"aa": ("abcde", 20), "bb": ("fghij", 1), "cc": ("klmno", 3)}
    rows = [(k, " ".join("".join(rng.choices(letters[lang][0], k=5)) for _ in range(letters[lang][1])), lang)
            for k, lang in enumerate(sorted(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(languages.label_texts(docs, languages.fit(docs)))
    assert {k: row.lang_pred for k, row in got.items()} == {k: lang for k, _, lang in rows}


def test_languages_read_long_runs_whole_and_only_letters(spark):
    """Invented languages without spaces; they differ only in the middle of their sentences."""
    rng = random.Random(9)
    middle = {"aa": "bcdfg", "bb": "hjklm"}
    text = lambda lang: "".join(rng.choices("xyz", k=40) + rng.choices(middle[lang], k=60) + rng.choices("xyz", k=40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(900, "½ ² ① Ⅷ 12 ٣", None), (901, "ª", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = by_id(languages.label_texts(docs, languages.fit(docs)))
    assert {k: got[k].lang_pred for k, *_ in rows} == {k: lang for k, _, lang in rows}
    assert got[900].lang_pred == "und" and got[901].lang_pred != "und"


def test_toxicity_learns_words_and_reads_clauses(spark):
    """Invented insults in invented texts; none of it is real."""
    rng = random.Random(2)
    plain = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(200)]
    def text(k):
        words = [rng.choice(plain) for _ in range(30)]
        return " ".join([*words, f"blarg{rng.choice(plain)}"] if k % 4 == 0 else words)
    rows = [(k, text(k), int(k % 4 == 0)) for k in range(400)] + [(1000, None, None), (1001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = by_id(docs.select("doc_id", toxicity.toxicity_score(docs.text, *toxicity.fit(docs, docs)).alias("score")))
    assert all((got[k].score >= toxicity.THRESHOLD) == bool(toxic) for k, _, toxic in rows if toxic is not None)
    kept = toxicity.reject_toxic(docs, docs)
    assert {r.doc_id for r in kept.collect()} == {k for k, _, toxic in rows if not toxic}
    classes = toxicity.WordClasses({})
    told = {m for t in ("You idiot!", "He is not an idiot.", "She said: idiot.", "I will kill you.")
            for m, v in zip(toxicity.MATCHES, toxicity.text_features(t, classes)) if v}
    assert told == {("insult", True, False, False), ("insult", True, True, False), ("insult", True, False, True), ("threat", True, False, False)}


def test_toxicity_grammar_equals_its_transducers_run_one_by_one():
    rng = random.Random(3)
    steps = (toxicity._insult, toxicity._threat, toxicity._target, toxicity._negation, toxicity._report)
    for _ in range(200):
        together, alone = (0,) * 5, [0] * 5
        for kind in rng.choices("ihtnre.", k=40):
            together, said = toxicity.GRAMMAR[together, kind]
            alone, outputs = zip(*(step(state, kind) for step, state in zip(steps, alone)))
            assert said == {output for output in outputs if output}


@pytest.mark.parametrize("text,match", [
    ("Idiot, he said.", ("insult", False, False, True)), ("Idiot. He said no.", ("insult", False, False, False)),
    ("Ich töte dich nicht!", ("threat", True, True, False)), ("Ich töte dich. Nicht heute.", ("threat", True, False, False)),
    ("Idiot, not a friend.", ("insult", False, False, False))])
def test_toxicity_reads_what_follows_in_the_clause(text, match):
    """Made-up sentences."""
    values = toxicity.text_features(text, toxicity.WordClasses({}))
    assert [m for m, value in zip(toxicity.MATCHES, values) if value] == [match]


def test_toxicity_scores_keep_their_meaning_in_a_sample(spark, monkeypatch):
    """Invented texts, a tenth toxic; a mild insult stands in most toxic and in some clean ones."""
    rng = random.Random(4)
    def text(toxic):
        words = [rng.choice("abcdefgh") * 3 for _ in range(20)]
        return " ".join([*words, "idiot"] if rng.random() < (0.7 if toxic else 0.1) else words)
    rows = [(k, text(k % 10 == 0), int(k % 10 == 0)) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    def scores():
        scored = docs.select("doc_id", toxicity.toxicity_score(docs.text, *toxicity.fit(docs, docs)).alias("score"))
        return np.array([row.score for row in scored.orderBy("doc_id").collect()])
    whole = scores()
    monkeypatch.setattr(toxicity, "MOST_TOXIC", 300)
    monkeypatch.setattr(toxicity, "MOST_CLEAN", 600)
    assert abs(whole.mean() - 0.1) < 0.02
    assert np.abs(scores() - whole).max() < 0.1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer()
    results = [exact_dedup.duplicate_groups(none), simhash.near_duplicates(none), repeats.cut_repeats(none), tokens.count_tokens(none, path),
               packing.pack_documents(none, path), mixing.mix_documents(none.drop("size")), languages.label_texts(none, languages.fit(none)),
               toxicity.reject_toxic(none, spark.createDataFrame([], "doc_id long, toxic int"))]
    assert [df.count() for df in results] == [0] * len(results)


def test_single_spaced_texts_are_encoded_without_looking_ahead(monkeypatch):
    """Invented texts: the library's ids, also where only the simpler pattern can have split them."""
    rng, path = random.Random(4), tokens.tokenizer_path("byte_bpe_50k.json")
    signs = ["a", "Bc", "é", "1", "²", "'s", "'ll", "!", "…", "中", "́", " ", "\n", "\t", " ", "　", "\x1c", "​"]
    made = ["".join(rng.choices(signs, k=12)) for _ in range(2000)]
    full = tokens.TextEncoder(path)
    assert all(full.fast(text) == full.whole(text) for text in made)
    monkeypatch.setattr(tokens, "BYTE_LEVEL_PATTERN", "nothing like a text")
    single = [text for text in made if not re.search(r"\s\s", text)]
    simple = tokens.TextEncoder(path)
    assert len(single) > 100 and all(simple.fast(text) == full.whole(text) for text in single)


def test_telling_terms_are_those_of_a_full_sort():
    weights = np.random.default_rng(5).integers(0, 40, 500) / 8.0
    for n in (1, packing.TERMS, packing.TERMS + 1, 500):
        order = np.argsort(-weights[:n], kind="stable")[:packing.TERMS]
        order = order[weights[order] > 0]
        terms, _ = packing.telling(np.arange(n), weights[:n])
        assert np.frombuffer(terms, np.uint32).tolist() == order.tolist()
