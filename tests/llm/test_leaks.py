"""Benchmark leaks against a word-by-word search over small made-up texts."""

import random
import re

import pytest

from engagekit.llm import leaks

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = {n: n + 32 for n in range(65, 91)}


def searched(text, items, window):
    """Numbers of all words inside a window and the items they come from, by comparing every place."""
    words = WORD.findall(text.translate(FOLD))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall((item_text or "").translate(FOLD))
        length = min(window, len(own))
        runs = [own[k:k + length] for k in range(len(own) - length + 1)] if own else []
        for start in range(len(words) - length + 1) if own else ():
            if words[start:start + length] in runs:
                hit |= set(range(start, start + length))
                found.add(item)
    return sorted(hit), sorted(str(item) for item in found if item is not None)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    words = ["the", "Cat", "ÉTÉ", "été", "x1", "naïve", "語", "no"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(n, text(rng.choice([0, 2, 5, 6, 9]))) for n in range(25)] + [(3, "the cat"), (None, "no no no the"), (99, None), (10, "!?")]
    docs = [(n, text(rng.randint(0, 60))) for n in range(60)] + [(n + 100, "»" + text(3) + items[n][1] + "!") for n in range(12)]
    docs += [(200, None), (201, ""), (None, items[1][1] * 3), (5, text(4)), docs[7], (202, "word " * 300 + items[2][1] + " end" * 99)]
    doc_rows = [(*doc, "run", "words") for doc in docs]
    return (docs, items, spark.createDataFrame(doc_rows, "doc_id long, text string, run string, words string").repartition(4),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("sent", [0, 500_000])
def test_hits_match_search(tables, monkeypatch, sent):
    monkeypatch.setattr(leaks, "SENT_WINDOWS", sent)
    monkeypatch.setattr(leaks, "PIECE", 16)
    docs, items, df, benchmark = tables
    got = sorted(((r.doc_id or -1, r.n_words, r.hit_words or [], r.items or [])
                  for r in leaks.leak_report(df, benchmark, window=5).collect()))
    want = sorted((doc or -1, len(WORD.findall(text or "")), *searched(text or "", items, 5)) for doc, text in docs)
    assert got == want


def test_passages_are_cut_and_everything_else_stays(tables):
    docs, items, df, benchmark = tables
    got = sorted(((r.doc_id or -1, r.text, r.run, r.words) for r in leaks.remove_leaks(df, benchmark, window=5).collect()), key=str)
    want = []
    for doc, text in docs:
        hit = set(searched(text or "", items, 5)[0])
        spans = [m.span() for m in WORD.finditer(text or "")]
        out = "".join(c for n, c in enumerate(text or "") if not any(
            a <= n < b and k in hit or k in hit and k + 1 in hit and b <= n < spans[k + 1][0] for k, (a, b) in enumerate(spans)))
        want.append((doc or -1, out if hit else text, "run", "words"))
    assert got == sorted(want, key=str)
    whole = {r.doc_id for r in leaks.remove_leaks(df, benchmark, whole=True, window=5).collect()}
    assert whole == {doc for doc, text in docs if not searched(text or "", items, 5)[0]}


def test_empty_tables(spark, tables):
    docs, _, df, benchmark = tables
    assert leaks.leak_report(df, benchmark.limit(0)).where("hit_words IS NOT NULL").count() == 0
    assert leaks.leak_report(df.limit(0), benchmark).count() == 0
    assert leaks.remove_leaks(df, benchmark.limit(0)).count() == len(docs)
