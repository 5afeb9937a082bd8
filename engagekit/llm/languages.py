"""Language of texts, word by word, with a linear-chain conditional random field.

Each word gives features (letters at its ends, letter pairs and triples, the word itself, membership in a
language's frequent words), and learned transitions make neighbouring words agree unless the letters say
otherwise. Forward-backward over the whole text gives every word's language probabilities, so texts that
switch language are labelled in spans; a text's language is the one with the largest mean probability.

The model is fitted on passages of a bounded sample of labelled texts (``TRAINING_TEXTS`` per language),
joined at random into sequences that switch language. Scoring shuffles nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tokens import by_bytes

#: Labelled texts per language that a model is fitted on at most, and the passages taken from each.
TRAINING_TEXTS, PASSAGES, PASSAGE_WORDS = 600, 8, 10
SEQUENCE_PASSAGES, BATCH, STEPS = 4, 48, 500
FREQUENT_WORDS = 150
FEATURES, LETTERS = 1 << 17, 24
KEPT_WORDS = 400_000
BLOCK = 32  # words whose transitions are multiplied together
SLICE_BYTES = 2 << 20

RUNS = re.compile(rf"[^\W\d_]{{1,{LETTERS}}}").findall
MIX = np.uint32(0x9E3779B1)


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; where words are not set apart, pieces of at most ``LETTERS`` of them."""
    found = RUNS(text := text.lower())
    if found and not "".join(found).isalpha():  # ½ and Ⅷ count as parts of words, but are no letters
        found = RUNS("".join(" " if c.isalnum() and not c.isalpha() else c for c in text))
    return found


def word_features(words: list[str], frequent: dict[str, int]) -> np.ndarray:
    """Feature numbers of each word of at most ``LETTERS`` letters, shape (words, n); 0 stands for none."""
    codes = np.frombuffer("".join(w.ljust(LETTERS, "\0") for w in words).encode("utf-32-le"), np.uint32)
    codes = codes.reshape(-1, LETTERS)
    size = np.fromiter(map(len, words), np.int64, len(words))
    padded = np.pad(codes, ((0, 0), (1, 1)))
    padded[:, 0] = 1
    padded[np.arange(len(words)), size + 1] = 2  # marks both ends
    inside = np.arange(LETTERS + 2) <= size[:, None] + 1

    def grams(n: int) -> np.ndarray:
        width = LETTERS + 3 - n
        mixed = np.full((len(words), width), n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ padded[:, k:k + width]) * MIX
            mixed ^= mixed >> np.uint32(15)
        return np.where(inside[:, n - 1:], mixed % np.uint32(FEATURES - 64) + np.uint32(64), 0)

    whole = np.zeros(len(words), np.uint32)
    for k in range(LETTERS):
        whole = (whole ^ codes[:, k]) * MIX
        whole ^= whole >> np.uint32(13)
    whole = whole % np.uint32(FEATURES - 64) + np.uint32(64)
    known = np.array([frequent.get(w, 0) for w in words], np.uint32)
    return np.hstack([grams(2), grams(3), grams(4), whole[:, None], known[:, None]]).astype(np.int64)


@dataclass
class Model:
    languages: list[str]
    frequent: dict[str, int]
    weights: np.ndarray      # (FEATURES, languages)
    transitions: np.ndarray  # (languages, languages), log scale


def _chain(p: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of equally long sequences ``p`` (n, steps, languages)."""
    ahead, behind = np.empty_like(p), np.empty_like(p)
    state = np.full((len(p), p.shape[2]), 1 / p.shape[2])
    for t in range(p.shape[1]):
        state = state @ a * p[:, t]
        state /= state.sum(1, keepdims=True)
        ahead[:, t] = state
    state = np.ones_like(state)
    for t in reversed(range(p.shape[1])):
        behind[:, t] = state
        state = (p[:, t] * state) @ a.T
        state /= state.sum(1, keepdims=True)
    return ahead, behind


def fit_chain(passages: list[tuple[str, list[str]]], seed: int = 7) -> Model:
    """Fits the field on ``(language, words)`` passages by stochastic gradient steps.

    Passages of another length than ``PASSAGE_WORDS`` are strung together by language and cut to it.
    """
    languages = sorted({lang for lang, _ in passages})
    counts = {lang: Counter() for lang in languages}
    for lang, words in passages:
        counts[lang].update(words)
    frequent: dict[str, int] = {}
    for k, lang in enumerate(languages):
        for word, n in counts[lang].most_common(FREQUENT_WORDS):
            if n >= max(counts[other][word] for other in languages):
                frequent[word] = 1 + k % 62
    vocabulary = sorted({word for _, words in passages for word in words})
    number = {word: k for k, word in enumerate(vocabulary)}
    parts = [word_features(vocabulary[k:k + 10_000], frequent).astype(np.int32) for k in range(0, len(vocabulary), 10_000)]
    features = np.concatenate(parts) if parts else np.zeros((0, 1), np.int32)
    passages, others = sorted(passages), {lang: [] for lang in languages}
    for lang, words in passages:
        if len(words) != PASSAGE_WORDS:
            others[lang] += words
    passages = [(lang, words) for lang, words in passages if len(words) == PASSAGE_WORDS]
    for lang, words in others.items():
        again = words + words[:PASSAGE_WORDS] * PASSAGE_WORDS  # fills up the last passage
        passages += [(lang, again[k:k + PASSAGE_WORDS]) for k in range(0, len(words), PASSAGE_WORDS)]
    ids = np.array([[number[w] for w in words] for _, words in passages]).reshape(-1, PASSAGE_WORDS)
    gold = np.array([languages.index(lang) for lang, _ in passages], np.int64)
    n = len(languages)
    model = Model(languages, frequent, np.zeros((FEATURES, n)), np.eye(n))
    if not len(ids) or n < 2:
        return model
    rng, seen, seen_t = np.random.default_rng(seed), np.full((FEATURES, n), 1e-2), np.full((n, n), 1e-2)
    members = [np.flatnonzero(gold == k) for k in range(n)]
    members = [m for m in members if len(m)]
    for _ in range(STEPS):
        stay = rng.random((BATCH, SEQUENCE_PASSAGES)) < 0.6
        which = rng.integers(len(members), size=(BATCH, SEQUENCE_PASSAGES))
        for k in range(1, SEQUENCE_PASSAGES):
            which[:, k] = np.where(stay[:, k], which[:, k - 1], which[:, k])
        chosen = np.array([[rng.choice(members[k]) for k in row] for row in which])
        x = features[ids[chosen].reshape(BATCH, -1)]
        y = np.repeat(gold[chosen], PASSAGE_WORDS, axis=1)
        e = model.weights[x].sum(2)
        p, a = np.exp(e - e.max(2, keepdims=True)), np.exp(model.transitions)
        ahead, behind = _chain(p, a)
        gamma = ahead * behind
        gamma /= gamma.sum(2, keepdims=True)
        error = gamma - np.eye(n)[y]
        pairs = ahead[:, :-1, :, None] * a * (p[:, 1:] * behind[:, 1:])[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        moved = np.zeros((n, n))
        np.add.at(moved, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        slope_t = (pairs.sum((0, 1)) - moved) / BATCH
        flat = x.reshape(-1, x.shape[2])
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(error[..., k].ravel(), x.shape[2]), FEATURES)
                          for k in range(n)], 1) / BATCH
        slope[0] = 0
        seen += slope ** 2
        seen_t += slope_t ** 2
        model.weights -= 0.15 * slope / np.sqrt(seen)
        model.transitions -= 0.15 * slope_t / np.sqrt(seen_t)
    model.weights = model.weights.astype(np.float32)
    return model


def word_posteriors(emission: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Language probabilities of every word; ``sizes`` are the words of each text, all over 0.

    Exact forward-backward: blocks of words are first multiplied to one matrix each, messages then pass
    from block to block within a text, and last from word to word in all blocks at once.
    """
    n, a = emission.shape[1], np.exp(transitions - transitions.max())
    p = np.exp(emission - emission.max(1, keepdims=True)).astype(float) + 1e-12
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    inside = np.arange(blocks.sum()) - np.repeat(first, blocks)
    start = np.repeat(np.cumsum(sizes) - sizes, blocks) + inside * BLOCK
    held = np.minimum(BLOCK, np.repeat(np.cumsum(sizes), blocks) - start)
    valid = np.arange(BLOCK) < held[:, None]
    p = p[np.minimum(start[:, None] + np.arange(BLOCK), len(p) - 1)]
    product = np.tile(np.eye(n), (len(start), 1, 1))
    for t in range(BLOCK):
        step = (product.reshape(-1, n) @ a).reshape(-1, n, n) * p[:, t, None, :]
        product = np.where(valid[:, t, None, None], step / step.max((1, 2), keepdims=True), product)
    ahead, behind = np.full((len(start), n), 1 / n), np.ones((len(start), n))
    order = np.argsort(-blocks, kind="stable")
    last = first + blocks - 1
    for k in range(1, int(blocks.max())):
        texts = order[:np.searchsorted(-blocks[order], -k)]  # those with more than k blocks
        now, back = first[texts] + k, last[texts] - k
        state = np.einsum("bi,bij->bj", ahead[now - 1], product[now - 1])
        ahead[now] = state / state.sum(1, keepdims=True)
        state = np.einsum("bij,bj->bi", product[back + 1], behind[back + 1])
        behind[back] = state / state.sum(1, keepdims=True)
    out = np.empty_like(p)
    for t in range(BLOCK):
        state = ahead @ a * p[:, t]
        ahead = np.where(valid[:, t, None], state / state.sum(1, keepdims=True), ahead)
        out[:, t] = ahead
    for t in reversed(range(BLOCK)):
        out[:, t] *= behind
        state = (p[:, t] * behind) @ a.T
        behind = np.where(valid[:, t, None], state / state.sum(1, keepdims=True), behind)
    out = out[valid]
    return out / out.sum(1, keepdims=True)


class Labeller:
    """Word probabilities of texts under a model; keeps the emissions of words it has met."""

    def __init__(self, model: Model):
        self.model, self.rows = model, {}
        self.emissions = np.zeros((KEPT_WORDS, len(model.languages)), np.float32)

    def _learn(self, words: list[str]) -> None:
        for k in range(0, len(words), 20_000):
            part = words[k:k + 20_000]
            at = len(self.rows)
            self.emissions[at:at + len(part)] = self.model.weights[word_features(part, self.model.frequent)].sum(1)
            self.rows.update(zip(part, range(at, at + len(part))))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [words_of(text) for text in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        words = [word for text in found for word in text]
        parts = []
        for k in range(0, len(words), KEPT_WORDS // 2):
            part = words[k:k + KEPT_WORDS // 2]
            new = sorted({word for word in part if word not in self.rows})
            if len(self.rows) + len(new) > KEPT_WORDS:
                self.rows.clear()
                new = sorted(set(part))
            self._learn(new)
            parts.append(self.emissions[np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))])
        filled = sizes[sizes > 0]
        if not len(filled):
            return sizes, np.zeros((0, len(self.model.languages)))
        return sizes, word_posteriors(np.concatenate(parts), filled, self.model.transitions)


def label_texts(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text",
                spans: bool = True) -> DataFrame:
    """``(id, lang_pred, score, spans)`` for every whole text.

    ``spans`` are runs of words in one language: ``(lang, first_word, words)``, words being runs of at most 24 letters;
    null without ``spans``. A text that is null or has no letter is ``und`` with score 0.
    """
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])

    def runs(best: np.ndarray) -> list[dict]:
        starts = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        return [{"lang": model.languages[best[a]], "first_word": int(a), "words": int(b - a)}
                for a, b in zip(starts, [*starts[1:], len(best)])]

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = Labeller(model)
        for batch in batches:
            for part in by_bytes(batch, "text", SLICE_BYTES):
                sizes, words = label(part.column("text").to_pylist())
                ends = np.cumsum(sizes)
                lang, score = np.full(len(sizes), "und", object), np.zeros(len(sizes))
                found: list = [[] if spans else None] * len(sizes)
                if len(words):
                    filled = np.flatnonzero(sizes)
                    mean = np.add.reduceat(words, (ends - sizes)[filled]) / sizes[filled, None]
                    lang[filled] = np.array(model.languages, object)[mean.argmax(1)]
                    score[filled] = np.minimum(mean.max(1), 1)
                    if spans:
                        best = words.argmax(1)
                        for k in filled:
                            found[k] = runs(best[ends[k] - sizes[k]:ends[k]])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(found, pa.list_(span))],
                    [id_col, "lang_pred", "score", "spans"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(labelled, f"`{id_col}` {kind}, lang_pred string, score double, "
                                     "spans array<struct<lang:string,first_word:bigint,words:bigint>>")


def held_out(doc_id: Column) -> Column:
    """Rows kept from the fit, a fifth of all: CRC-32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame) -> Model:
    """Fits on the documents with a language and an id that are not held out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    if not languages:
        return Model(["und"], {}, np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1)))
    order = F.xxhash64("doc_id")
    sample = reduce(DataFrame.union, (known.where(F.col("lang") == lang).select("doc_id", "lang")
                                      .orderBy(order, "doc_id").limit(TRAINING_TEXTS) for lang in languages))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                count = min(PASSAGES, max(1, len(words) // PASSAGE_WORDS))
                for k in range(count):  # evenly over the whole text
                    start = (len(words) - PASSAGE_WORDS) * k // max(1, count - 1) if count > 1 else 0
                    found.append(words[start:start + PASSAGE_WORDS])
                    langs.append(lang)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.list_(pa.string()))],
                                             ["lang", "words"])

    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(sample.distinct(), "doc_id")
    rows = texts.select("lang", "text").mapInArrow(passages, "lang string, words array<string>").collect()
    if not any(row.words for row in rows):
        return Model(languages, {}, np.zeros((FEATURES, len(languages)), np.float32), np.eye(len(languages)))
    return fit_chain([(row.lang, list(row.words)) for row in rows])


def documents_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled part of the same table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (label_texts(docs, fit(docs), spans=False)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
