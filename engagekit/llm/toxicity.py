"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become classes (insult, threat, target, negation, reporting verb, clause end). Five small
transducers read the classes: insults, threats against a target, addressed targets, the scope of a
negation and reported speech. Composed into one machine they label each match by its clause, so "you
idiot", "not an idiot" and "he said idiot" count differently. Negations and reporting verbs may also
follow ("idiot, he said", "ich töte dich nicht"), so those two read matching texts backwards too. How much each kind of match counts is
fitted on labelled texts, and so is the insult lexicon: words and word beginnings that are far more
frequent in toxic texts than chance allows, which also covers inflected and newly coined forms.

The model is fitted on a bounded sample (``MOST_TOXIC`` and ``MOST_CLEAN`` labelled texts), in which each
text counts for all labelled texts of its class that it stands for, so scores are chances at the labels'
true toxic share. Scoring reads every whole text once and shuffles nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Labelled texts that a model is fitted on at most.
MOST_TOXIC, MOST_CLEAN = 5_000, 15_000
THRESHOLD = 0.3
STEM_LETTERS, TESTED_TEXTS = (4, 5, 6, 7, 8), 5
KEPT_WORDS = 500_000

INSULTS = "idiot moron stupid imbecile scum trash loser pathetic worthless dumm trottel abschaum imbécile crétin ordure estúpido imbécil basura"
THREATS = "kill hurt destroy beat shoot stab burn töte töten umbringen schlage schlagen tuer frapper détruire matar golpear destruir"
TARGETS = "you your yourself they them he she dich du euch ihr sie toi tu vous te ti usted ustedes vosotros"
NEGATIONS = "not no never neither don isn aren nicht kein keine nie pas jamais ne nunca ni tampoco"
REPORTS = "said says wrote claimed quoted called sagte schrieb nannte dit écrit appelé dijo escribió llamó"

TOKENS = re.compile(r"[^\W\d_]+|[.!?;\n]")
INSULT, THREAT, TARGET, NEGATION, REPORT, END, OTHER = "ihtnre."
NEGATED_WORDS = 3

# Each transducer: (state, class) -> (state, output or None); state 0 is the start.
Step = Callable[[int, str], tuple[int, str | None]]


def _insult(state: int, kind: str):
    return 0, "insult" if kind == INSULT else None


def _threat(state: int, kind: str):
    if kind == THREAT:
        return 1, None
    return (0, "threat") if state and kind == TARGET else (0 if kind == END else state, None)


def _target(state: int, kind: str):
    state = 0 if kind == END else int(state or kind == TARGET)
    return state, "addressed" if state else None


def _negation(state: int, kind: str):
    if kind == NEGATION:
        return NEGATED_WORDS, None
    return (0 if kind == END else max(0, state - 1)), "negated" if state else None


def _report(state: int, kind: str):
    state = 0 if kind == END else int(state or kind == REPORT)
    return state, "reported" if state else None


def compose(*steps: Step) -> dict[tuple[tuple, str], tuple[tuple, frozenset]]:
    """One table that runs all transducers in step: ``(states, class) -> (states, outputs)``."""
    table, todo = {}, [(0,) * len(steps)]
    seen = set(todo)
    while todo:
        states = todo.pop()
        for kind in INSULT + THREAT + TARGET + NEGATION + REPORT + END + OTHER:
            after, said = zip(*(step(state, kind) for step, state in zip(steps, states)))
            table[states, kind] = after, frozenset(filter(None, said))
            if after not in seen:
                seen.add(after)
                todo.append(after)
    return table


GRAMMAR = compose(_insult, _threat, _target, _negation, _report)
BACKWARDS = compose(_negation, _report)
MATCHES = [(what, *how) for what in ("insult", "threat")
           for how in product((False, True), repeat=3)]  # addressed, negated, reported


class WordClasses(dict):
    """Class of each word; insults are found by the word or its beginning. Keeps what it has seen."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = {word: 2.0 for word in INSULTS.split()} | lexicon
        self.fixed = {word: kind for kind, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS),
                                                     (REPORT, REPORTS), (END, ". ! ? ; \n")) for word in words.split(" ")}

    def weight(self, word: str) -> float:
        return max(self.lexicon.get(part, 0.0) for part in _features_of(word))

    def __missing__(self, word: str) -> str:
        kind = self.fixed.get(word) or (INSULT if self.weight(word) else OTHER)
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 40:
            self[word] = kind
        return kind


def text_features(text: str, classes: WordClasses) -> list[float]:
    """Summed weights of each kind of match, dampened, and the text's length."""
    words = TOKENS.findall(text.lower())
    kinds = "".join(map(classes.__getitem__, words))
    sums = dict.fromkeys(MATCHES, 0.0)
    if INSULT in kinds or THREAT in kinds:
        later, states = [], (0, 0)
        for kind in reversed(kinds):
            states, said = BACKWARDS[states, kind]
            later.append(said)
        states = start = (0,) * 5
        for word, kind, after in zip(words, kinds, reversed(later)):
            if states == start and kind in (OTHER, END):
                continue
            states, said = GRAMMAR[states, kind]
            for what in said & {"insult", "threat"}:
                # Verbs are negated from behind in some languages, nouns are not.
                negated = "negated" in said or what == "threat" and "negated" in after
                match = (what, "addressed" in said, negated, "reported" in said | after)
                sums[match] += classes.weight(word) if what == "insult" else 1.0
    return [*(math.log1p(value) for value in sums.values()), math.log1p(len(words)) / 10]


def _features_of(word: str) -> list[str]:
    """The word and its beginnings; a word is no beginning of itself, as its longer forms may be far worse."""
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) > n)]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and beginnings (``abcd*``) bound to toxic texts, with their log odds; from ``(text, toxic)``.

    A feature counts if a G test rejects chance at a level that allows about one false feature among
    those in ``TESTED_TEXTS`` or more texts; rarer ones tell nothing.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[toxic].update({part for word in set(TOKENS.findall(text.lower())) if len(word) > 1
                                     for part in _features_of(word)})
                found[toxic]["\n"] += 1
        features = list(found[1].keys() | found[0].keys())
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()),
                                          *(pa.array([found[k][f] for f in features], pa.int64()) for k in (1, 0))],
                                         ["feature", "toxic", "clean"])

    table = (labelled.select("text", "toxic").mapInArrow(counts, "feature string, toxic long, clean long")
             .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    table = table.persist()
    features, total = table.where(F.col("toxic") + F.col("clean") >= TESTED_TEXTS).count(), table.where("feature = '\n'").first()
    if not total or not total.toxic or not total.clean:
        table.unpersist()
        return {}
    share = total.toxic / (total.toxic + total.clean)
    n, log = F.col("toxic") + F.col("clean"), F.log
    g = 2 * (F.col("toxic") * log(F.col("toxic") / (n * share))
             + F.when(F.col("clean") > 0, F.col("clean") * log(F.col("clean") / (n * (1 - share)))).otherwise(0))
    odds = log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (total.clean / total.toxic))
    rows = (table.where((F.col("toxic") > 0) & (F.col("feature") != "\n"))
            .select("feature", g.alias("g"), F.least(odds, F.lit(6.0)).alias("odds"))
            .where((F.col("toxic") + F.col("clean") >= TESTED_TEXTS) & (F.col("g") > 2 * math.log(features)) & (F.col("odds") > 2)).collect())
    table.unpersist()
    return {row.feature: row.odds for row in rows}


def fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method; row ``k`` counts ``times[k]`` times."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (times * (p - y)) + penalty * w)
        w -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_score(text: Column, lexicon: dict[str, float], weights: list[float]) -> Column:
    """Toxicity of every whole text, from 0 to 1; a null text scores like an empty one."""
    coefficients = np.array(weights)

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = WordClasses(lexicon)
        for texts in batches:
            x = np.array([[*text_features(text or "", classes), 1.0] for text in texts]).reshape(-1, len(coefficients))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30))))

    return scored(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Rows kept from the fit, a quarter of all: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], list[float]]:
    """Lexicon and match weights from the labelled documents that are not held out.

    Rows without a label are left out; an id labelled both ways counts as toxic. Without any toxic
    and clean labelled text the built-in words and fixed weights are used.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    labelled = {row.toxic: row.texts for row in known.groupBy("toxic").agg(F.count("*").alias("texts")).collect()}
    order = F.xxhash64("doc_id")
    sample = (known.where("toxic = 1").orderBy(order, "doc_id").limit(MOST_TOXIC)
              .union(known.where("toxic = 0").orderBy(order, "doc_id").limit(MOST_CLEAN)))
    texts = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .join(sample, "doc_id").persist())
    lexicon = learn_lexicon(texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(lexicon)
        for batch in batches:
            rows = [text_features(text, classes) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    rows = texts.select("text", "toxic").mapInArrow(features, "x array<double>, toxic int").toPandas()
    texts.unpersist()
    if rows.toxic.nunique() < 2:
        signs = [0.0 if negated or reported else 1.0 for _, _, negated, reported in MATCHES]
        return lexicon, [*signs, 0.0, -2.0]
    x = np.array(rows.x.tolist())
    order = np.lexsort((*x.T, rows.toxic))  # the same sums in every run
    y = rows.toxic.to_numpy(float)[order]
    times = np.where(y == 1, max(1, labelled[1] / MOST_TOXIC), max(1, labelled[0] / MOST_CLEAN))
    return lexicon, [round(float(w), 9) for w in fit_logistic(x[order], y, times)]


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, all columns kept; nothing is shuffled."""
    return docs.where(toxicity_score(F.col("text"), *fit(docs, labels)) < THRESHOLD)


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, fitted on ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = docs.select("doc_id", toxicity_score(F.col("text"), *model).alias("score"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
