"""Mix sources to target weights: how many words of each document a training mix takes.

Each source gets a share of the mix by its weight, at most twice what it holds. Entropy balancing then
finds the document rates closest to "every document once" that meet the source's words: the convex dual
has one multiplier per source, and the rates are its exponential tilt in document size, bounded by the
largest number of repeats. Rates become whole copies by a fixed pseudo-random order, and one document
per source is taken in part so that the words come out exact.

Spark sums the corpus to a histogram of document sizes per source (at most about 2,000 rows each);
Newton's iterations run on these histograms, one task per group of sources.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.components import settled, whole_rows
from engagekit.operators.tables import assign_dense_ids

#: Weights given to the sources in the order of their names, again and again.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_REPEATS = 2
#: Places of the fixed pseudo-random order that are summed before single rows are looked at.
ORDER_BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sources: DataFrame, *, share: float = MIX_SHARE, repeats: int = MOST_REPEATS,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``.

    Sources share ``share`` times all words by weight. Where that exceeds ``repeats`` times a
    source's words it stops there, and the excess is shared again among the others.
    """
    ranked = assign_dense_ids(sources, [F.col("source").asc_nulls_last()], "rank", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    table = settled(ranked.select("source", "source_size", weight.cast("double").alias("weight"),
                                  (F.col("source_size") * float(repeats)).alias("most")))
    wanted = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:  # each pass fills at least one more source, few passes fill all that will be
        over = F.col("most") < per_weight * F.col("weight")
        filled, held, free = table.agg(F.count_if(over), F.sum(F.when(over, F.col("most"))),
                                       F.sum(F.when(~over, F.col("weight")))).first()
        if filled == full or not free:
            break
        full, per_weight = filled, (wanted - (held or 0.0)) / free
    return table.select("source", "source_size",
                        F.least("most", F.col("weight") * per_weight).alias("target"))


def size_class(size: Column) -> Column:
    """Sizes with the same six leading binary digits form a class, named by its smallest size."""
    low = F.greatest(F.length(F.bin(size)) - 6, F.lit(0))
    return F.expr("1L") * F.call_function("shiftleft", F.call_function("shiftright", size, low), low)


def tilted_rates(classes: np.ndarray, words: np.ndarray, target: float, repeats: int) -> np.ndarray:
    """Rates ``repeats * e^(t c) / (e^(t c) + repeats - 1)`` of size classes ``c`` that take ``target`` words.

    At multiplier t = 0 every document is taken once. Newton's steps on the dual stay between
    bounds that hold the root, and halve them where a step would leave.
    """
    total = words.sum()
    if target >= repeats * total or total == 0:
        return np.full(len(classes), float(repeats if total else 1))
    if target <= 0:
        return np.zeros(len(classes))
    unit = classes * (total / max((words * classes).sum(), 1))  # size over the mean, by words
    low, high, t = -1e6, 1e6, 0.0
    rates = lambda t: repeats / (1 + (repeats - 1) * np.exp(-np.clip(t * unit, -500, 500)))
    for _ in range(200):
        rate = rates(t)
        excess = (words * rate).sum() - target
        if abs(excess) <= 1e-9 * target:
            break
        low, high = (low, t) if excess > 0 else (t, high)
        slope = (words * unit * rate * (1 - rate / repeats)).sum()
        step = t - excess / slope if slope > 0 else np.inf
        t = step if low < step < high else (low + high) / 2
    return np.round(rates(t), 9)


def mix_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", share: float = MIX_SHARE,
                  repeats: int = MOST_REPEATS) -> DataFrame:
    """Per row: its words, its source's words and target, and what the mix takes of it.

    ``copies`` whole copies and then the first ``part`` words once more make ``taken`` words. A null
    text has no words, a null source is a source of its own. Repeated rows count each. The order of
    rounding depends only on ids and words, so reruns agree.
    """
    rows = settled(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    classed = rows.withColumn("class", size_class(F.col("size")))
    histogram = settled(classed.groupBy("source", "class").agg(F.sum("size").alias("words")))
    sources = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = settled(source_targets(sources, share=share, repeats=repeats))

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("class")
        rates = tilted_rates(part["class"].to_numpy(float), part["words"].to_numpy(float),
                             float(part["target"].iloc[0]), repeats)
        return part[["source", "class"]].assign(rate=rates)

    aimed = histogram.join(targets, histogram.source.eqNullSafe(targets.source)).drop(targets.source)
    rates = aimed.groupBy("source").applyInPandas(solve, "source string, class long, rate double")
    rated = (classed.join(rates.withColumnsRenamed({"source": "of", "class": "in_class"}),
                          classed.source.eqNullSafe(F.col("of")) & (F.col("class") == F.col("in_class")))
             .select("id", "source", "size", F.floor("rate").alias("copies"),
                     (F.col("rate") - F.floor("rate")).alias("chance")))
    # Rows in the order of u / chance come next for one more copy; about those below 1 get it.
    u = F.pmod(F.xxhash64("id", "size"), F.lit(1 << 40)) / float(1 << 40)
    place = F.when(F.col("chance") > 0, u / (u + F.col("chance"))).otherwise(1.0)
    placed = settled(rated.withColumn("place", place).withColumn(
        "bucket", F.floor(F.col("place") * ORDER_BUCKETS).cast("int")))
    by_bucket = placed.groupBy("source", "bucket").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("copies")).alias("sure"))
    whole = Window.partitionBy("source")
    earlier = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    spans = by_bucket.select("source", "bucket", "words", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"),
                             F.sum("sure").over(whole).alias("sure"))
    aims = targets.select(F.col("source").alias("of"), "source_size", "target")
    spans = (spans.join(aims, spans.source.eqNullSafe(F.col("of")))
             .select("of", F.col("bucket").alias("in_bucket"), "source_size", "target",
                     (F.round("target").cast("long") - F.col("sure") - F.col("before")).alias("left"),
                     "words"))
    dealt = placed.join(spans, placed.source.eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")))
    # Rows without a chance take no further copy, so however many they are, they need no order.
    split = (F.col("left") > 0) & (F.col("left") < F.col("words")) & (F.col("place") < 1)
    earlier = Window.partitionBy("of", "in_bucket").orderBy("place", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    inside = dealt.where(split).withColumn(
        "left", F.col("left") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    dealt = dealt.where(~split).unionByName(inside)
    more = F.when(F.col("place") < 1, F.greatest(F.lit(0), F.least("left", "size"))).otherwise(0)
    copies = F.col("copies") + ((more == F.col("size")) & (F.col("size") > 0)).cast("long")
    part = F.when(more < F.col("size"), more).otherwise(0)
    return dealt.select(F.col("id").alias(id_col), "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + more).alias("taken"),
                        copies.alias("copies"), part.cast("long").alias("part"))


def repeat_documents(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_documents`` takes it, in whole copies.

    A part copy counts as whole from half of the words on. Documents without words are not taken.
    """
    taken = mix_documents(docs, id_col=id_col, **options)
    times = F.when(F.col("size") > 0, F.col("copies") + (F.col("part") * 2 >= F.greatest("size", F.lit(1))).cast("long"))
    taken = taken.select(F.col(id_col).alias("id"), times.alias("times")).where("times > 0")
    taken = taken.groupBy("id").agg(F.max("times").alias("times")).withColumnRenamed("id", "taken_id")
    return (whole_rows(docs, id=F.col(id_col)).join(taken, F.col("id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy")).select("row.*"))


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
