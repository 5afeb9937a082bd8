"""Global ranking without moving every row into one partition.

``Window.orderBy`` with no partition sends the whole input to a single task.
For integer scores, ``rank = 1 + (rows with a strictly greater score)`` only
needs the histogram of scores: a partially aggregated count per distinct
score. Its running sum is taken over the histogram alone, which is small:
``m`` distinct non-negative integer scores add up to at least
``m (m - 1) / 2``, so ``m <= 1 + sqrt(2 * total)`` - about 1.4 million
for a trillion counted events. It is broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_histogram(df: DataFrame, score: str) -> DataFrame:
    """(score, _n) for each distinct score."""
    return df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))


def rank_desc(df: DataFrame, score: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (INT): 1 + number of rows with a strictly greater ``score``.

    Ties share a rank and leave gaps, as ``RANK() OVER (ORDER BY score DESC)``.
    ``score`` must be a non-negative integer column.
    """
    hist = score_histogram(df, score)
    above = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        score, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(F.broadcast(ranks), score, "left")


def top_share(df: DataFrame, score: str, fraction: float) -> DataFrame:
    """One row: rows, top_rows = ceil(fraction * rows), top_sum and total.

    ``top_sum`` is the sum of ``score`` over the ``top_rows`` rows with the
    highest scores; ties at the cut do not change it. Computed from the
    score histogram, so no global sort of the rows is needed.
    """
    from fractions import Fraction
    frac = Fraction(str(fraction)).limit_denominator(1_000_000)
    hist = score_histogram(df, score).withColumn("_v", F.col(score).cast("long"))
    w_all = Window.partitionBy()
    desc_upto = Window.orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, 0)
    h = (hist
         .withColumn("rows", F.sum("_n").over(w_all))
         .withColumn("total", F.sum(F.col("_v") * F.col("_n")).over(w_all))
         .withColumn("_cum", F.sum("_n").over(desc_upto))
         # ceil(rows * fraction) in exact integer arithmetic
         .withColumn("top_rows", F.expr(
             f"(rows * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")))
    # rows of this score value inside the top: clamp(top_rows - rows above, 0, _n)
    taken: Column = F.least(F.col("_n"), F.greatest(
        F.lit(0), F.col("top_rows") - (F.col("_cum") - F.col("_n"))))
    return h.groupBy().agg(
        F.max("rows").alias("rows"),
        F.max("top_rows").alias("top_rows"),
        F.sum(taken * F.col("_v")).alias("top_sum"),
        F.max("total").alias("total"))
