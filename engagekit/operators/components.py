"""Connected components of a link table, and reliable checkpoints for jobs with several passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.session import ensure_checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _sign(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two passes until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to the smallest neighbour instead. The number of links never grows, and the
    depth of a chain shrinks by a constant factor per pass, so a path of n nodes needs O(log n) to
    O(log2 n) passes. Minima are combined before the shuffle, so a node with very many links is one
    row per task there.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct())
    before = None
    while (now := _sign(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        links = settled(stars.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .where("a > b").union(least).distinct())
    ends = links.groupBy("a").agg(F.min("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return ends.withColumnRenamed("a", "node").union(roots.join(ends, roots.node == ends.a, "left_anti"))
