"""Keep the first row of each key when rows repeat, without a hot task.

Choosing one row per key with a window over all rows sends every copy of a key
to one task and sorts it there. Exports repeat rows, and one group of identical
copies may hold a large share of a table, so copies are counted first: the count
over all columns is combined before its shuffle, and a group of copies costs one
row per map task. The window then orders only the distinct contents of each key.
Rows are expanded back to one per copy at the end, in chunks spread over tasks.
A job that goes on to join its rows can carry the counts through the joins and
expand them afterwards (``count_copies``, ``mark_counted``, ``cut_counts``, ``repeat_rows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1_000_000


def _spread_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if value.isdigit() else 200


def expand_copies(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (a long >= 0); the column is dropped.

    Meant for counted rows (one per distinct content), which are few. Each
    row is cut into chunks of at most ``chunk_rows`` copies, and the chunks
    are hash-partitioned by chunk number and content before expansion, so
    no task emits more than one chunk's worth of any single row.
    """
    cols = [c for c in df.columns if c != count_col]
    # An explicit partition count: adaptive execution keeps the spread.
    return repeat_rows(cut_counts(df, count_col, "_chunk", chunk_rows)
                       .repartition(_spread_partitions(df), "_chunk", F.xxhash64(*cols)), count_col).drop("_chunk")


def cut_counts(df: DataFrame, count_col: str, chunk_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``df`` with counts of at most ``chunk_rows``: larger ones are dealt to several rows, numbered in ``chunk_col``."""
    n = F.col(count_col)
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk_rows)))
    return (df.filter(n > 0).select("*", chunk.alias(chunk_col))
            .withColumn(count_col, F.least(F.lit(chunk_rows).cast("long"), n - F.col(chunk_col) * chunk_rows)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row ``count_col`` times, where it is; the column is dropped."""
    cols = [c for c in df.columns if c != count_col]
    return df.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int"))).alias("_copy")).drop("_copy")


def count_copies(df: DataFrame, count_col: str) -> DataFrame:
    """One row per distinct row of ``df`` with its number in ``count_col``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def mark_counted(counted: DataFrame, key: list[Column], order: list[Column], rule: str, rule_col: str,
                 count_col: str) -> DataFrame:
    """``mark_all_but_first`` on rows of ``count_copies``; returns such rows."""
    content = [F.col(c) for c in counted.columns if c not in (rule_col, count_col)]
    w = Window.partitionBy(*key).orderBy(F.col(rule_col).isNotNull(), *order, *content)
    first = ((F.row_number().over(w) == 1) & F.col(rule_col).isNull()).cast("long")
    ranked = counted.withColumn("_first", first)
    # Per distinct content: the first copy stays pending, the rest take the rule.
    parts = F.array(
        F.struct(F.lit(None).cast("string").alias("r"), F.col("_first").alias("n")),
        F.struct(F.coalesce(F.col(rule_col), F.lit(rule)).alias("r"),
                 (F.col(count_col) - F.col("_first")).alias("n")))
    return (ranked.select(*content, F.explode(parts).alias("_p"))
            .select(*content, F.col("_p.r").alias(rule_col), F.col("_p.n").alias(count_col))
            .filter(F.col(count_col) > 0))


def mark_all_but_first(df: DataFrame, key: list[Column], order: list[Column], rule: str,
                       rule_col: str = "_rule", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Set ``rule_col`` to ``rule`` on every pending row but the first of its key.

    Pending rows have a null ``rule_col``; rows already marked keep their
    mark and never count as first. The first pending row of a key is the
    least in ``order``, then in its own column values; among identical
    copies exactly one is first. Returns the rows of ``df``, one per stored
    row, in no particular order.
    """
    marked = mark_counted(count_copies(df, "_n"), key, order, rule, rule_col, "_n")
    return expand_copies(marked, "_n", chunk_rows).select(*df.columns)
