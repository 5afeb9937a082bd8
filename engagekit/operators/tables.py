"""Table changes: appends that honour a key, dense ids, column defaults, updates.

These re-express the source database's write path (``INSERT``, auto
increment counters, ``DEFAULT``, ``UPDATE``) as DataFrame rewrites; the
caller writes the result, e.g. with ``sources.writer.replace_table``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.copies import mark_all_but_first
from engagekit.operators.skew import split_join
from engagekit.session import ensure_checkpoint_dir


def insert_rows(target: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """``INSERT INTO target (columns of rows) VALUES ...`` as a union by name.

    Columns of ``target`` that ``rows`` omit take their value from
    ``defaults`` (one value for the whole insert, like a column default) or
    null; every column is cast to the target's type.
    """
    defaults = defaults or {}
    unknown = set(rows.columns) - set(target.columns)
    if unknown:
        raise ValueError(f"columns not in the target: {sorted(unknown)}")
    cols = []
    for field in target.schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return target.unionByName(rows.select(*cols))


def append_new_rows(target: DataFrame, batch: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Append ``batch`` rows whose key is new; return (combined, rejected).

    A batch row is rejected when its key is already in ``target`` or held by
    another batch row (one copy of each new key is kept; rows sharing a key
    are assumed to be copies). ``target`` is taken after removing exact
    repeats. Copies within the batch are counted before the rows of a key
    meet (``operators.copies``), so a key repeated many times in the batch
    does not land in one task.
    """
    target = target.distinct()
    existing = target.select(*key).distinct().withColumn("_exists", F.lit(True))
    present = (split_join(batch, existing, key[0], "left") if len(key) == 1
               else batch.join(existing, key, "left"))
    reason = F.when(F.col("_exists"), F.lit("key_exists")).otherwise(F.lit(None).cast("string"))
    marked = mark_all_but_first(present.withColumn("reason", reason).drop("_exists"),
                                [F.col(k) for k in key], [], "repeated_in_batch", "reason")
    appended = marked.filter(F.col("reason").isNull()).drop("reason")
    rejected = marked.filter(F.col("reason").isNotNull())
    return target.unionByName(appended.select(*target.columns)), rejected


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str = "new_id",
                     start: int = 1) -> DataFrame:
    """Add ``id_col`` = position in ``order`` (a total order), from ``start``, no gaps.

    No single-partition window: the rows are range-partitioned and sorted,
    each row takes its position within its partition, and partition offsets
    (one row per partition) are summed and broadcast back. The sorted rows
    are checkpointed to the shared folder first, so positions and offsets
    come from the same partitions even if an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), 33)))
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.col("_offset") + F.col("_pos") + F.lit(start))
            .drop("_part", "_pos", "_offset"))


def fill_default(df: DataFrame, column: str, value, data_type: str) -> DataFrame:
    """Add ``column`` = ``value`` when the insert omitted it; keep it when present.

    One value for the whole insert, as a column default evaluated once per
    statement; explicit nulls in a present column stay null.
    """
    if column in df.columns:
        return df
    return df.withColumn(column, F.lit(value).cast(data_type))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE condition`` as a rewrite of every row."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, e).otherwise(F.col(c)) for c, e in assignments.items()})
