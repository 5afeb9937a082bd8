"""Declared constraints as data-quality jobs.

Parquet tables accept any row, so each constraint of the source schema
becomes a job that reports its violations: repeated keys, references to
rows that do not exist, and column rules (required values, string lengths,
32-bit counters). ``accept_rows`` applies all of them the way the source
database would at insert time, splitting a table into accepted and rejected
rows with the first rule each rejected row breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators.copies import count_copies, cut_counts, expand_copies, mark_counted, repeat_rows
from engagekit.operators.skew import find_hot_keys_by_column, split_join

RULES = ("not_null", "max_length", "int_range", "duplicate_key", "duplicate_name", "foreign_key")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(frames: dict[str, DataFrame], keys=schemas.KEYS) -> DataFrame:
    """constraint_name, key_value, n for every key value held by two or more rows.

    Counts are over stored rows, exact repeats included; ``key_value`` joins
    the key columns as text with ``|``. Partial aggregation keeps a popular
    key to one row per map task.
    """
    parts = []
    for name, table, cols in keys:
        counted = frames[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.filter(F.col("n") > 1).select(
            F.lit(name).alias("constraint_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
            "n"))
    return _union(parts)


def orphan_rows(frames: dict[str, DataFrame], foreign_keys=schemas.FOREIGN_KEYS) -> DataFrame:
    """fk, missing_id, n for every referenced id absent from its parent table.

    Child values are counted per id before the anti-join, so the join sees
    one row per distinct id however popular it is.
    """
    parts = []
    for table, col, parent in foreign_keys:
        counted = (frames[table].filter(F.col(col).isNotNull())
                   .groupBy(F.col(col).alias("missing_id")).agg(F.count(F.lit(1)).alias("n")))
        ids = frames[parent].select(F.col("id").alias("missing_id"))
        parts.append(counted.join(ids, "missing_id", "left_anti")
                     .select(F.lit(f"{table}.{col}").alias("fk"), "missing_id", "n"))
    return _union(parts)


def column_rules(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every column rule of ``table``, in check order."""
    rules = []
    nullable = set(schemas.NULLABLE[table])
    for field in schemas.SCHEMAS[table].fields:
        if field.name not in nullable:
            rules.append((field.name, "not_null", F.col(field.name).isNull()))
    for (tbl, col), limit in schemas.MAX_LENGTH.items():
        if tbl == table:
            rules.append((col, "max_length", F.coalesce(F.length(col) > limit, F.lit(False))))
    for col in schemas.INT32_COLUMNS.get(table, ()):
        c = F.col(col)
        rules.append((col, "int_range", F.coalesce(
            (c < schemas.INT32_MIN) | (c > schemas.INT32_MAX), F.lit(False))))
    return rules


def column_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rule, n for every column rule broken by n > 0 rows.

    One aggregation per table counts all its rules in a single scan.
    """
    parts = []
    for table in schemas.TABLE_NAMES:
        rules = column_rules(table, frames[table])
        counts = frames[table].agg(*[F.count_if(v).alias(f"_r{i}")
                                     for i, (_, _, v) in enumerate(rules)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"_r{i}").alias("n"))
            for i, (col, rule, _) in enumerate(rules)]))
        parts.append(counts.select(rows.alias("_v")).select(
            F.lit(table).alias("table_name"), "_v.column_name", "_v.rule", "_v.n"))
    return _union(parts).filter(F.col("n") > 0)


def first_column_rule(table: str, df: DataFrame) -> Column:
    """The first column rule a row breaks, or null."""
    expr = F.lit(None).cast("string")
    for _, rule, violated in reversed(column_rules(table, df)):
        expr = F.when(violated, F.lit(rule)).otherwise(expr)
    return expr


def _keep_earliest(df: DataFrame, cols, time_col: str | None, rule: str,
                   key_expr: list[Column] | None = None) -> DataFrame:
    """Mark all but the earliest row (nulls last) of each key with ``rule``.

    ``df`` has its copies counted in ``_copies`` (``operators.copies``), so a
    key held by many identical rows costs one row; ties between distinct
    rows go to the least column values.
    """
    part = key_expr if key_expr is not None else [F.col(c) for c in cols]
    order = [F.col(time_col).asc_nulls_last()] if time_col else []
    return mark_counted(df, part, order, rule, "_rule", "_copies")


def accept_rows(table: str, df: DataFrame, parents: dict[str, DataFrame],
                hot: dict[str, list] | None = None) -> DataFrame:
    """``df`` with ``_rule``: null for an accepted row, else the first broken rule.

    ``parents`` maps parent table names to their accepted rows. Rules, in
    order: not_null, max_length, int_range (column rules), duplicate_key
    (a row repeating the key of an earlier accepted row; the earliest time,
    nulls last, wins), duplicate_name (tag names unique ignoring case) and
    foreign_key (a reference to a user, photo or tag that was not accepted).
    Copies stay counted until all references are checked, so they are moved once.
    """
    out = df.withColumn("_rule", first_column_rule(table, df))
    time_col = schemas.TIME_COLUMN.get(table)
    keyed = any(tbl == table for _, tbl, _ in schemas.KEYS)
    refers = any(tbl == table for tbl, _, _ in schemas.FOREIGN_KEYS)
    if keyed:
        out = count_copies(out, "_copies")
    for name, tbl, cols in schemas.KEYS:
        if tbl != table:
            continue
        if name == "tags.tag_name":
            out = _keep_earliest(out, cols, time_col, "duplicate_name",
                                 key_expr=[F.lower(F.col("tag_name"))])
        else:
            out = _keep_earliest(out, cols, time_col, "duplicate_key")
    if keyed:
        # The joins below deal the chunks of a row with very many copies over tasks: its references are hot.
        out = cut_counts(out, "_copies", "_chunk") if refers else expand_copies(out, "_copies")
    hot = hot or {}
    for tbl, col, parent in schemas.FOREIGN_KEYS:
        if tbl != table:
            continue
        ok = parents[parent].select(F.col("id").alias(col)).withColumn(f"_ok_{col}", F.lit(True))
        out = split_join(out, ok, col, "left", hot.get(col, []))
        out = out.withColumn("_rule", F.when(
            F.col("_rule").isNull() & F.col(f"_ok_{col}").isNull(), F.lit("foreign_key"))
            .otherwise(F.col("_rule"))).drop(f"_ok_{col}")
    return repeat_rows(out, "_copies").drop("_chunk") if keyed and refers else out


def hot_reference_keys(table: str, df: DataFrame) -> dict[str, list]:
    """Hot values of each foreign-key column of ``table``."""
    return find_hot_keys_by_column(
        df, [col for tbl, col, _ in schemas.FOREIGN_KEYS if tbl == table])
