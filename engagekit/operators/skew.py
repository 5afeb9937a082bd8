"""Joins that stay balanced when one key holds a large share of the rows.

A hash shuffle sends every row of a key to one task. The viral photo (about
a tenth of all likes and comments) or a celebrity account (a large share of
follows) would make one task do a tenth of the whole job.

A key is *hot* when it holds more rows than one shuffle partition's share of
the table; there can be no more such keys than partitions. The rows of a hot
key are spread over as many salts as it fills partitions, the matching row of
the small side is repeated once per salt, and the join runs on key and salt.
Each input is read once, whatever the keys, and the result is the plain join's.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType

MODE_CONF = "engagekit.skew.mode"
#: Overrides the number of rows from which on a key is hot.
HOT_ROWS_CONF = "engagekit.skew.hotKeyRows"
#: Salts of a hot key that is given without a number of its own.
DEFAULT_SALTS = 8


def split_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(MODE_CONF, "split") != "off"


def find_hot_keys_by_column(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Per column: its hot values and the number of salts each needs.

    One scan counts (column, value) pairs for all columns, which must have
    one type. Counts are combined before the shuffle, so a key holding a
    third of all rows costs one small row per map task.
    """
    cols, spark = list(dict.fromkeys(cols)), df.sparkSession
    if not split_enabled(spark) or not cols:
        return {c: {} for c in cols}
    forced = spark.conf.get(HOT_ROWS_CONF, None)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    share = int(forced) if forced else max(1, df.count() // partitions + 1)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]))
    hot = (df.select(pairs.alias("_kv")).select("_kv.column", "_kv.value").filter(F.col("value").isNotNull())
           .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= share))
    found: dict[str, dict] = {c: {} for c in cols}
    for row in hot.collect():
        found[row["column"]][row["value"]] = min(partitions, row["rows"] // share + 1)
    return found


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Hot values of ``key`` and the number of salts each needs."""
    return find_hot_keys_by_column(df, [key])[key]


def deal(df: DataFrame, key: str, hot: dict) -> DataFrame:
    """Rows of ``df`` dealt by ``key`` to all shuffle partitions, if no key is ``hot``.

    For grouping by nearly unique keys that start with ``key``. Combining such rows before the shuffle saves nothing
    and holds all that a task reads in memory. Dealt first, a task holds one partition, which adaptive execution doesn't
    merge with others. Repeated rows of a hot key are many, and better combined first.
    """
    if hot or not split_enabled(df.sparkSession):
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), key)


def split_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
               hot: dict | Iterable | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of ``hot`` keys spread over salts.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``hot``
    maps keys to their salts and defaults to the hot keys of ``big``. The
    table of hot keys that both sides look up has at most one row per shuffle
    partition and is broadcast. A row's salt comes from its other columns, so
    a task that runs again deals its rows as before.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"split_join does not support {how}")
    if hot is None:
        hot = find_hot_keys(big, key)
    if not hot:
        return big.join(small, key, how)
    salts = hot if isinstance(hot, dict) else dict.fromkeys(hot, DEFAULT_SALTS)
    schema = StructType([StructField(key, big.schema[key].dataType), StructField("_salts", LongType())])
    table = F.broadcast(big.sparkSession.createDataFrame(list(salts.items()), schema))
    numbers = [c for c, kind in big.dtypes if c != key and kind in ("bigint", "int")] or big.columns
    spread = F.pmod(F.xxhash64(*numbers), F.coalesce("_salts", F.lit(1)))
    salted = big.join(table, key, "left").withColumn("_salt", spread).drop("_salts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)) - 1))
    repeated = small.join(table, key, "left").withColumn("_salt", every).drop("_salts")
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
