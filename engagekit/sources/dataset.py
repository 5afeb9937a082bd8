"""A folder of Parquet tables opened with their declared schemas.

``SocialTables`` opens each table lazily on first use: the plans only read
the tables (and, thanks to column pruning, the columns) they need. Analyses
are written against it, and ``dataset_job`` lets each one be called either
with a ``SocialTables`` or with ``(spark, folder)``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit import schemas

# Source types that read losslessly as each declared type.
_WIDENS_TO = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.TimestampNTZType: (T.TimestampType,),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``: ``<name>.parquet`` or ``<name>``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root and not root.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    if os.path.exists(local) or not os.path.exists(f"{root}/{name}"):
        return candidate
    return f"{root}/{name}"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    A missing column, or one whose stored type cannot be read losslessly as
    the declared type, raises ``ValueError``: silently nulling a column would
    turn a broken export into wrong answers.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise ValueError(f"{table}: missing column {field.name!r}")
        src = have[field.name]
        if src != field.dataType:
            ok = isinstance(src, _WIDENS_TO.get(type(field.dataType), ()))
            if isinstance(field.dataType, T.DecimalType) and isinstance(src, T.DecimalType):
                ok = (src.precision - src.scale <= field.dataType.precision - field.dataType.scale
                      and src.scale <= field.dataType.scale)
            if not ok:
                raise ValueError(
                    f"{table}: column {field.name!r} is {src.simpleString()}, "
                    f"not readable as {field.dataType.simpleString()}")
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


# Stored schema of a Parquet file, keyed by (path, length, modification time):
# a rewritten file gets a new key, so a cached schema is never stale.
_FILE_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def _file_key(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        status = fs.getFileStatus(jpath)
    except Exception:  # missing path: let the reader raise its own error
        return None
    if status.isDirectory():
        return None
    return (path, status.getLen(), status.getModificationTime())


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet at ``path`` with its stored schema.

    For a single file the schema inferred once is reused while the file is
    unchanged, which saves a schema-inference job per table and query.
    """
    key = _file_key(spark, path)
    if key is not None and key in _FILE_SCHEMAS:
        return spark.read.schema(_FILE_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if key is not None:
        _FILE_SCHEMAS[key] = df.schema
    return df


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``root`` holds table ``name``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and conform it to its declared schema."""
    return conform(read_stored(spark, table_path(root, name)), schemas.SCHEMAS[name], name)


# Columns whose values can each hold a large share of a table's rows: the
# viral photo, celebrity accounts, and very active accounts.
SKEWED_COLUMNS = {
    "likes": ("photo_id", "user_id"),
    "comments": ("photo_id", "user_id"),
    "follows": ("followee_id", "follower_id"),
    "user_interactions": ("photo_id", "user_id"),
}


_HOT_KEYS: dict[tuple, dict[str, dict]] = {}


class SocialTables:
    """The nine tables of one data set, opened lazily.

    ``frames`` supplies ready DataFrames (for tests or derived inputs); any
    table not supplied is read from ``root``. Attribute access returns the
    table: ``tables.likes``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._supplied = frozenset(self._frames)
        self._derived: dict[str, DataFrame] = {}
        self._hot: dict[str, dict[str, dict]] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in schemas.SCHEMAS:
                raise KeyError(name)
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied and no folder is set")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoise a derived DataFrame so one plan reuses the same subtree."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def hot_keys(self, table: str, column: str) -> dict:
        """Hot values of ``table.column`` (see ``operators.skew``), found once.

        The skew-prone columns of a table (``SKEWED_COLUMNS``) are examined
        together, in one job.
        """
        from engagekit.operators.skew import find_hot_keys_by_column
        found = self._hot.setdefault(table, self._kept_hot_keys(table))
        if column not in found:
            wanted = [c for c in SKEWED_COLUMNS.get(table, ()) if c not in found]
            if column not in wanted:
                wanted.append(column)
            found.update(find_hot_keys_by_column(self.table(table), wanted))
        return found[column]

    def _kept_hot_keys(self, table: str) -> dict[str, dict]:
        """Where the hot keys of a stored table are kept while the session lasts.

        A table that is written again has another time or size and starts anew,
        and so do other partition counts, which decide what is hot.
        """
        if self.root is None or table in self._supplied:
            return {}
        jvm, path = self.spark.sparkContext._jvm, table_path(self.root, table)
        place = jvm.org.apache.hadoop.fs.Path(path)
        fs = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(place)
        conf = tuple(self.spark.conf.get(k, None) for k in
                     ("spark.sql.shuffle.partitions", "engagekit.skew.hotKeyRows", "engagekit.skew.mode"))
        version = (self.spark.sparkContext.applicationId, path, status.getModificationTime(), status.getLen(), conf)
        return _HOT_KEYS.setdefault(version, {})

    def register_views(self) -> None:
        """Register every table as a temporary view under its own name."""
        for name in schemas.TABLE_NAMES:
            self.table(name).createOrReplaceTempView(name)


def dataset_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an analysis taking ``SocialTables`` also be called as ``fn(spark, folder)``."""

    @functools.wraps(fn)
    def run(source, data_dir: str | None = None, /, **kwargs) -> DataFrame:
        if isinstance(source, SocialTables):
            tables = source
        elif isinstance(source, SparkSession):
            if data_dir is None:
                raise TypeError(f"{fn.__name__}(spark, folder): folder is required")
            tables = SocialTables(source, data_dir)
        else:
            raise TypeError("expected SocialTables or SparkSession")
        return fn(tables, **kwargs)

    return run
