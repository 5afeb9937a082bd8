"""Table jobs: loading, constraint checks, rewrites and the shared count tables.

Jobs that produce tables write them below a fresh folder of the shared
working area (``spark.checkpoint.dir``) unless given an output path, and
return a DataFrame read back from what they wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.functions import fold_key, folded
from engagekit.operators import quality
from engagekit.operators.stats import photo_stats, tag_stats, user_stats
from engagekit.operators.tables import assign_dense_ids as _dense_ids
from engagekit.operators.tables import update_where
from engagekit.session import new_work_dir
from engagekit.sources.dataset import SocialTables, dataset_job
from engagekit.sources.writer import write_and_read as _written
from engagekit.sources.writer import write_table


def _frames(t: SocialTables) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in schemas.TABLE_NAMES}


@dataset_job
def load_dataset(t: SocialTables) -> DataFrame:
    """Open the nine tables with their declared schemas and register them as views.

    Returns table_name and row_count (stored rows, repeats included). A
    missing table or a column that cannot be read as its declared type
    raises when the table is opened.
    """
    t.register_views()
    counts = [t.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in schemas.TABLE_NAMES]
    return reduce(lambda a, b: a.unionByName(b), counts)


@dataset_job
def duplicate_keys(t: SocialTables) -> DataFrame:
    """Every key value held by more than one stored row, per declared key."""
    return quality.duplicate_keys(_frames(t))


@dataset_job
def orphan_rows(t: SocialTables) -> DataFrame:
    """Every referenced user, photo or tag id that does not exist, per foreign key."""
    return quality.orphan_rows(_frames(t))


@dataset_job
def column_violations(t: SocialTables) -> DataFrame:
    """Rows breaking each column rule: required values, lengths, 32-bit ranges."""
    return quality.column_violations(_frames(t))


def _load_levels() -> list[list[str]]:
    """Tables grouped so that each group's parents are in earlier groups."""
    parents = {name: {p for tbl, _, p in schemas.FOREIGN_KEYS if tbl == name and p != name}
               for name in schemas.TABLE_NAMES}
    levels, done = [], set()
    while len(done) < len(parents):
        level = [n for n in schemas.TABLE_NAMES if n not in done and parents[n] <= done]
        levels.append(level)
        done.update(level)
    return levels


def _path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataset_job
def load_with_constraints(t: SocialTables, out_dir: str | None = None) -> DataFrame:
    """Load all tables as the source database would, rejecting rule breakers.

    Tables load in dependency order. Each table is written once, split by
    status: ``<out>/<table>/status=accepted`` holds the accepted rows and
    ``<out>/<table>/status=rejected`` is the quarantine, with ``rule`` naming
    the first rule each row breaks. Children check their references against
    the accepted rows read back from disk, which also cuts the lineage.
    Returns table_name, accepted, rejected.
    """
    spark = t.spark
    out = out_dir or new_work_dir(spark, "load_with_constraints")
    accepted: dict[str, DataFrame] = {}
    written_schema: dict[str, object] = {}

    def load(name: str) -> None:
        raw = t.table(name)
        marked = quality.accept_rows(name, raw, accepted, quality.hot_reference_keys(name, raw))
        status = F.when(F.col("_rule").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        written = marked.withColumn("status", status).withColumnRenamed("_rule", "rule")
        written.write.partitionBy("status").parquet(f"{out}/{name}")
        written_schema[name] = written.schema
        good = f"{out}/{name}/status=accepted"
        accepted[name] = (spark.read.schema(schemas.SCHEMAS[name]).parquet(good)
                          if _path_exists(spark, good)
                          else spark.createDataFrame([], schemas.SCHEMAS[name]))

    # Tables whose parents are all accepted load together, as concurrent jobs.
    for level in _load_levels():
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(load, level))
    tallies = [spark.read.schema(written_schema[name]).parquet(f"{out}/{name}")
               .groupBy("status").count()
               .select(F.lit(name).alias("table_name"), "status", "count")
               for name in schemas.TABLE_NAMES]
    tallied = (reduce(lambda a, b: a.unionByName(b), tallies).groupBy("table_name")
               .agg(F.sum(F.when(F.col("status") == "accepted", F.col("count")).otherwise(0))
                    .cast("long").alias("accepted"),
                    F.sum(F.when(F.col("status") == "rejected", F.col("count")).otherwise(0))
                    .cast("long").alias("rejected")))
    names = spark.createDataFrame([(n,) for n in schemas.TABLE_NAMES], "table_name string")
    return (names.join(tallied, "table_name", "left")
            .fillna(0, subset=["accepted", "rejected"]))


@dataset_job
def assign_dense_ids(t: SocialTables) -> DataFrame:
    """New dense comment ids 1..n in insertion order (time, nulls last, then old id)."""
    comments = t.comments.select("id", "created_at").distinct()
    out = _dense_ids(comments, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return out.select("id", "new_id")


def rename_values(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Rewrite ``column`` to ``new`` where it equals ``old`` ignoring case and accents."""
    return update_where(df, fold_key(column) == F.lit(folded(old)), {column: F.lit(new)})


@dataset_job
def rename_engagement_type(t: SocialTables, old: str = "Like", new: str = "Heart",
                           table_root: str | None = None) -> DataFrame:
    """Rewrite the interaction log so that engagement type ``old`` reads ``new``; returns what was written.

    Every row is kept, repeats included. Matching ignores case and accents
    but not spaces. The result replaces the content of the table kept at
    ``table_root`` (by default a new one in the shared folder) atomically.
    """
    from engagekit.sources.writer import read_current, replace_table
    root = table_root or new_work_dir(t.spark, "user_interactions")
    replace_table(rename_values(t.user_interactions, "Engagement_Type", old, new), root)
    return read_current(t.spark, root)


def rename_engagement_type_in_place(spark, table_root: str, old: str = "Like",
                                    new: str = "Heart") -> str:
    """Rewrite the interaction log kept at ``table_root`` and swap it in atomically.

    ``table_root`` holds versions written by ``sources.writer.replace_table``;
    readers see the old rows or the new ones, never a mix. Returns the new
    version's path.
    """
    from engagekit.sources.writer import read_current, replace_table
    current = read_current(spark, table_root)
    return replace_table(rename_values(current, "Engagement_Type", old, new), table_root)


@dataset_job
def build_photo_stats(t: SocialTables, out_path: str | None = None) -> DataFrame:
    """Write the per-photo count table (likers, comments, tags) and read it back."""
    ps = photo_stats(t).select("photo_id", "user_id", "created_dat", "likes", "comments", "tags")
    return _written(ps, "photo_stats", out_path)


@dataset_job
def build_user_stats(t: SocialTables, out_path: str | None = None) -> DataFrame:
    """Write the per-user count table and read it back."""
    us = user_stats(t)
    return _written(us, "user_stats", out_path)


@dataset_job
def build_tag_stats(t: SocialTables, out_path: str | None = None) -> DataFrame:
    """Write the per-tag count table (photos, likes, comments) and read it back."""
    return _written(tag_stats(t), "tag_stats", out_path)


def append_comments(target: DataFrame, batch: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Append a batch of comments to ``target``, rejecting ids already present.

    Writes the combined table to ``<out>/comments`` and the rejected batch
    rows, with the reason, to ``<out>/rejected``; returns the combined table
    read back.
    """
    from engagekit.operators.tables import append_new_rows
    spark = target.sparkSession
    out = out_dir or new_work_dir(spark, "append_comments")
    cols = [f.name for f in schemas.COMMENTS.fields]
    combined, rejected = append_new_rows(target.select(*cols), batch.select(*cols), ["id"])
    write_table(combined, f"{out}/comments")
    write_table(rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/comments")


def fill_photo_created(photos: DataFrame, now) -> DataFrame:
    """Photos inserted without ``created_dat`` get one load time ``now`` for the whole insert."""
    from engagekit.operators.tables import fill_default
    out = fill_default(photos, "created_dat", now, "timestamp_ntz")
    return out.select("id", "image_url", "user_id", "created_dat")
