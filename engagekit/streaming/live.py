"""Engagement counts kept current while likes and comments arrive as streams.

Both jobs read likes and comments with Structured Streaming (file sources
here; any streaming source with the same columns works) and count each like
pair and comment id once, however often or late it arrives. Nothing is
dropped for naming a user or photo that does not exist yet: those tables are
consulted when the counts are read, so a like that arrives before its photo
or its author counts from the moment that row is there.

* ``start_photo_engagement``: streaming de-duplication; each micro-batch adds
  one set of counts per photo, and per user for users not yet known.
* ``start_event_times``: a like counts at its *earliest* time, and an earlier
  copy may arrive after a later one. A streaming aggregation keeps the
  earliest time of each like pair and comment id (JVM state store, no
  Python); each micro-batch adds one set with the keys it touched. Hourly
  counts and each day's trending tags are read from it. Event time carries a
  30-day watermark; key state is kept without timeout, since a repeated like
  may come any time later and must still count once.
* ``start_visits``: each micro-batch adds the visits of its own new actions.
  Visits that come close enough are one visit, in whatever order they are
  joined, so a late action may close the gap between two earlier ones.

Sets are keyed by batch id, so a batch that is replayed after a failure
replaces its own set. Every ``MERGE_EVERY`` batches all sets are merged into
one. Progress lives in the checkpoint folder: restarting a job with the same
folders resumes where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from engagekit import schemas
from engagekit.operators import clean
from engagekit.session import new_work_dir
from engagekit.sources.dataset import SocialTables, dataset_job, read_table, table_path

LATENESS = "30 days"
#: Micro-batches after which their sets are merged into one.
MERGE_EVERY = 60

COUNTS = "photo_id long, unknown_user long, likes long, comments long"
VISITS = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, posts long, likes long, comments long"
#: A visit ends when its user does nothing for this many minutes.
PAUSE_MINUTES = 30
TIMES = "kind string, photo_id long, user_id long, member long, first_at timestamp_ntz"


def stream_path(root: str, name: str) -> str:
    """A path a file stream source can watch for table ``name``.

    A table stored as one file is watched through a glob that matches only
    that file (a file source needs a folder or a pattern).
    """
    path = table_path(root, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, base = os.path.split(path)
        return f"{folder}/[{base[0]}]{base[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    # Files may land in sub-folders of the watched folder (one per export).
    reader = spark.readStream.schema(schemas.SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def engagement_events(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """(kind, photo_id, user_id, member, created_at) of every like and comment.

    ``member`` is the liker for a like and the comment id for a comment, so
    (kind, photo_id, member) identifies one like pair or one comment.
    """
    def of(df: DataFrame, kind: str, member: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "photo_id", "user_id", F.col(member).alias("member"), "created_at")
    return of(likes, "like", "user_id").unionByName(of(comments, "comment", "id"))


def _merged_batches(spark: SparkSession, folder: str) -> list[int]:
    """Last batch of every complete merged set below ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/merged/upto=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]


def _read_sets(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest merged set and the sets of later batches; empty before the first batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/sets")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    last = max(_merged_batches(spark, folder), default=-1)
    later = (spark.read.schema(f"{schema}, batch_id long").parquet(f"{folder}/sets")
             .filter(F.col("batch_id") > last).drop("batch_id"))
    return later if last < 0 else later.unionByName(
        spark.read.schema(schema).parquet(f"{folder}/merged/upto={last}"))


def _start(df: DataFrame, mode: str, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame],
           checkpoint: str, available_now: bool, prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
           merge_every: int = MERGE_EVERY) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{folder}/sets/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0 and batch_id not in _merged_batches(batch.sparkSession, folder):
            merge(_read_sets(batch.sparkSession, folder, schema)).write.mode("overwrite").parquet(
                f"{folder}/merged/upto={batch_id}")

    writer = (df.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint).queryName(f"engagement_{os.path.basename(folder)}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))


def start_photo_engagement(events: DataFrame, read_users: Callable[[SparkSession], DataFrame], table_root: str,
                           checkpoint: str, available_now: bool = True,
                           merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep like and comment counts per photo at ``table_root``.

    ``read_users`` opens the users table anew for each micro-batch. Counts are
    combined before the shuffle by photo, so a viral photo is one row per task.
    """
    def counted(batch: DataFrame) -> DataFrame:
        known = read_users(batch.sparkSession).select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
        unknown = F.when(F.col("known").isNull(), F.col("user_id"))
        return (batch.join(known, "user_id", "left").groupBy("photo_id", unknown.alias("unknown_user"))
                .agg(F.count_if(F.col("kind") == "like").alias("likes"),
                     F.count_if(F.col("kind") == "comment").alias("comments")))

    distinct = events.drop("created_at").dropDuplicates(["kind", "photo_id", "member"])
    return _start(distinct, "append", table_root, COUNTS, lambda df: _sum_counts(df, "photo_id", "unknown_user"),
                  checkpoint, available_now, counted, merge_every)


def read_photo_engagement(t: SocialTables, table_root: str) -> DataFrame:
    """Current counts of every existing photo with a like or comment by an existing user."""
    counts = _read_sets(t.spark, table_root, COUNTS)
    waited = counts.filter("unknown_user IS NOT NULL").join(
        clean.user_keys(t, "unknown_user"), "unknown_user", "left_semi")
    total = _sum_counts(counts.filter("unknown_user IS NULL").unionByName(waited), "photo_id")
    return total.join(clean.photo_keys(t), "photo_id", "left_semi").select("photo_id", "likes", "comments")


def _earliest(times: DataFrame) -> DataFrame:
    return times.groupBy("kind", "photo_id", "user_id", "member").agg(F.min("first_at").alias("first_at"))


def start_event_times(events: DataFrame, table_root: str, checkpoint: str, available_now: bool = True,
                      lateness: str = LATENESS, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Maintain the earliest time of every like pair and comment id at ``table_root``."""
    timed = (events.filter(F.col("created_at").isNotNull())
             .withColumn("event_time", F.col("created_at").cast("timestamp"))
             .withWatermark("event_time", lateness).withColumnRenamed("created_at", "first_at"))
    return _start(_earliest(timed), "update", table_root, TIMES, _earliest, checkpoint, available_now,
                  merge_every=merge_every)


def _counts_by(t: SocialTables, table_root: str, period) -> DataFrame:
    """(photo_id, period, likes, comments) by existing users; a key's time can only have moved earlier."""
    times = _earliest(_read_sets(t.spark, table_root, TIMES)).join(clean.user_keys(t), "user_id", "left_semi")
    return times.groupBy("photo_id", period.alias("period")).agg(
        F.count_if(F.col("kind") == "like").alias("likes"), F.count_if(F.col("kind") == "comment").alias("comments"))


def read_hourly_engagement(t: SocialTables, table_root: str) -> DataFrame:
    """window_start, likes, comments for every hour with at least one event."""
    hour = F.date_trunc("hour", "first_at").cast("timestamp_ntz")
    counts = _counts_by(t, table_root, hour).join(clean.photo_keys(t), "photo_id", "left_semi")
    return _sum_counts(counts, "period").withColumnRenamed("period", "window_start")


def read_trending_tags(t: SocialTables, table_root: str, top: int = 10) -> DataFrame:
    """Each day's tags with most likes plus comments on their photos; ties share a rank."""
    per_tag = _sum_counts(_counts_by(t, table_root, F.to_date("first_at")).join(clean.tag_pairs(t), "photo_id"),
                          "period", "tag_id")
    most = Window.partitionBy("period").orderBy((F.col("likes") + F.col("comments")).desc())  # at most all tags
    return (per_tag.withColumn("rank", F.rank().over(most)).filter(F.col("rank") <= top)
            .join(t.tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
            .select(F.col("period").alias("day"), "tag_name", "likes", "comments", "rank"))


def _events_from_folder(t: SocialTables, max_files_per_trigger: int | None) -> DataFrame:
    likes, comments = (read_stream(t.spark, stream_path(t.root, name), name, max_files_per_trigger)
                       for name in ("likes", "comments"))
    return engagement_events(likes, comments)


@dataset_job
def live_photo_engagement(t: SocialTables, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the per-photo stream over the folder's likes and comments to the end.

    ``work_dir`` holds the photo table and the checkpoint; passing the same
    folder again resumes from the checkpoint.
    """
    root = work_dir or new_work_dir(t.spark, "live_photo_engagement")
    start_photo_engagement(_events_from_folder(t, max_files_per_trigger),
                           lambda spark: read_table(spark, t.root, "users"), f"{root}/table", f"{root}/checkpoint",
                           merge_every=merge_every).awaitTermination()
    return read_photo_engagement(t, f"{root}/table")


def _event_times(t: SocialTables, root: str, max_files_per_trigger: int | None, merge_every: int) -> str:
    start_event_times(_events_from_folder(t, max_files_per_trigger), f"{root}/table", f"{root}/checkpoint",
                      merge_every=merge_every).awaitTermination()
    return f"{root}/table"


@dataset_job
def live_hourly_engagement(t: SocialTables, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the event-time stream over the folder's likes and comments to the end; hourly counts."""
    root = work_dir or new_work_dir(t.spark, "live_hourly_engagement")
    return read_hourly_engagement(t, _event_times(t, root, max_files_per_trigger, merge_every))


@dataset_job
def live_trending_tags(t: SocialTables, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the event-time stream over the folder's likes and comments to the end; each day's top tags."""
    root = work_dir or new_work_dir(t.spark, "live_trending_tags")
    return read_trending_tags(t, _event_times(t, root, max_files_per_trigger, merge_every))


def user_actions(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """(user_id, kind, item_id, at) of every timed post, like and comment; copies of a row are equal here too."""
    def of(df: DataFrame, kind: str, item: str, at: str) -> DataFrame:
        return df.filter(F.col(at).isNotNull()).select(
            "user_id", F.lit(kind).alias("kind"), F.col(item).alias("item_id"), F.col(at).alias("at"))
    return (of(photos, "posts", "id", "created_dat").unionByName(of(likes, "likes", "photo_id", "created_at"))
            .unionByName(of(comments, "comments", "id", "created_at")))


def join_visits(visits: DataFrame) -> DataFrame:
    """Visits with less than the pause between them made one; the order in which this is done doesn't matter.

    A user's visits are sorted once. The last part of each joined visit knows its start and end, and its counts
    are those since the last part of the one before, so no task holds a table of joined visits.
    """
    kinds = ("posts", "likes", "comments")
    order = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    before, so_far = (order.rowsBetween(Window.unboundedPreceding, row) for row in (-1, 0))
    pause = F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    new = F.coalesce(F.col("visit_start") >= F.max("visit_end").over(before) + pause, F.lit(True))
    ends = visits.withColumn("new", new).select(
        "user_id", "visit_start", "visit_end", F.coalesce(F.lead("new").over(order), F.lit(True)).alias("last"),
        F.max(F.when(F.col("new"), F.col("visit_start"))).over(so_far).alias("first_start"),
        F.max("visit_end").over(so_far).alias("last_end"), *[F.sum(kind).over(so_far).alias(kind) for kind in kinds])
    return ends.filter("last").select(
        "user_id", F.col("first_start").alias("visit_start"), F.col("last_end").alias("visit_end"),
        *[(F.col(kind) - F.coalesce(F.lag(kind).over(order), F.lit(0))).alias(kind) for kind in kinds])


def visits_of(actions: DataFrame) -> DataFrame:
    """The visits that distinct ``actions`` make.

    Actions in the same half hour of the clock always share a visit. They are counted first, so that even
    an account that never rests has only one row for each of them when its actions are put in order.
    """
    slot = F.floor(F.unix_seconds(F.col("at").cast("timestamp")) / (60 * PAUSE_MINUTES))
    return join_visits(actions.groupBy("user_id", slot.alias("slot")).agg(
        F.min("at").alias("visit_start"), F.max("at").alias("visit_end"),
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("posts", "likes", "comments")]).drop("slot"))


def start_visits(actions: DataFrame, table_root: str, checkpoint: str, available_now: bool = True,
                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the visits of every user at ``table_root``; a repeated action counts once, however late."""
    return _start(actions.dropDuplicates(["kind", "user_id", "item_id", "at"]), "append", table_root, VISITS, join_visits,
                  checkpoint, available_now, visits_of, merge_every)


def read_visits(t: SocialTables, table_root: str) -> DataFrame:
    """Current visits of existing users."""
    return (join_visits(_read_sets(t.spark, table_root, VISITS)).join(clean.user_keys(t), "user_id", "left_semi")
            .select("user_id", "visit_start", "visit_end", "posts", "likes", "comments"))


@dataset_job
def live_user_visits(t: SocialTables, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run the visits stream over the folder's photos, likes and comments to the end; every user's visits."""
    root = work_dir or new_work_dir(t.spark, "live_user_visits")
    actions = user_actions(*[read_stream(t.spark, stream_path(t.root, name), name, max_files_per_trigger)
                             for name in ("photos", "likes", "comments")])
    start_visits(actions, f"{root}/table", f"{root}/checkpoint", merge_every=merge_every).awaitTermination()
    return read_visits(t, f"{root}/table")
