"""Session settings and the shared working folder.

``build_session`` creates a session with the settings the plans are written
for: adaptive execution (runtime partition coalescing, skew-join splitting,
broadcast conversion from measured sizes), UTC wall clock and ANSI arithmetic
so that counter overflow is an error instead of a wrapped number.

Every job that writes intermediate or output tables does so below the folder
named by ``spark.checkpoint.dir``; on a cluster that is a shared file system,
so the files outlive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (every like pair and comment id seen) lives in RocksDB
    # on local disk rather than in executor memory; changelog checkpoints
    # upload only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(largest_shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan sizing for a data set whose largest shuffle moves ``largest_shuffle_bytes``.

    Adaptive execution only merges small shuffle partitions; it never splits
    a large one outside a skewed join. So every shuffle starts with enough
    partitions for about ``partition_bytes`` each at the largest stage
    (rounded up to a power of two, at least 200), and adaptive execution
    coalesces them toward the same size for smaller stages. Scan splits
    match, so a task reads about as much as it shuffles.
    """
    parts = max(200, -(-int(largest_shuffle_bytes) // partition_bytes))
    parts = 1 << (parts - 1).bit_length()
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "engagekit",
                  conf: dict[str, str] | None = None,
                  largest_shuffle_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``largest_shuffle_bytes`` (e.g. the stored size of the likes table)
    adds ``cluster_conf`` sizing; ``conf`` entries override everything.
    """
    sizing = cluster_conf(largest_shuffle_bytes) if largest_shuffle_bytes else {}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: writing job state to a machine-local
    folder would not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that all executors can reach")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/engagekit/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
