"""Shuffle sizing for large data sets."""

from engagekit.session import PARTITION_BYTES, cluster_conf

TB = 1024 ** 4


def test_partitions_hold_about_the_target_size():
    conf = cluster_conf(30 * TB)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts & (parts - 1) == 0
    assert 30 * TB / parts <= PARTITION_BYTES < 2 * 30 * TB / parts
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(parts)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_small_data_keeps_at_least_the_default_partition_count():
    assert cluster_conf(0)["spark.sql.shuffle.partitions"] == "256"
    assert cluster_conf(1024)["spark.sql.shuffle.partitions"] == "256"
