"""Spark settings the jobs are designed for.

Adaptive execution sizes shuffle partitions from measured map output,
splits skewed join partitions and turns joins against small measured sides
into broadcasts; RocksDB keeps large streaming state off the JVM heap. The
checkpoint folder must be storage every executor shares."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str, checkpoint_dir: str, shuffle_partitions: int | None = None,
                  master: str | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` and the given checkpoint
    folder. ``shuffle_partitions`` is the starting partition count for
    shuffles; adaptive execution coalesces it to the measured data."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
