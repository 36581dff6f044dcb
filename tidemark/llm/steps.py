"""Cut a long job into steps that survive lost executors."""

from __future__ import annotations

import gc
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.workspace import work_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def quoted(names: list[str]) -> list[Column]:
    """Columns by name, whatever characters the names have."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


#: Python lets go of a plan about a second late, and Spark of what the plan
#: holds one collection after that.
RELEASE_ROUNDS, RELEASE_SECONDS = 3, 1.5


def free_disk(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that are done.

    It does so once the driver collects their plans as garbage. A driver with
    free memory may not do that before the disks of the executors are full."""
    gc.collect()
    for _ in range(RELEASE_ROUNDS):
        time.sleep(RELEASE_SECONDS)
        spark.sparkContext._jvm.System.gc()


#: Most rows of a table that is sent to every executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows;
    Spark joins it by a shuffle otherwise."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
