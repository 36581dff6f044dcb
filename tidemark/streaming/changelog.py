"""A keyed result table kept current by a stream.

Each micro-batch writes the rows it changed into a fresh attempt folder and
then records ``(batch_id, folder)`` in an append-only commit list. A batch
that is replayed after a restart finds its commit and writes nothing, so a
row is never counted twice; an attempt that died before its commit is never
read. Readers take, per key, the row of the highest committed batch.
:meth:`ChangeLog.compact` folds the log into a snapshot, which stands for all
batches up to its own: readers open the newest snapshot and later batches only.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_by_key

COMMIT_SCHEMA = "batch_id bigint, folder string, snapshot boolean"


class ChangeLog:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path).fillna(False, "snapshot")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def commit(self, rows: DataFrame, batch_id: int, snapshot: bool) -> None:
        """Write ``rows`` to a folder of their own, then make it count."""
        folder = f"{self.path}/attempts/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(folder)
        entry = rows.sparkSession.createDataFrame([(batch_id, folder, snapshot)], COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.commits_path)

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        done = self.commits(changed.sparkSession).filter((F.col("batch_id") == batch_id) & ~F.col("snapshot"))
        if done.isEmpty():
            self.commit(changed, batch_id, snapshot=False)

    def current_folders(self, spark: SparkSession) -> dict[int, str]:
        """Folders to read by batch: the newest snapshot and what follows it."""
        commits = self.commits(spark)
        start = commits.filter("snapshot").agg(F.max("batch_id").alias("start"))
        current = commits.join(F.broadcast(start)).filter(
            "start IS NULL OR batch_id > start OR batch_id = start AND snapshot"
        )
        return {r.batch_id: r.folder for r in current.groupBy("batch_id").agg(F.min("folder").alias("folder")).collect()}

    def latest(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        log = spark.read.parquet(*folders.values())
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        return latest_by_key(log, self.keys, ["batch_id"], values)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        folders = self.current_folders(spark)
        if folders:
            return self.latest(spark, folders)
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        return spark.createDataFrame([], schema)

    def compact(self, spark: SparkSession) -> None:
        """Replace the batches so far by one snapshot of the current table."""
        folders = self.current_folders(spark)
        if len(folders) > 1:
            self.commit(self.latest(spark, folders), max(folders), snapshot=True)


def upsert_sink(log: ChangeLog):
    """A ``foreachBatch`` function recording each batch's changed rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)

    return sink
