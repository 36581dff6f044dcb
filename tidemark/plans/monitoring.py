"""A lasting table of all mirror runs, and alerts for those that failed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import OBSERVATION_RULES, typed_observations
from tidemark.operators.lookups import broadcast_if_small
from tidemark.sources.delimited import lines_of_contents
from tidemark.sources.tables import materialize, read_table
from tidemark.streaming.workspace import fresh_folder

METRICS = (
    "page_id bigint, run_id bigint, listing_url string, started_at timestamp, finished_at timestamp, seconds double, "
    "succeeded boolean, files bigint, failed_files bigint, bytes bigint, raw_rows bigint, clean_rows bigint, previous_clean_rows bigint"
)
COUNTS = ["files", "failed_files", "bytes", "raw_rows", "clean_rows"]


def measure_runs(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per listing page: how its run went and how many rows it brought.

    Lines are split and counted where their file is read; only counts are
    shuffled. Failed runs are measured like all others."""
    ok = F.col("status") == 200
    files = fetches.groupBy("run_id").agg(
        F.max("fetched_at").alias("last_at"), F.count_if(ok).alias("files"), F.count_if(~ok).alias("failed_files"),
        F.sum(F.when(ok, F.length("content"))).alias("bytes"),
    )
    lines = lines_of_contents(fetches.filter(ok & F.col("name").startswith("px.data.")), carry=["run_id"])
    kept = F.expr(" AND ".join(f"({rule})" for rule in OBSERVATION_RULES.values()))
    rows = typed_observations(lines, keep=("run_id",)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept).alias("clean_rows")
    )
    runs = listings.select("page_id", "run_id", "listing_url", F.col("fetched_at").alias("started_at"), "status")
    runs = runs.join(files, "run_id", "left").join(rows, "run_id", "left").fillna(0, COUNTS)
    finished = F.greatest("started_at", "last_at")
    return runs.select(
        "page_id", "run_id", "listing_url", "started_at", finished.alias("finished_at"),
        ((F.unix_micros(finished) - F.unix_micros("started_at")) / 1e6).alias("seconds"),
        (ok & (F.col("files") > 0) & (F.col("failed_files") == 0)).alias("succeeded"), *COUNTS,
    )


def recorded_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs in the table at ``path``; none if there is no table yet."""
    try:
        return spark.read.schema(METRICS).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], METRICS)


def record_runs(spark: SparkSession, listings: DataFrame, fetches: DataFrame, path: str, alert: Callable[[DataFrame], None]) -> None:
    """Add the runs that the table at ``path`` lacks, each beside the rows of the
    last good run of its directory, and hand those that failed to ``alert``.

    Alerts go out before the runs are recorded. A job that stops in between
    sends them again when it is repeated, but never loses one."""
    known = recorded_runs(spark, path)
    new = listings.join(known.select("page_id"), "page_id", "left_anti")
    downloads = fetches.join(broadcast_if_small(new.select("run_id").distinct()), "run_id", "left_semi")
    measured = measure_runs(new, downloads).withColumn("new", F.lit(True))
    earlier = Window.partitionBy("listing_url").orderBy("started_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    last_good = F.last(F.when(F.col("succeeded"), F.col("clean_rows")), ignorenulls=True).over(earlier)
    runs = known.drop("previous_clean_rows").withColumn("new", F.lit(False)).unionByName(measured)
    added = materialize(runs.withColumn("previous_clean_rows", last_good).filter("new").drop("new"))
    if added.isEmpty():
        return
    alert(added.filter(~F.col("succeeded")))
    added.write.mode("append").parquet(path)


def append_to(path: str) -> Callable[[DataFrame], None]:
    """An alert channel that adds failed runs to the table at ``path``."""
    return lambda failed: failed.write.mode("append").parquet(path)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, files, bytes, rows and outcome of every mirror run beside the last
    good one. Failed runs also go to the table ``alerts`` next to the metrics."""
    root = fresh_folder(spark, "run-metrics")
    listings, fetches = (read_table(spark, tables_dir, t) for t in ("listings", "fetches"))
    record_runs(spark, listings, fetches, f"{root}/runs", append_to(f"{root}/alerts"))
    return recorded_runs(spark, f"{root}/runs")
