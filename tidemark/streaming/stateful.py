"""Keyed results kept current while observation lines stream in.

Running aggregates live in Spark's state store, keyed by the result key, and
are emitted in *update* mode: each batch emits only keys it touched. Those
rows go to a :class:`~tidemark.streaming.changelog.ChangeLog`, so the
result table is exact after any split into batches, and a restarted stream
continues from its checkpoint without counting a row twice. No watermark is
set: a row is never dropped for arriving late. For large key spaces set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_spaces
from tidemark.operators.cleaning import CURRENT_FILE, clean_observation_rows
from tidemark.streaming.changelog import ChangeLog, upsert_sink
from tidemark.streaming.incremental import raw_stream

RAW_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes", "source_file", "ingested_at")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_yearly_sums(stream: DataFrame, log: ChangeLog, progress: str, available_now: bool = True):
    """Yearly sums per series of the current file's cleaned rows."""
    clean = clean_observation_rows(stream.filter(F.col("source_file") == CURRENT_FILE), keep=())
    sums = clean.groupBy("series_id", "year").agg(
        F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("rows")
    )
    w = sums.writeStream.outputMode("update").foreachBatch(upsert_sink(log)).option("checkpointLocation", progress)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_latest_revision(stream: DataFrame, log: ChangeLog, progress: str, available_now: bool = True):
    """Current value of every observation key: the greatest landing time,
    then value, then footnote wins, so a late row never replaces a newer
    one. ``revisions`` counts all rows of the key."""
    clean = clean_observation_rows(stream, keep=("source_file", "ingested_at"))
    key = ["source_file", "series_id", "year", "period"]
    latest = clean.groupBy(*key).agg(
        F.max(F.struct("ingested_at", "value", "footnote_codes")).alias("w"),
        F.count(F.lit(1)).alias("revisions"),
    ).select(*key, "w.value", "w.footnote_codes", "w.ingested_at", "revisions")
    w = latest.writeStream.outputMode("update").foreachBatch(upsert_sink(log)).option("checkpointLocation", progress)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_daily_landing_parts(stream: DataFrame, log: ChangeLog, progress: str, available_now: bool = True):
    """Line counts per file, UTC day of landing and trimmed series id.

    Distinct counts cannot be kept by a streaming aggregate, so the state
    holds one counter per (file, day, series); the daily figures are a small
    batch aggregate over those counters (:func:`daily_counts_of`)."""
    parts = stream.groupBy(
        "source_file",
        F.window("ingested_at", "1 day").getField("start").alias("window_start"),
        trim_spaces("series_id").alias("series"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    w = parts.writeStream.outputMode("update").foreachBatch(upsert_sink(log)).option("checkpointLocation", progress)
    return (w.trigger(availableNow=True) if available_now else w).start()


def daily_counts_of(parts: DataFrame) -> DataFrame:
    return parts.groupBy("source_file", "window_start").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count("series").alias("series")
    )


def row_digest(columns: list[Column]) -> Column:
    """32-byte SHA-256 of a row's values, taken over their JSON form: NULL
    is distinct from every text and field boundaries cannot shift. Pass
    timestamps as epoch microseconds; JSON prints them to milliseconds."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def start_dedupe(stream: DataFrame, table: str, progress: str, available_now: bool = True):
    """Raw lines with exact repeats dropped, across batches and restarts;
    all seven columns take part, NULL equal to NULL. The state keeps only a
    32-byte digest per distinct line, not the line."""
    parts = [F.col(c) for c in RAW_COLUMNS if c != "ingested_at"] + [F.unix_micros("ingested_at").alias("ingested_at")]
    keyed = stream.select(*RAW_COLUMNS).withColumn("__digest", row_digest(parts))
    distinct = keyed.dropDuplicates(["__digest"]).drop("__digest")
    w = distinct.writeStream.format("parquet").option("path", table).option("checkpointLocation", progress)
    return (w.trigger(availableNow=True) if available_now else w).start()


# ------------------------------------------------------------------- jobs
def streaming_yearly_sums_job(spark: SparkSession, source: str, root: str) -> DataFrame:
    log = ChangeLog(f"{root}/yearly_sums", ["series_id", "year"])
    _run(start_yearly_sums(raw_stream(spark, source), log, f"{root}/_progress/yearly_sums"))
    return log.read(spark, "series_id string, year int, batch_id bigint, value_sum double, rows bigint").select(
        "series_id", "year", "value_sum", "rows"
    )


def streaming_latest_revision_job(spark: SparkSession, source: str, root: str) -> DataFrame:
    key = ["source_file", "series_id", "year", "period"]
    log = ChangeLog(f"{root}/latest_revision", key)
    _run(start_latest_revision(raw_stream(spark, source), log, f"{root}/_progress/latest_revision"))
    empty = (
        "source_file string, series_id string, year int, period string, batch_id bigint, value double, "
        "footnote_codes string, ingested_at timestamp, revisions bigint"
    )
    return log.read(spark, empty).select(*key, "value", "footnote_codes", "ingested_at", "revisions")


def daily_landing_counts_job(spark: SparkSession, source: str, root: str) -> DataFrame:
    log = ChangeLog(f"{root}/daily_parts", ["source_file", "window_start", "series"])
    _run(start_daily_landing_parts(raw_stream(spark, source), log, f"{root}/_progress/daily_parts"))
    return daily_counts_of(
        log.read(spark, "source_file string, window_start timestamp, series string, batch_id bigint, lines bigint")
    )


def stream_dedupe_job(spark: SparkSession, source: str, root: str) -> DataFrame:
    table = f"{root}/distinct_lines"
    raw = raw_stream(spark, source)
    _run(start_dedupe(raw, table, f"{root}/_progress/distinct_lines"))
    return spark.read.schema(raw.schema).parquet(table).select(*RAW_COLUMNS)
