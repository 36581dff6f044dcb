"""Triggered incremental loads of the observation lines.

Each run takes every input row not yet processed, appends its cleaned rows
to the current and full-history fact tables, and stops. Progress is kept
per output table in its own checkpoint. The Parquet file sink commits a
batch's files through its metadata log, so files of a batch that was
interrupted mid-write are never read, and the restarted batch writes them
again: the tables equal one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import ALLDATA_FILE, CURRENT_FILE, clean_observation_rows
from tidemark.streaming.workspace import MAX_FILE_AGE

FACT_TABLES = {"pr_data_current": CURRENT_FILE, "pr_data_alldata": ALLDATA_FILE}
FACT_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes", "source_file")
FACT_SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string, source_file string"
)


# Files per micro-batch: a triggered run still takes everything present,
# but commits progress every batch, so a restart redoes at most one batch.
MAX_FILES_PER_BATCH = 1000


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """The raw table at ``path`` read as a stream. The schema is taken from
    a batch read, as file streams need one up front; old files are never
    skipped for their age. A table stored as one file is streamed from its
    folder, restricted to that file name."""
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    bare = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(bare.split("://")[-1]):
        folder, _, name = bare.rpartition("/")
        return reader.option("pathGlobFilter", glob_escape(name)).parquet(folder or "/")
    return reader.parquet(path)


def glob_escape(name: str) -> str:
    """A glob that matches exactly ``name``."""
    return "".join(f"[{c}]" if c in "*?[]{}\\" else c for c in name)


@dataclass
class FactTables:
    """Locations of the cleaned fact tables and their stream progress."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def progress(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"


def start_clean_facts(
    spark: SparkSession, source: str, out: FactTables, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH,
    available_now: bool = True,
):
    """Start one stream per fact table; returns the started queries."""
    raw = raw_stream(spark, source, max_files_per_trigger)
    clean = clean_observation_rows(raw).select(*FACT_COLUMNS)
    queries = []
    for name, file in FACT_TABLES.items():
        writer = (
            clean.filter(F.col("source_file") == file)
            .writeStream.format("parquet")
            .option("checkpointLocation", out.progress(name))
            .option("path", out.table(name))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        queries.append(writer.start())
    return queries


def run_clean_facts(
    spark: SparkSession, source: str, out: FactTables, max_files_per_trigger: int | None = MAX_FILES_PER_BATCH
) -> None:
    """One triggered run: process everything present, then stop."""
    for q in start_clean_facts(spark, source, out, max_files_per_trigger):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_clean_facts(spark: SparkSession, out: FactTables) -> DataFrame:
    """Both fact tables as one DataFrame; only committed batches are read."""
    parts = [spark.read.schema(FACT_SCHEMA).parquet(out.table(name)) for name in FACT_TABLES]
    return parts[0].unionByName(parts[1])


POPULATION_COLUMNS = ("nation_id", "year", "nation", "population")
POPULATION_SCHEMA = "nation_id string, year int, nation string, population bigint"


def run_population(spark: SparkSession, source: str, table: str, progress: str,
                   max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> None:
    """One triggered run appending the records of API documents not yet
    processed: parsed, typed and checked, one row per record."""
    from tidemark.operators.cleaning import flat_population

    docs = raw_stream(spark, source, max_files_per_trigger)
    records = flat_population(docs).select(*POPULATION_COLUMNS)
    q = (
        records.writeStream.format("parquet").option("path", table).option("checkpointLocation", progress)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
