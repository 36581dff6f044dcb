"""Streaming jobs run over a folder of input tables: each starts its
streams with a trigger that processes everything present and stops, then
returns the result table. Outputs and progress go to a fresh folder under
the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import table_path
from tidemark.streaming import stateful
from tidemark.streaming.incremental import FactTables, read_clean_facts, run_clean_facts
from tidemark.streaming.workspace import fresh_folder


def incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the observation lines not yet processed into the two fact
    tables, then run again: the rerun appends nothing."""
    out = FactTables(fresh_folder(spark, "incremental_run"))
    source = table_path(tables_dir, "observations")
    run_clean_facts(spark, source, out)
    run_clean_facts(spark, source, out)
    return read_clean_facts(spark, out)


def streaming_yearly_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sums per series kept current from the observation stream."""
    return stateful.streaming_yearly_sums_job(
        spark, table_path(tables_dir, "observations"), fresh_folder(spark, "streaming_yearly_sums")
    )


def streaming_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every observation key kept from the stream."""
    return stateful.streaming_latest_revision_job(
        spark, table_path(tables_dir, "observations"), fresh_folder(spark, "streaming_latest_revision")
    )


def daily_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines and distinct series per file and UTC landing day."""
    return stateful.daily_landing_counts_job(
        spark, table_path(tables_dir, "observations"), fresh_folder(spark, "daily_landing_counts")
    )


def stream_dedupe_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw observation stream with exact repeated lines dropped."""
    return stateful.stream_dedupe_job(
        spark, table_path(tables_dir, "observations"), fresh_folder(spark, "stream_dedupe_raw")
    )
