"""Cleaned views of the landed input tables, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import (
    ALLDATA_FILE,
    CURRENT_FILE,
    clean_lookup_rows,
    clean_observation_rows,
    clean_series_rows,
    flat_population,
)
from tidemark.operators.lookups import LOOKUPS, code_label
from tidemark.sources.tables import read_table

SERIES_CODE_COLUMNS = (
    "sector_code",
    "measure_code",
    "class_code",
    "duration_code",
    "footnote_codes",
    "seasonal_code",
)


def raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def clean_facts(spark: SparkSession, tables_dir: str, source_file: str | None = None,
                keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Cleaned observation rows, optionally of one source file. The file
    filter is applied to the raw column so it reaches the Parquet scan."""
    raw = raw_observations(spark, tables_dir)
    if source_file is not None:
        raw = raw.filter(F.col("source_file") == source_file)
    return clean_observation_rows(raw, keep)


def clean_current(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean_facts(spark, tables_dir, CURRENT_FILE, keep)


def clean_alldata(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean_facts(spark, tables_dir, ALLDATA_FILE, keep)


def clean_series(spark: SparkSession, tables_dir: str, keep_ingested_at: bool = False) -> DataFrame:
    return clean_series_rows(read_table(spark, tables_dir, "series"), keep_ingested_at)


def clean_lookup(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return clean_lookup_rows(read_table(spark, tables_dir, table))


def lookup_pairs(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Cleaned ``(code, label)`` pairs of one lookup table."""
    return code_label(read_table(spark, tables_dir, table), table)


def all_lookup_pairs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: lookup_pairs(spark, tables_dir, t) for t in LOOKUPS}


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, checked population records with their document context."""
    return flat_population(read_table(spark, tables_dir, "population_docs"))
