"""Cleaning of the raw tables: trimming, typing and the row rules.

All steps are projections and filters, so they run the same on a batch
DataFrame and on a stream, and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.json_text import is_json
from tidemark.functions.text import strict_double, strict_int, trim_spaces
from tidemark.operators.expectations import expect_or_drop

# Values of source_file naming the two fact files.
CURRENT_FILE = "px.data.0.Current"
ALLDATA_FILE = "px.data.1.AllData"

# Audit and rescue columns added by the raw load; cleaned tables drop them.
LINEAGE_COLUMNS = ("_rescued_data", "source_file", "ingested_at")

# Row rules of the cleaned fact tables, the series catalog and population.
OBSERVATION_RULES = {
    "series_id_not_null": "series_id IS NOT NULL",
    "year_not_null": "year IS NOT NULL",
}
SERIES_RULES = {"series_id_not_null": "series_id IS NOT NULL"}
POPULATION_RULES = {
    "year_not_null": "year IS NOT NULL",
    "population_not_null": "population IS NOT NULL",
}

OBSERVATION_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")


def typed_observations(raw: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Trim the five data columns, type ``year`` and ``value``; rows are not
    dropped here. Columns named in ``keep`` pass through unchanged."""
    return raw.select(
        trim_spaces("series_id").alias("series_id"),
        strict_int("year").alias("year"),
        trim_spaces("period").alias("period"),
        strict_double("value").alias("value"),
        trim_spaces("footnote_codes").alias("footnote_codes"),
        *[F.col(c) for c in keep],
    )


def clean_observation_rows(raw: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Typed observations that pass both fact rules."""
    return expect_or_drop(typed_observations(raw, keep), OBSERVATION_RULES)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip outer spaces from column names; case is kept."""
    return df.toDF(*[c.strip(" ") for c in df.columns])


def add_lineage(df: DataFrame) -> DataFrame:
    """Add ``source_file`` (the file a row was read from, from the file
    source's hidden ``_metadata`` column) and ``ingested_at`` (load time)."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    )


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the rescue and audit columns if present."""
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every top-level string column in one projection; other types
    stay as they are. Names are back-quoted, so dots and spaces are safe."""
    return df.select(
        *[
            (trim_spaces(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")).alias(f.name)
            for f in df.schema.fields
        ]
    )


def clean_series_rows(raw: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """Series catalog: lineage dropped, every text column trimmed, rows with
    a NULL series id dropped. Repeats are kept."""
    cols = [F.col(f"`{c}`") for c in raw.columns if c not in LINEAGE_COLUMNS]
    if keep_ingested_at:
        cols.append(F.col("ingested_at"))
    return expect_or_drop(trim_strings(raw.select(*cols)), SERIES_RULES)


def clean_lookup_rows(raw: DataFrame) -> DataFrame:
    """A code lookup with lineage dropped and all text trimmed; no rules."""
    return trim_strings(drop_lineage(raw))


# Schema of one population record of the API document's ``data`` array.
POPULATION_RECORD_SCHEMA = (
    "array<struct<`Nation ID`:string, Nation:string, Year:int, Population:double>>"
)


def population_records(docs: DataFrame) -> DataFrame:
    """All records of every population document, before the rules.

    ``data`` is taken as JSON text, then read as an array of records; a lone
    object counts as one record. ``has_records`` is false when the body or
    its ``data`` cannot be read as records. Year is kept only when it is a
    JSON integer; population is a number truncated toward zero.
    """
    data = F.from_json(F.when(is_json(F.col("body")), F.col("body")), "struct<data:string>").getField("data")
    parsed = docs.select(
        "doc_id",
        "fetched_at",
        "source_url",
        F.from_json(data, POPULATION_RECORD_SCHEMA).alias("records"),
    )
    return parsed.select(
        "doc_id",
        "fetched_at",
        "source_url",
        F.col("records").isNotNull().alias("has_records"),
        F.posexplode_outer("records").alias("pos", "r"),
    ).select(
        "doc_id",
        "fetched_at",
        "source_url",
        "has_records",
        "pos",
        F.col("r").getField("Nation ID").alias("nation_id"),
        F.col("r").getField("Nation").alias("nation"),
        F.col("r").getField("Year").alias("year"),
        F.col("r").getField("Population").alias("population_value"),
        F.col("r").getField("Population").try_cast("bigint").alias("population"),
    )


def flat_population(docs: DataFrame) -> DataFrame:
    """Typed population records passing both rules, with document context."""
    recs = population_records(docs).filter(F.col("has_records") & F.col("pos").isNotNull())
    return expect_or_drop(recs, POPULATION_RULES)
