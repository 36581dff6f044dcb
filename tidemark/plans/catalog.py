"""The series catalog as a keyed table: current row per series and the
history of its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_by_key
from tidemark.plans import inputs

# Attribute columns of a catalog row, in table order after the series id.
SERIES_ATTRIBUTES = (
    "sector_code", "measure_code", "class_code", "duration_code", "footnote_codes",
    "seasonal_code", "series_title", "begin_year", "begin_period", "end_year", "end_period",
)


def keyed_series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog rows with a usable key and their landing time."""
    return inputs.clean_series(spark, tables_dir, keep_ingested_at=True).filter(F.col("series_id") != "")


def merge_series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per series: the latest landing wins; ties on landing
    time go to the greatest row in column order. Deterministic, so merging
    the same input again changes nothing."""
    rows = keyed_series_rows(spark, tables_dir)
    merged = latest_by_key(rows, ["series_id"], ["ingested_at", *SERIES_ATTRIBUTES], count_as="rows_seen")
    return merged.select("series_id", *SERIES_ATTRIBUTES, "ingested_at", "rows_seen")


def series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each series' attributes with its validity span.

    A window over each series' landings, in landing order, marks the rows
    whose attributes differ from the previous row (NULL equal to NULL); a
    running sum of the marks numbers the versions. Exact repeats never start
    a version; they are collapsed first by an aggregate that combines
    map-side, so a series landed many times over does not bring every copy
    into its window."""
    rows = keyed_series_rows(spark, tables_dir).select("series_id", *SERIES_ATTRIBUTES, "ingested_at").distinct()
    w = Window.partitionBy("series_id").orderBy("ingested_at", *SERIES_ATTRIBUTES)
    same = None
    for c in SERIES_ATTRIBUTES:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.row_number().over(w) == 1
    marked = rows.withColumn("__start", F.when(first | ~same, 1).otherwise(0))
    marked = marked.withColumn(
        "version", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    versions = marked.filter(F.col("__start") == 1).select(
        "series_id", "version", *SERIES_ATTRIBUTES, F.col("ingested_at").alias("valid_from")
    )
    nxt = Window.partitionBy("series_id").orderBy("version")
    return versions.withColumn("valid_to", F.lead("valid_from").over(nxt))
