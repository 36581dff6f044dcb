"""The published answers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import RANK_DECIMALS
from tidemark.plans import inputs

MICROS_A_DAY = 86_400_000_000


def changes_of_best_years(rows: DataFrame) -> DataFrame:
    """Series whose best years at a month's end differ from those before, given
    cleaned ``rows`` (series_id, year, value, month).

    Rows are summed once, into one row per series, year and month. Running sums
    give the state at every month in which the series has new rows; in others it
    cannot change. All steps after the sums use one partitioning, by series."""
    sums = rows.groupBy("series_id", "year", "month").agg(F.sum("value").alias("added")).repartition("series_id")
    months = sums.groupBy("series_id").agg(F.collect_set("month").alias("months"))
    years = sums.groupBy("series_id", "year").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "added"))).alias("added")
    )
    states = years.join(months, "series_id").select(
        "series_id", "year", "added", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month")
    )
    of_year = Window.partitionBy("series_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    of_month = Window.partitionBy("series_id", "month")
    totals = states.select("series_id", "year", "month", F.round(F.sum(F.try_element_at("added", "month")).over(of_year), RANK_DECIMALS).alias("total"))
    best = (
        totals.withColumn("best_value", F.max("total").over(of_month))
        .filter(F.col("total").eqNullSafe(F.col("best_value")))
        .groupBy("series_id", "month")
        .agg(F.sort_array(F.collect_list("year")).alias("best_years"), F.first("best_value").alias("best_value"))
    )
    before = F.lag("best_years").over(Window.partitionBy("series_id").orderBy("month"))
    return (
        best.withColumn("previous_years", F.coalesce(before, F.array().cast("array<int>")))
        .filter("best_years != previous_years")
        .select("month", "series_id", "best_years", "previous_years", "best_value")
    )


def best_year_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of the best years of the current file, by month of landing in
    UTC. Applying all changes in order gives the best years of today."""
    rows = inputs.clean_current(spark, tables_dir, keep=("ingested_at",))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / MICROS_A_DAY).cast("int"))
    return changes_of_best_years(rows.withColumn("month", F.trunc(day, "month")))
