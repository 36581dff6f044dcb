"""Analytical answers over the cleaned tables: best years, statistics over a
year range, a series beside population, and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import ALLDATA_FILE, CURRENT_FILE, clean_observation_rows
from tidemark.operators.lookups import attach_labels
from tidemark.operators.ranking import rank_in_series, top_with_ties
from tidemark.operators.ranking import yearly_sums as sum_by_year
from tidemark.plans import inputs
from tidemark.plans.catalog import merge_series_catalog


def label_best_years(
    winners: DataFrame, series: DataFrame, pairs: dict[str, DataFrame], seasonal_key: str
) -> DataFrame:
    """Attach the six labels to the winning years.

    Winners are found before any join, so the label joins see one or a few
    rows per series. The catalog is a left join (an unknown series keeps NULL
    codes); the lookups are left joins on whole codes. Only footnote and
    seasonal get a default text."""
    catalog = series.select("series_id", *inputs.SERIES_CODE_COLUMNS)
    df = winners.join(catalog, "series_id", "left")
    df = attach_labels(df, pairs, [
        ("px_sector", "sector_code", "sector_name"),
        ("px_measure", "measure_code", "measure_text"),
        ("px_class", "class_code", "class_text"),
        ("px_duration", "duration_code", "duration_text"),
        ("px_footnote", "footnote_codes", "footnote_text"),
        ("px_seasonal", seasonal_key, "seasonal_text"),
    ])
    return df.select(
        "series_id",
        F.col("year").alias("best_year"),
        F.col("value_sum").alias("value"),
        "sector_name",
        "measure_text",
        F.coalesce("footnote_text", F.lit("Unknown")).alias("footnote"),
        "class_text",
        "duration_text",
        F.coalesce("seasonal_text", F.lit("Unknown")).alias("seasonal"),
    )


def best_year_of(
    spark: SparkSession, tables_dir: str, source_file: str = CURRENT_FILE, seasonal_key: str = "sector_code"
) -> DataFrame:
    """Each series' year(s) with the largest yearly sum, ties kept, labelled.

    ``seasonal_key`` names the catalog column matched against the seasonal
    lookup. The published answer matches the *sector* code there, which
    leaves the label mostly 'Unknown'; ``seasonal_code`` gives the label the
    series itself carries."""
    obs = inputs.clean_facts(spark, tables_dir, source_file, keep=())
    winners = top_with_ties(sum_by_year(obs)).drop("rows")
    return label_best_years(
        winners, inputs.clean_series(spark, tables_dir), inputs.all_lookup_pairs(spark, tables_dir), seasonal_key
    )


def best_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best year(s) per series in the current file, seasonal label matched
    on the sector code as the published answer does."""
    return best_year_of(spark, tables_dir, CURRENT_FILE, "sector_code")


def best_year_alldata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best year(s) per series over the full-history file."""
    return best_year_of(spark, tables_dir, ALLDATA_FILE, "sector_code")


def best_year_seasonal_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best year(s) per series with the seasonal label of the series' own
    seasonal code."""
    return best_year_of(spark, tables_dir, CURRENT_FILE, "seasonal_code")


def best_year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct series peak in each year, by sector label. Only
    the sector label is joined: the distinct count is the same whatever the
    other label joins would repeat."""
    obs = inputs.clean_facts(spark, tables_dir, CURRENT_FILE, keep=())
    winners = top_with_ties(sum_by_year(obs)).select("series_id", F.col("year").alias("best_year"))
    catalog = inputs.clean_series(spark, tables_dir).select("series_id", "sector_code")
    labelled = attach_labels(
        winners.join(catalog, "series_id", "left"), inputs.all_lookup_pairs(spark, tables_dir),
        [("px_sector", "sector_code", "sector_name")],
    )
    return labelled.groupBy("sector_name", "best_year").agg(F.countDistinct("series_id").alias("series"))


def yearly_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and year of the current file: sum of values and rows."""
    return sum_by_year(inputs.clean_current(spark, tables_dir))


def rank_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year of every series ranked by its rounded yearly sum."""
    ranked = rank_in_series(sum_by_year(inputs.clean_current(spark, tables_dir)))
    return ranked.select("series_id", "year", "value_sum", F.col("rank").cast("int").alias("rank"))


def population_stats(spark: SparkSession, tables_dir: str, first_year: int = 2013, last_year: int = 2018) -> DataFrame:
    """Mean and sample standard deviation of population over a year range,
    all nations together, as exactly one row."""
    pop = inputs.population(spark, tables_dir).filter(F.col("year").between(first_year, last_year))
    return pop.agg(
        F.avg("population").cast("double").alias("mean_population"),
        F.stddev_samp("population").alias("stddev_population"),
    )


def population_stats_by_nation(
    spark: SparkSession, tables_dir: str, first_year: int = 2013, last_year: int = 2018
) -> DataFrame:
    """Population mean and sample standard deviation per nation id."""
    pop = inputs.population(spark, tables_dir).filter(F.col("year").between(first_year, last_year))
    return pop.groupBy("nation_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("population").cast("double").alias("mean_population"),
        F.stddev_samp("population").alias("stddev_population"),
    )


def series_range_stats(spark: SparkSession, tables_dir: str, first_year: int = 2016, last_year: int = 2020) -> DataFrame:
    """Count, mean and sample standard deviation of each series' values
    over a year range of the current file."""
    obs = inputs.clean_current(spark, tables_dir).filter(F.col("year").between(first_year, last_year))
    return obs.groupBy("series_id").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def series_with_population(
    spark: SparkSession, tables_dir: str, series_id: str = "PXU850001300000001", period: str = "Q01"
) -> DataFrame:
    """One series and period of the current file by year, beside every
    population figure of that year as plain digits, or 'not available'.
    Rows come sorted by year."""
    raw = inputs.raw_observations(spark, tables_dir).filter(
        (F.col("source_file") == CURRENT_FILE) & F.col("series_id").contains(series_id)
    )
    obs = clean_observation_rows(raw, keep=()).filter(
        (F.col("series_id") == series_id) & (F.col("period") == period)
    )
    pop = inputs.population(spark, tables_dir).select(F.col("year").alias("p_year"), "population")
    joined = obs.join(pop, obs["year"] == pop["p_year"], "left")
    return joined.select(
        "year",
        "value",
        F.coalesce(F.col("population").cast("string"), F.lit("not available")).alias("population"),
    ).orderBy("year")


def label_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current series catalog with each code replaced by its label."""
    pairs = inputs.all_lookup_pairs(spark, tables_dir)
    df = merge_series_catalog(spark, tables_dir)
    df = attach_labels(df, pairs, [
        ("px_sector", "sector_code", "sector_name"),
        ("px_measure", "measure_code", "measure_text"),
        ("px_class", "class_code", "class_text"),
        ("px_duration", "duration_code", "duration_text"),
        ("px_footnote", "footnote_codes", "footnote_text"),
        ("px_seasonal", "seasonal_code", "seasonal_text"),
    ])
    return df.select(
        "series_id", "series_title", "sector_name", "measure_text", "class_text",
        "duration_text", "footnote_text", "seasonal_text",
    )
