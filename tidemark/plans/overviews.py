"""Tables that people read: labelled observations, and what was loaded of what
the sources declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strict_int
from tidemark.operators.cleaning import CURRENT_FILE
from tidemark.operators.lookups import attach_labels
from tidemark.plans import inputs
from tidemark.plans.catalog import merge_series_catalog
from tidemark.plans.revisions import latest_revision


def analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current observation once, with its series' title and labels and its
    own footnote. Of several labels of a code the least counts, so that repeated
    lookup rows never repeat an observation."""
    pairs = {t: p.groupBy("code").agg(F.min("label").alias("label")) for t, p in inputs.all_lookup_pairs(spark, tables_dir).items()}
    codes = ["sector_code", "measure_code", "class_code", "duration_code", "seasonal_code"]
    # Labels go to the catalog first: it has far fewer rows than the observations.
    catalog = attach_labels(merge_series_catalog(spark, tables_dir).select("series_id", "series_title", *codes), pairs, [
        ("px_sector", "sector_code", "sector_name"),
        ("px_measure", "measure_code", "measure_text"),
        ("px_class", "class_code", "class_text"),
        ("px_duration", "duration_code", "duration_text"),
        ("px_seasonal", "seasonal_code", "seasonal"),
    ]).drop(*codes)
    current = latest_revision(spark, tables_dir).filter(F.col("source_file") == CURRENT_FILE)
    rows = attach_labels(current.join(catalog, "series_id", "left"), pairs, [("px_footnote", "footnote_codes", "footnote")])
    return rows.select(
        "series_id", "year", "period", "value", "series_title", "sector_name", "measure_text", "class_text", "duration_text",
        F.coalesce("seasonal", F.lit("Unknown")).alias("seasonal"), F.coalesce("footnote", F.lit("Unknown")).alias("footnote"),
    )


def population_nation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years that each population document has of each nation."""
    found = inputs.population(spark, tables_dir).groupBy("doc_id", "source_url", "fetched_at", "nation_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sort_array(F.collect_set("year")).alias("years")
    )
    missing = F.col("last_year").cast("bigint") - F.col("first_year") + 1 - F.size("years")
    return found.withColumn("missing_years", missing)


def quarter_number(year: Column, period: Column) -> Column:
    """Quarters since year 0; the annual period counts as the fourth quarter.
    NULL for other periods."""
    quarter = F.when(period.rlike(r"^Q0[1-5]\z"), F.least(F.substring(period, 3, 1).try_cast("int"), F.lit(4)))
    return year.cast("bigint") * 4 + quarter - 1


def quarter_name(number: Column) -> Column:
    return F.concat(F.floor(number / 4).cast("string"), F.lit(" Q0"), (F.pmod(number, F.lit(4)) + 1).cast("string"))


def catalog_span_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The span that each series declares beside the quarters that arrived."""
    declared = merge_series_catalog(spark, tables_dir).select(
        "series_id",
        quarter_number(strict_int("begin_year"), F.col("begin_period")).alias("begins"),
        quarter_number(strict_int("end_year"), F.col("end_period")).alias("ends"),
    )
    rows = inputs.clean_facts(spark, tables_dir, keep=()).select("series_id", quarter_number(F.col("year"), F.col("period")).alias("quarter"))
    observed = rows.groupBy("series_id").agg(F.min("quarter").alias("first"), F.max("quarter").alias("last"))
    return declared.join(observed, "series_id", "left").select(
        "series_id",
        quarter_name(F.col("begins")).alias("declared_first"), quarter_name(F.col("ends")).alias("declared_last"),
        quarter_name(F.col("first")).alias("observed_first"), quarter_name(F.col("last")).alias("observed_last"),
        (F.col("first") - F.col("begins")).alias("missing_start"), (F.col("ends") - F.col("last")).alias("missing_end"),
    )
