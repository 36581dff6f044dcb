"""Approximate and model-based views of the fact tables: distinct series per
sector, value quantiles per measure, outsized series, straight-line trends
and clusters of similar yearly profiles.

Each job first reduces the observations per series with an aggregate that
combines map-side (a count, a mergeable sketch, a sum), and only then joins
the series catalog, so the catalog join sees one row per series however
many rows the largest series holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import yearly_sums
from tidemark.plans import inputs
from tidemark.plans.catalog import merge_series_catalog
from tidemark.sources.tables import materialize

# Items kept per KLL sketch; its normalized rank error stays well under 1%.
QUANTILE_SKETCH_K = 2000
QUANTILES = (0.5, 0.9, 0.99)

# Share of all observation rows from which a series counts as outsized.
FREQUENT_SHARE = 0.01


def approx_series_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series with current observations per sector code.

    Rows are first reduced to one per series (map-side), so the figure is
    the exact distinct count at the cost of one shuffle of at most one row
    per series and partition; no sketch error is added."""
    series = inputs.clean_current(spark, tables_dir).groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    sectors = merge_series_catalog(spark, tables_dir).select("series_id", "sector_code")
    joined = series.join(sectors, "series_id", "left")
    return joined.groupBy("sector_code").agg(F.count(F.lit(1)).alias("series"))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current values per
    measure code, from KLL sketches built per series and merged per
    measure."""
    values = inputs.clean_current(spark, tables_dir).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    per_series = values.groupBy("series_id").agg(
        F.expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_K})").alias("sketch")
    )
    measures = merge_series_catalog(spark, tables_dir).select("series_id", "measure_code")
    joined = per_series.join(measures, "series_id", "left")
    merged = joined.groupBy("measure_code").agg(F.expr("kll_merge_agg_double(sketch)").alias("sketch"))
    ranks = ", ".join(f"{q}D" for q in QUANTILES)
    q = F.expr(f"kll_sketch_get_quantile_double(sketch, array({ranks}))")
    return merged.select("measure_code", q.alias("q")).select(
        "measure_code",
        F.get("q", 0).alias("p50"),
        F.get("q", 1).alias("p90"),
        F.get("q", 2).alias("p99"),
    )


def frequent_series(spark: SparkSession, tables_dir: str, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Series holding at least ``min_share`` of all cleaned observation
    rows, with their row count and share. Counts are exact: per-series
    counting combines map-side, and the total is one scalar. The counts
    (one row per series) are checkpointed, so the observations are scanned
    once for both the total and the filter."""
    counts = materialize(inputs.clean_facts(spark, tables_dir, keep=()).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows")
    ))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    if total == 0:
        return counts.limit(0).withColumn("share", F.lit(None).cast("double"))
    return counts.filter(F.col("rows") >= F.lit(min_share * total)).withColumn(
        "share", (F.col("rows") / F.lit(float(total))).cast("double")
    )


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line through each series' yearly sums of the
    full-history file (at least three points), projected one year past
    its last year."""
    sums = yearly_sums(inputs.clean_alldata(spark, tables_dir)).filter(F.col("value_sum").isNotNull())
    fit = sums.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("value_sum", "year").alias("slope"),
        F.regr_intercept("value_sum", "year").alias("intercept"),
        (F.max("year").cast("bigint") + 1).alias("next_year"),
    )
    # Sums are per year, so three points always span at least two years.
    return fit.filter(F.col("points") >= 3).select(
        "series_id", "points", "slope", "intercept", F.col("next_year").try_cast("int").alias("next_year"),
        (F.col("intercept") + F.col("slope") * F.col("next_year")).alias("forecast"),
    )


# Number of profile clusters and the seed that makes them reproducible.
PROFILE_CLUSTERS = 6
PROFILE_SEED = 7


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of each series' yearly sums in the full-history file: level,
    relative trend over its span, relative variability and coverage. All are
    plain aggregates per series."""
    sums = yearly_sums(inputs.clean_alldata(spark, tables_dir)).filter(F.col("value_sum").isNotNull())
    per = sums.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("value_sum").alias("mean"),
        F.stddev_pop("value_sum").alias("sd"),
        F.regr_slope("value_sum", "year").alias("slope"),
        (F.max("year").cast("bigint") - F.min("year") + 1).alias("span"),
    )
    scale = F.greatest(F.abs(F.col("mean")), F.lit(1e-9))
    return per.select(
        "series_id",
        "years",
        F.signum("mean") * F.log1p(F.abs(F.col("mean"))).alias("level"),
        F.coalesce(F.col("slope") * F.col("span") / scale, F.lit(0.0)).alias("trend"),
        F.coalesce(F.col("sd") / scale, F.lit(0.0)).alias("variability"),
        (F.col("years") / F.col("span")).alias("coverage"),
    ).toDF("series_id", "years", "level", "trend", "variability", "coverage")


def series_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series grouped into clusters of similar yearly profiles with
    distributed k-means over standardized shape features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # k-means passes over its input many times; a reliable checkpoint of
    # the per-series features keeps those passes off the raw observations.
    feats = materialize(profile_features(spark, tables_dir))
    # Extreme relative trends would dominate the distance, so the model sees
    # them on a log scale; the result has them as they are.
    scaled = feats.withColumn("log_trend", F.signum("trend") * F.log1p(F.abs("trend"))).withColumn(
        "log_variability", F.log1p("variability")
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["level", "log_trend", "log_variability", "coverage"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=PROFILE_CLUSTERS, seed=PROFILE_SEED, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(scaled)
    return model.transform(scaled).select(
        "series_id", F.col("cluster").cast("int").alias("cluster"), "years", "level", "trend", "variability", "coverage"
    )
