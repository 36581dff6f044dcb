"""How far published values can be trusted: later revisions, breaks with
neighbouring years, changes that contradict their own index, and bends in the
long-run trend.

Each job first reduces the landed lines to one value per observation, with
aggregates that combine before the shuffle. The windows then run over the years
of a series, however often its lines were landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import ALLDATA_FILE
from tidemark.plans import inputs
from tidemark.plans.catalog import merge_series_catalog
from tidemark.plans.revisions import OBSERVATION_KEY, QUARTERS, current_values, latest_revision

MICROS_A_DAY = 86_400_000_000
#: Days after the first publication at which revisions are measured.
REVISION_AGES = (90, 180, 360, 720)
#: A value is suspect if its gap is more than this many times the usual one.
SUSPECT_SCORE = 5
#: Years that each side of a break must have.
YEARS_A_SIDE = 3
#: Squared errors this close, as a share of the squared values, are equal.
TIE = 1e-10

INDEX, QUARTERLY_CHANGE, YEARLY_CHANGE = "0", "1", "2"
ALIKE = ["sector_code", "measure_code", "class_code", "seasonal_code"]


def is_finite(value: Column) -> Column:
    """False for NULL, infinities and NaN."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def quarterly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values of the quarters of the full-history file."""
    facts = inputs.clean_alldata(spark, tables_dir, keep=("source_file", "ingested_at"))
    return current_values(facts.filter(F.col("period").isin(*QUARTERS))).select("series_id", "year", "period", "value")


def values_by_age(rows: DataFrame, ages: tuple[int, ...] = REVISION_AGES) -> DataFrame:
    """First value of each observation and its value ``age_days`` later, given
    cleaned ``rows`` with their landing time. Ages that the rows do not reach yet,
    and values that are no finite numbers, are left out."""
    landed = F.unix_micros("ingested_at").alias("at")
    # Of lines landed at the same time the greatest value counts.
    landings = rows.groupBy(*OBSERVATION_KEY, landed).agg(F.max("value").alias("value"))
    landings = landings.withColumn("first_at", F.min("at").over(Window.partitionBy(*OBSERVATION_KEY)))

    def value_after(days: int) -> Column:
        seen = F.col("at") <= F.col("first_at") + days * MICROS_A_DAY
        return F.max(F.when(seen, F.struct("at", "value"))).getField("value")

    aged = F.array(*[F.struct(F.lit(d).alias("age_days"), value_after(d).alias("value")) for d in ages])
    values = landings.groupBy(*OBSERVATION_KEY).agg(F.min("first_at").alias("first_at"), value_after(0).alias("first_value"), aged.alias("aged"))
    newest = rows.agg(F.max(F.unix_micros("ingested_at"))).scalar()
    return (
        values.filter(is_finite(F.col("first_value")))
        .select(*OBSERVATION_KEY, "first_at", "first_value", F.inline("aged"))
        .filter(is_finite(F.col("value")) & (F.col("first_at") + F.col("age_days") * F.lit(MICROS_A_DAY) <= newest))
        .drop("first_at")
    )


def revision_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far values have moved from their first publication after 90 to 720
    days, by measure and unit. Series without a catalog row form a group too."""
    values = values_by_age(inputs.clean_facts(spark, tables_dir, keep=("source_file", "ingested_at")))
    moved = F.col("value") - F.col("first_value")
    # One row per series and age meets the catalog.
    per_series = values.groupBy("series_id", "age_days").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(moved > 0).alias("raised"), F.count_if(moved < 0).alias("lowered"),
        F.sum(F.abs(moved)).alias("moved"),
    )
    codes = merge_series_catalog(spark, tables_dir).select("series_id", "measure_code", "duration_code")
    return per_series.join(codes, "series_id", "left").groupBy("measure_code", "duration_code", "age_days").agg(
        F.sum("observations").alias("observations"), F.sum("raised").alias("raised"), F.sum("lowered").alias("lowered"),
        (F.sum("moved") / F.sum("observations")).alias("mean_abs_revision"),
    )


def derived_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published percent change beside the one that its index series gives.

    The index of a series has the same sector, measure, class and seasonal
    adjustment. ``recomputed`` is NULL where it lacks one of the two quarters."""
    catalog = merge_series_catalog(spark, tables_dir).select("series_id", "duration_code", *ALIKE)
    indexes = catalog.filter(F.col("duration_code") == INDEX).groupBy(*ALIKE).agg(F.min("series_id").alias("index_series_id"))
    changes = catalog.filter(F.col("duration_code").isin(QUARTERLY_CHANGE, YEARLY_CHANGE)).join(indexes, ALIKE, "left")

    quarter = F.col("year").cast("bigint") * 4 + F.substring("period", 3, 1).cast("int")
    history = quarterly_history(spark, tables_dir).filter(F.col("value").isNotNull()).withColumn("quarter", quarter)
    published = history.join(changes.select("series_id", "duration_code", "index_series_id"), "series_id")

    in_order = Window.partitionBy("series_id").orderBy("quarter")
    usable = history.filter(is_finite(F.col("value")) & (F.col("value") > 0)).join(indexes.select(F.col("index_series_id").alias("series_id")), "series_id", "left_semi")
    index_values = usable.select(
        F.col("series_id").alias("index_series_id"), "quarter", F.col("value").alias("now"),
        F.max("value").over(in_order.rangeBetween(-1, -1)).alias("quarter_before"),
        F.max("value").over(in_order.rangeBetween(-4, -4)).alias("year_before"),
    )
    recomputed = F.when(
        F.col("duration_code") == QUARTERLY_CHANGE, 100 * (F.pow(F.col("now") / F.col("quarter_before"), F.lit(4)) - 1)
    ).otherwise(100 * (F.col("now") / F.col("year_before") - 1))
    return published.join(index_values, ["index_series_id", "quarter"], "left").select(
        "series_id", "year", "period", "duration_code", "value", "index_series_id", recomputed.alias("recomputed")
    )


def strongest_breaks(points: DataFrame) -> DataFrame:
    """The year that best splits the ``points`` (series_id, year, value) of each
    series into two straight lines, with the slopes of both.

    Running moments from either end give the errors of every split in one pass
    over a series. They are taken of values less their mean, which keeps them
    exact where a series moves little around a high level."""
    series = Window.partitionBy("series_id")
    level = points.withColumn("y", F.col("value") - F.avg("value").over(series)).withColumn("x", F.col("year").cast("double"))
    sides = {
        "before": series.orderBy("year").rowsBetween(Window.unboundedPreceding, 0),
        "after": series.orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1),
    }
    moments = level.select(
        "series_id", "year", F.count(F.lit(1)).over(series).alias("points"), F.sum(F.col("value") * F.col("value")).over(series).alias("squares"),
        *[
            F.struct(
                F.count(F.lit(1)).over(w).alias("n"), F.var_pop("x").over(w).alias("xx"), F.covar_pop("x", "y").over(w).alias("xy"),
                F.var_pop("y").over(w).alias("yy"),
            ).alias(side)
            for side, w in sides.items()
        ],
    )

    def errors(side: str) -> Column:
        s = F.col(side)
        return s["n"] * F.greatest(s["yy"] - s["xy"] * s["xy"] / s["xx"], F.lit(0.0))

    splits = moments.filter((F.col("before.n") >= YEARS_A_SIDE) & (F.col("after.n") >= YEARS_A_SIDE))
    splits = splits.withColumn("errors", errors("before") + errors("after"))
    least = splits.withColumn("least", F.min("errors").over(series))
    found = least.filter(F.col("errors") <= F.col("least") + TIE * F.col("squares")).groupBy("series_id").agg(
        F.min_by(F.struct("points", "year", "before", "after"), "year").alias("b")
    )
    slopes = [F.round(F.col(f"b.{side}.xy") / F.col(f"b.{side}.xx"), 9).alias(f"slope_{side}") for side in sides]
    return found.select("series_id", "b.points", F.col("b.year").alias("break_year"), *slopes)


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year after which each series' long-run trend changed most. A year
    counts with the mean of its quarters."""
    values = quarterly_history(spark, tables_dir).filter(is_finite(F.col("value")))
    return strongest_breaks(values.groupBy("series_id", "year").agg(F.avg("value").alias("value")))


def suspect_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values far from the median of the same period in the two years before and
    after, measured by how far the values of their series usually are from it."""
    series = ["source_file", "series_id"]
    current = latest_revision(spark, tables_dir).filter(is_finite(F.col("value"))).select(*OBSERVATION_KEY, "value")
    # Both windows below use this one partitioning.
    current = current.repartition(*series).withColumn("at", F.col("year").cast("bigint"))
    years = Window.partitionBy(*series, "period").orderBy("at")
    near = F.sort_array(F.concat(
        F.collect_list("value").over(years.rangeBetween(-2, -1)), F.collect_list("value").over(years.rangeBetween(1, 2))
    ))
    size = F.size("near")
    middle = [F.get("near", F.floor((size - odd) / 2).cast("int")) for odd in (1, 0)]
    judged = current.withColumn("near", near).filter(size >= 2).withColumn("expected", (middle[0] + middle[1]) / 2)
    gaps = judged.withColumn("gap", F.round(F.abs(F.col("value") - F.col("expected")), 6))
    usual = gaps.withColumn("usual_gap", F.median("gap").over(Window.partitionBy(*series)))
    scored = usual.withColumn("score", F.when(F.col("usual_gap") != 0, F.round(F.col("gap") / F.col("usual_gap"), 6)))
    return scored.filter((F.col("score") > SUSPECT_SCORE) | ((F.col("usual_gap") == 0) & (F.col("gap") > 0))).select(
        *OBSERVATION_KEY, "value", "expected", "usual_gap", "score"
    )
