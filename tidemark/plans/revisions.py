"""Revisions and derived views of the fact tables: the current value of
every observation key, revision history, coverage, period-over-period
change, roll-ups and pivots.

Winners are chosen by aggregates over structs (see
:mod:`tidemark.operators.latest`), and per-series work is pre-aggregated
before it meets the catalog, so a series or key holding a large share of the
rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import ALLDATA_FILE, CURRENT_FILE
from tidemark.operators.latest import latest_by_key
from tidemark.operators.lookups import broadcast_if_small
from tidemark.plans import inputs
from tidemark.plans.catalog import merge_series_catalog

OBSERVATION_KEY = ("source_file", "series_id", "year", "period")


def current_values(facts: DataFrame) -> DataFrame:
    """One row per (source_file, series_id, year, period): the latest
    landing wins, then the greatest value, then the greatest footnote (NULL
    lowest). ``revisions`` counts the key's rows. The result does not depend
    on how the input was split into batches."""
    latest = latest_by_key(
        facts, OBSERVATION_KEY, ["ingested_at", "value", "footnote_codes"], count_as="revisions"
    )
    return latest.select(*OBSERVATION_KEY, "value", "footnote_codes", "ingested_at", "revisions")


def latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every observation key of both files."""
    return current_values(inputs.clean_facts(spark, tables_dir, keep=("source_file", "ingested_at")))


def _latest_of(spark: SparkSession, tables_dir: str, source_file: str) -> DataFrame:
    facts = inputs.clean_facts(spark, tables_dir, source_file, keep=("source_file", "ingested_at"))
    return current_values(facts)


def revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation keys of the current file that landed with at least two
    distinct values (NULL is a value): first and latest value, number of
    distinct values and landings, first and last landing time.

    Two aggregation levels: per key and value, then per key. Both combine
    map-side, and the distinct count needs no expansion of the rows."""
    facts = inputs.clean_current(spark, tables_dir, keep=("ingested_at",))
    order = F.struct("ingested_at", "value", "footnote_codes")
    key = ["series_id", "year", "period"]
    per_value = facts.groupBy(*key, "value").agg(
        F.min(order).alias("f"), F.max(order).alias("l"), F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("a0"), F.max("ingested_at").alias("a1"),
    )
    per_key = per_value.groupBy(*key).agg(
        F.min("f").alias("f"), F.max("l").alias("l"), F.count(F.lit(1)).alias("distinct_values"),
        F.sum("n").alias("landings"), F.min("a0").alias("first_at"), F.max("a1").alias("last_at"),
    )
    return per_key.filter(F.col("distinct_values") >= 2).select(
        *key,
        F.col("f.value").alias("first_value"),
        F.col("l.value").alias("last_value"),
        "distinct_values",
        F.col("landings").cast("bigint").alias("landings"),
        "first_at",
        "last_at",
    )


def population_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One population figure per nation and year: the record of the most
    recently fetched document wins (then the greater doc id, then the later
    position in its data array)."""
    recs = inputs.population(spark, tables_dir).filter(F.col("nation_id").isNotNull())
    latest = latest_by_key(
        recs, ["nation_id", "year"], ["fetched_at", "doc_id", "pos"], ["nation", "population"], count_as="records"
    )
    return latest.select("nation_id", "year", "nation", "population", "doc_id", "records")


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year range, distinct years, missing years and rows of each series in
    the full-history file."""
    per_year = inputs.clean_alldata(spark, tables_dir).groupBy("series_id", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_series = per_year.groupBy("series_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years"), F.sum("n").alias("rows"),
    )
    return per_series.select(
        "series_id", "first_year", "last_year", "years",
        (F.col("last_year").cast("bigint") - F.col("first_year") + 1 - F.col("years")).cast("bigint").alias("missing_years"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each current full-history value from the same series and
    period one year earlier. The current values are one row per key, so a
    window over a series-period holds only its years; the previous row
    counts only when it is exactly one year earlier."""
    cur = _latest_of(spark, tables_dir, ALLDATA_FILE).select("series_id", "period", "year", "value")
    w = Window.partitionBy("series_id", "period").orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("value").over(w))
    return cur.select(
        "series_id", "period", "year", "value", previous.alias("previous_value")
    ).withColumn("change", F.col("value") - F.col("previous_value"))


def sector_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-file sums by sector and year, sector subtotals (level 1) and
    the grand total (level 2).

    Observations are summed per series and year before the catalog join, so
    the join and the roll-up see one row per series-year."""
    per_series_year = inputs.clean_current(spark, tables_dir).groupBy("series_id", "year").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")
    )
    sectors = merge_series_catalog(spark, tables_dir).select("series_id", "sector_code")
    joined = per_series_year.join(sectors, "series_id", "left")
    rolled = joined.rollup("sector_code", "year").agg(
        F.sum("s").alias("value_sum"), F.sum("n").alias("rows"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, 0).when(F.col("g") == 1, 1).otherwise(2)
    return rolled.select(
        "sector_code", "year", level.cast("int").alias("level"), "value_sum", F.col("rows").cast("bigint").alias("rows")
    )


# Periods laid out as columns by the quarter pivot, with their column names.
PIVOT_PERIODS = {"Q01": "q01", "Q02": "q02", "Q03": "q03", "Q04": "q04", "Q05": "q05"}


def quarter_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series and year of the current file with the current
    value of each quarter and of the annual figure as columns."""
    cur = _latest_of(spark, tables_dir, CURRENT_FILE)
    return cur.groupBy("series_id", "year").agg(
        *[F.max(F.when(F.col("period") == p, F.col("value"))).alias(c) for p, c in PIVOT_PERIODS.items()]
    )


def population_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly growth rate of each nation's current population figure; the
    previous figure counts only when it is exactly one year earlier."""
    cur = population_latest(spark, tables_dir).select("nation_id", "year", "population")
    w = Window.partitionBy("nation_id").orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("population").over(w))
    with_prev = cur.withColumn("previous_population", previous)
    rate = F.when(
        F.col("previous_population").isNotNull() & (F.col("previous_population") != 0),
        (F.col("population") - F.col("previous_population")).cast("double") / F.col("previous_population").cast("double"),
    )
    return with_prev.select("nation_id", "year", "population", "previous_population", rate.alias("growth_rate"))


def current_alldata_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in both files whose current values differ (NULL against
    a number differs; two NULLs agree). A NULL period is one key, as in
    the current values themselves. One grouping per key takes each
    file's value inside a struct, so a present NULL value is told apart from
    an absent row, and no join is needed."""
    latest = latest_revision(spark, tables_dir)
    key = ["series_id", "year", "period"]
    both = latest.groupBy(*key).agg(
        F.max(F.when(F.col("source_file") == CURRENT_FILE, F.struct("value"))).alias("c"),
        F.max(F.when(F.col("source_file") == ALLDATA_FILE, F.struct("value"))).alias("a"),
    )
    return both.filter(
        F.col("c").isNotNull() & F.col("a").isNotNull() & ~F.col("c.value").eqNullSafe(F.col("a.value"))
    ).select(*key, F.col("c.value").alias("current_value"), F.col("a.value").alias("alldata_value"))


def series_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per series in each file and their share of the file's rows.

    File totals come from the per-series counts (one tiny aggregate) and are
    sent to every task after a check of their number: a shuffle by file would
    put every series of a file into one task."""
    counts = inputs.clean_facts(spark, tables_dir).groupBy("source_file", "series_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = counts.groupBy("source_file").agg(F.sum("rows").alias("__total"))
    joined = counts.join(broadcast_if_small(totals), "source_file")
    return joined.select(
        "source_file", "series_id", "rows", (F.col("rows") / F.col("__total")).cast("double").alias("share")
    )


# Quarter periods and their number within a year.
QUARTERS = {"Q01": 1, "Q02": 2, "Q03": 3, "Q04": 4}


def series_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters missing inside each series' first-to-last quarter span in
    the current file, to flag incomplete series before years are ranked.

    Only the quarter periods Q01 to Q04 count (the annual Q05 figure does
    not). Distinct quarters are found per series first, map-side, so the
    per-series step sees at most one row per quarter."""
    quarter = F.coalesce(*[F.when(F.col("period") == p, F.lit(n)) for p, n in QUARTERS.items()])
    obs = inputs.clean_current(spark, tables_dir).select(
        "series_id", (F.col("year").cast("bigint") * 4 + quarter - 1).alias("q")
    ).filter(F.col("q").isNotNull())
    distinct = obs.groupBy("series_id", "q").agg(F.count(F.lit(1)).alias("n"))
    per = distinct.groupBy("series_id").agg(
        F.min("q").alias("first"), F.max("q").alias("last"), F.count(F.lit(1)).alias("quarters"), F.sum("n").alias("rows")
    )
    return per.select(
        "series_id",
        F.floor(F.col("first") / 4).cast("int").alias("first_year"),
        (F.pmod("first", F.lit(4)) + 1).cast("int").alias("first_quarter"),
        F.floor(F.col("last") / 4).cast("int").alias("last_year"),
        (F.pmod("last", F.lit(4)) + 1).cast("int").alias("last_quarter"),
        "quarters",
        (F.col("last") - F.col("first") + 1 - F.col("quarters")).alias("missing_quarters"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def population_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation-year pairs whose population figure differs between fetched
    documents: how many documents and distinct figures, the smallest and
    largest figure and their relative spread, to judge which fetch to trust.

    Figures are first reduced per (nation, year, figure), map-side, so a
    nation present in most documents is combined before the shuffle."""
    recs = inputs.population(spark, tables_dir).filter(F.col("nation_id").isNotNull())
    per_figure = recs.groupBy("nation_id", "year", "population").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_figure.groupBy("nation_id", "year").agg(
        F.count(F.lit(1)).alias("figures"),
        F.sum("n").cast("bigint").alias("records"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
    )
    docs = recs.groupBy("nation_id", "year").agg(F.countDistinct("doc_id").alias("documents"))
    spread = (F.col("max_population") - F.col("min_population")).cast("double") / F.greatest(
        F.abs(F.col("min_population")), F.lit(1)
    ).cast("double")
    return per_key.filter(F.col("figures") > 1).join(docs, ["nation_id", "year"]).select(
        "nation_id", "year", "documents", "records", "figures", "min_population", "max_population",
        spread.alias("relative_spread"),
    )
