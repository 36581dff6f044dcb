"""Cleaned tables and data-quality reports: what the row rules keep, what
they drop and why, and which keys or codes fail to connect."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import (
    ALLDATA_FILE,
    CURRENT_FILE,
    OBSERVATION_RULES,
    POPULATION_RULES,
    SERIES_RULES,
    drop_lineage,
    population_records,
    trim_strings,
    typed_observations,
)
from tidemark.operators.expectations import quarantine, rule_counts
from tidemark.functions.text import strict_int, trim_spaces
from tidemark.operators.lookups import LOOKUPS, broadcast_if_small
from tidemark.plans import inputs
from tidemark.sources.tables import read_table


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, checked observation rows of both fact files; ``source_file``
    says which of the two cleaned tables a row belongs to."""
    return inputs.clean_facts(spark, tables_dir)


def clean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series catalog trimmed, lineage dropped, NULL ids dropped."""
    return inputs.clean_series(spark, tables_dir)


def clean_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six code lookups, trimmed, in one ``(lookup, code, label,
    sort_sequence)`` table; no row is dropped."""
    parts = []
    for table, (code, label) in LOOKUPS.items():
        df = inputs.clean_lookup(spark, tables_dir, table)
        parts.append(
            df.select(
                F.lit(table).alias("lookup"),
                F.col(f"`{code}`").alias("code"),
                F.col(f"`{label}`").alias("label"),
                F.col("sort_sequence"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def flatten_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per population record passing both rules."""
    return inputs.population(spark, tables_dir).select("nation_id", "year", "nation", "population")


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and rows failing, per table and rule; seven rows."""
    raw = inputs.raw_observations(spark, tables_dir)
    current = typed_observations(raw.filter(F.col("source_file") == CURRENT_FILE), keep=())
    alldata = typed_observations(raw.filter(F.col("source_file") == ALLDATA_FILE), keep=())
    series = trim_strings(drop_lineage(read_table(spark, tables_dir, "series")))
    pop = population_records(read_table(spark, tables_dir, "population_docs")).filter(F.col("pos").isNotNull())
    return reduce(
        DataFrame.unionByName,
        [
            rule_counts(current, "pr_data_current", OBSERVATION_RULES),
            rule_counts(alldata, "pr_data_alldata", OBSERVATION_RULES),
            rule_counts(series, "pr_series", SERIES_RULES),
            rule_counts(pop, "population", POPULATION_RULES),
        ],
    )


def quarantine_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw observation lines the fact rules drop, with the rules they fail."""
    raw = inputs.raw_observations(spark, tables_dir)
    flagged = raw.select(
        *raw.columns,
        trim_spaces("series_id").alias("__sid"),
        strict_int("year").alias("__year"),
    )
    out = quarantine(
        flagged,
        {"series_id_not_null": "__sid IS NOT NULL", "year_not_null": "__year IS NOT NULL"},
    )
    return out.select(
        "series_id", "year", "period", "value", "footnote_codes", "source_file", "ingested_at", "failed_rules"
    )


def quarantine_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population documents that yield no records, and records dropped by
    the rules, each with the reason."""
    recs = population_records(read_table(spark, tables_dir, "population_docs"))
    empty_docs = recs.filter(~F.col("has_records")).select(
        "doc_id",
        F.lit(None).cast("string").alias("nation_id"),
        F.lit(None).cast("string").alias("nation"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("double").alias("population"),
        F.array(F.lit("no_records")).alias("failed_rules"),
    )
    dropped = quarantine(recs.filter(F.col("pos").isNotNull()), POPULATION_RULES).select(
        "doc_id", "nation_id", "nation", "year", F.col("population_value").alias("population"), "failed_rules"
    )
    return empty_docs.unionByName(dropped)


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with cleaned observations but no cleaned catalog row.

    Observations are aggregated per series first, so the anti join sees one
    row per series rather than one per observation."""
    per_series = inputs.clean_facts(spark, tables_dir, keep=()).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    known = inputs.clean_series(spark, tables_dir).select("series_id").distinct()
    return per_series.join(known, "series_id", "left_anti")


# Catalog column and lookup table behind each kind of code.
CODE_KINDS = {
    "sector": ("sector_code", "px_sector"),
    "measure": ("measure_code", "px_measure"),
    "class": ("class_code", "px_class"),
    "duration": ("duration_code", "px_duration"),
    "footnote": ("footnote_codes", "px_footnote"),
    "seasonal": ("seasonal_code", "px_seasonal"),
}


def unlabeled_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used by the catalog that have no row in their lookup, with the
    number of distinct series using each."""
    series = inputs.clean_series(spark, tables_dir)
    used = series.select(
        "series_id",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("code_kind"), F.col(c).alias("code")) for k, (c, _) in CODE_KINDS.items()])
        ).alias("u"),
    ).select("u.code_kind", "u.code", "series_id").filter(F.col("code").isNotNull())
    labelled = reduce(
        DataFrame.unionByName,
        [
            inputs.lookup_pairs(spark, tables_dir, table).select(F.lit(kind).alias("code_kind"), "code")
            for kind, (_, table) in CODE_KINDS.items()
        ],
    ).distinct()
    missing = used.join(broadcast_if_small(labelled), ["code_kind", "code"], "left_anti")
    return missing.groupBy("code_kind", "code").agg(F.countDistinct("series_id").alias("series_count"))


def lookup_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes that occur in more than one row after trimming, with
    how many raw spellings and distinct labels they have. Each such code
    repeats the rows it labels in every label join."""
    parts = []
    for table, (code, label) in LOOKUPS.items():
        raw = read_table(spark, tables_dir, table)
        parts.append(raw.select(
            F.lit(table).alias("lookup"),
            F.col(f"`{code}`").alias("raw_code"),
            trim_spaces(code).alias("code"),
            trim_spaces(label).alias("label"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    grouped = rows.groupBy("lookup", "code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("raw_code").alias("spellings"),
        F.countDistinct("label").alias("labels"),
    )
    return grouped.filter(F.col("rows") > 1)


def split_series_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one series id that cleaning keeps apart, such as by a no-break
    space: each gets its own sums and best year. Ids are compared without white
    space of any kind and with a to z as capitals."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.regexp_replace("series_id", r"\p{IsWhite_Space}", ""), letters, letters.upper())
    ids = inputs.clean_facts(spark, tables_dir, keep=()).groupBy("series_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("plain_id", plain)
    split = ids.groupBy("plain_id").agg(F.count(F.lit(1)).alias("spellings")).filter("spellings > 1")
    catalog = inputs.clean_series(spark, tables_dir).select("series_id").distinct().withColumn("listed", F.lit(True))
    return ids.join(split, "plain_id").join(catalog, "series_id", "left").select(
        "plain_id", "series_id", "rows", F.coalesce("listed", F.lit(False)).alias("in_catalog")
    )
