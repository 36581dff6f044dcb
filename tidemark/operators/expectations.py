"""Named row-quality rules.

A rule set maps a rule name to a SQL predicate. A row passes a rule only
when the predicate is true; NULL counts as failure. The same rule set drives
dropping, quarantining and counting, so the three always agree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _holds(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep only rows for which every rule holds."""
    if not rules:
        return df
    keep = None
    for predicate in rules.values():
        keep = _holds(predicate) if keep is None else keep & _holds(predicate)
    return df.filter(keep)


def failed_rules(rules: Mapping[str, str]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    flags = [F.when(~_holds(p), F.lit(name)) for name, p in rules.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Rows failing at least one rule, with a ``failed_rules`` array."""
    return df.withColumn("failed_rules", failed_rules(rules)).filter(
        F.size("failed_rules") > 0
    )


def rule_counts(df: DataFrame, table_name: str, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: rows checked and rows failing it.

    A single pass with partial aggregation; the result always has one row per
    rule, even for empty input."""
    aggs = [F.count(F.lit(1)).alias("checked_rows")]
    for i, p in enumerate(rules.values()):
        aggs.append(F.sum(F.when(~_holds(p), 1).otherwise(0)).alias(f"f{i}"))
    counted = df.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failed_rows"))
                for i, name in enumerate(rules)
            ]
        )
    )
    return counted.select(
        F.lit(table_name).alias("table_name"), F.col("checked_rows"), per_rule.alias("r")
    ).select("table_name", "r.rule", "checked_rows", "r.failed_rows")
