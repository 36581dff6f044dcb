"""Code lookups and label joins.

Lookup tables are a handful of rows and do not grow with the data, but they
are still only broadcast after a bounded row count proves it; beyond the
bound the join falls back to a shuffle join chosen by Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import clean_lookup_rows

# Each lookup table with its code column and label column, as in the files.
LOOKUPS = {
    "px_sector": ("sector_code", "sector_name"),
    "px_measure": ("measure_code", "measure_text"),
    "px_class": ("class_code", "class_text"),
    "px_duration": ("duration_code", "duration_text"),
    "px_footnote": ("footnote_code", "footnote_text"),
    "px_seasonal": ("Seasonal_code", "Seasonal_text"),
}

# Largest lookup (in rows) that is shipped to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the table turns out to be large."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_each_if_small(tables: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, DataFrame]:
    """:func:`broadcast_if_small` for several tables with one Spark job: the
    bounded counts of all tables are computed together."""
    parts = [
        df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        for name, df in tables.items()
    ]
    if not parts:
        return {}
    counts = {r.t: r.n for r in reduce(DataFrame.unionByName, parts).collect()}
    return {name: F.broadcast(df) if counts[name] <= max_rows else df for name, df in tables.items()}


def code_label(raw_lookup: DataFrame, table: str) -> DataFrame:
    """Cleaned ``(code, label)`` pairs of one lookup table, repeats kept."""
    code, label = LOOKUPS[table]
    return clean_lookup_rows(raw_lookup).select(
        F.col(f"`{code}`").alias("code"), F.col(f"`{label}`").alias("label")
    )


def attach_labels(df: DataFrame, pairs: dict[str, DataFrame], joins: list[tuple[str, str, str]]) -> DataFrame:
    """Attach several labels: ``joins`` lists ``(lookup table, left key,
    label name)``. The lookups' sizes are checked together in one job."""
    sized = broadcast_each_if_small({t: pairs[t] for t, _, _ in joins})
    for table, key, label in joins:
        df = attach_label(df, sized[table], key, label, checked=True)
    return df


def attach_label(
    df: DataFrame, pairs: DataFrame, left_key: str, label_name: str, checked: bool = False,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join ``df`` to a ``(code, label)`` lookup on ``df[left_key] ==
    code``. A miss gives a NULL label; a repeated code repeats the row.
    With ``checked``, ``pairs`` has already been through a size check."""
    right = pairs.select(F.col("code").alias(f"__code_{label_name}"), F.col("label").alias(label_name))
    if not checked:
        right = broadcast_if_small(right, max_rows)
    joined = df.join(right, F.col(left_key) == F.col(f"__code_{label_name}"), "left")
    return joined.drop(f"__code_{label_name}")
