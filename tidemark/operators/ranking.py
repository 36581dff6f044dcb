"""Yearly sums, ranking within a series and top-with-ties selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sums are compared after rounding, so the order in which doubles were added
# cannot break or make a tie.
RANK_DECIMALS = 6


def yearly_sums(obs: DataFrame) -> DataFrame:
    """Per series and year: sum of non-NULL values (NULL if none) and the row
    count. Partial aggregation before the shuffle keeps a series that holds a
    large share of all rows from landing whole in one task."""
    return obs.groupBy("series_id", "year").agg(
        F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("rows")
    )


def rank_in_series(sums: DataFrame, by: str = "value_sum") -> DataFrame:
    """Rank the years of each series by descending rounded sum. NULL sorts
    last; ties share a rank and leave a gap after them."""
    w = Window.partitionBy("series_id").orderBy(F.round(F.col(by), RANK_DECIMALS).desc_nulls_last())
    return sums.withColumn("rank", F.rank().over(w))


def top_with_ties(sums: DataFrame, by: str = "value_sum") -> DataFrame:
    """Every year of rank 1 per series, ties included. The rank filter is
    planned as a per-partition group limit before the window's shuffle."""
    return rank_in_series(sums, by).filter(F.col("rank") == 1).drop("rank")
