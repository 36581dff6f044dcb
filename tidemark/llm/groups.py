"""Equal rows and linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.steps import settled

SALTS = 256


def with_first(rows: DataFrame, key: str, row_id: str, name: str) -> DataFrame:
    """``rows`` with the smallest ``row_id`` of those with an equal ``key``
    as ``name``. A key that many rows share is spread over salts, both when
    its rows are combined and when they get the result."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int"))
    firsts = (
        salted.groupBy(key, "salt").agg(F.min(row_id).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(key)))
    )
    return salted.join(firsts, [key, "salt"]).drop("salt")


def both_ends(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) in both directions."""
    back = F.struct(F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.select(F.inline(F.array(F.struct("u", "v"), back)))


def are_stars(edges: DataFrame) -> bool:
    """Whether every node points at one other, which points at none."""
    ends = edges.select(F.explode(F.array(*[
        F.struct(F.col(end).alias("node"), F.lit(points).alias("points")) for end, points in (("u", 1), ("v", 0))
    ])).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.points").alias("out"), F.count("*").alias("n"))
    return nodes.filter("out > 1 OR out = 1 AND n > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked ``id`` with the
    smallest id it is connected to as ``class_id``.

    Every round points nodes at the smallest of their neighbours, first the
    larger neighbours of each node, then the smaller ones (large-star and
    small-star), until all of a component point at its smallest node."""
    edges = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct())
    while not are_stars(edges):
        both = both_ends(edges)
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = large.withColumn("m", F.min("v").over(Window.partitionBy("u")))
        ends = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = settled(small.select(F.inline(ends)).filter("u != v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).union(edges.select(F.col("v"), F.col("v")).distinct())
