"""Find benchmark items inside documents.

A document contains an item if it has at least four fifths of the item's
different five-word shingles. Items are short and documents may be very long,
so sketches of whole documents would miss them. The sketch is taken of the
items instead: they are partitioned by size, and each partition keeps as many
minimum hashes per item as make a miss impossible. If a document lacks at most
a fifth of ``n`` shingles, it has at least one of any ``n // 5 + 1``. Documents
that hold a sketched shingle are candidates; their texts are then compared
with the items shingle by shingle.

Null and empty texts contain nothing, and empty items are found nowhere. An
item of fewer than five words is one shingle and matches only a document that
consists of the same words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import shingles, word_line
from tidemark.llm.steps import broadcast_if_small, settled

#: Share of an item's shingles that a document must have.
CONTAINMENT = 0.8


def item_shingles(items: DataFrame) -> DataFrame:
    return (
        items.select("item_id", word_line(F.col("text")).alias("line"))
        .select("item_id", F.array_distinct(shingles("line")).alias("item_shingles"))
        .filter(F.size("item_shingles") > 0)
        .withColumn("n_shingles", F.size("item_shingles"))
    )


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Minimum hashes of each item: (item_id, shingle). The largest size of
    an item's partition sets their number."""
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    return (
        items.select("item_id", word_line(F.col("text")).alias("line"))
        .select("item_id", F.transform(shingles("line"), lambda x: F.xxhash64(x)).alias("hashes"))
        .select("item_id", F.array_sort(F.array_distinct("hashes")).alias("hashes"))
        .filter(F.size("hashes") > 0)
        .withColumn("width", (largest - F.ceil(largest * containment) + 1).cast("int"))
        .select("item_id", F.explode(F.slice("hashes", F.lit(1), F.col("width"))).alias("shingle"))
    )


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and item with ``n_shingles`` of the item, ``n_found``
    of them in the document, and ``containment``, their ratio."""
    by_shingle = item_sketches(items, containment).groupBy("shingle").agg(F.collect_set("item_id").alias("item_ids"))
    candidates = settled(
        docs.select("doc_id", word_line(F.col("text")).alias("line"))
        .select("doc_id", F.explode(shingles("line")).alias("shingle"))
        .select("doc_id", F.xxhash64("shingle").alias("shingle"))
        .join(broadcast_if_small(by_shingle), "shingle")
        .select(F.col("doc_id").alias("candidate"), F.explode("item_ids").alias("item_id"))
        .distinct()
    )
    found = F.size(F.array_intersect("doc_shingles", "item_shingles"))
    wanted = candidates.join(item_shingles(items), "item_id")
    # Few documents are candidates, and only their texts meet the items.
    ids = broadcast_if_small(candidates.select("candidate").distinct())
    return (
        docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
        .join(wanted, F.col("doc_id").eqNullSafe(F.col("candidate")))
        .select("doc_id", "item_id", "n_shingles", "item_shingles", word_line(F.col("text")).alias("line"))
        .withColumn("doc_shingles", shingles("line"))
        .select("doc_id", "item_id", "n_shingles", found.alias("n_found"))
        .filter(F.col("n_found") >= F.ceil(F.col("n_shingles") * F.lit(containment)))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item."""
    hit = settled(contained_items(docs, items).select(F.col("doc_id").alias("hit_id")).distinct())
    return docs.join(broadcast_if_small(hit), docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
