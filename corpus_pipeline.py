"""Prepare a corpus of documents for training a language model.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on. :func:`run` writes every stage's documents before the next one starts, so a
stage that fails starts again from the table before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from tidemark.shipping import ship_package
from tidemark.streaming.workspace import fresh_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    ship_package(spark)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of equal documents."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    ship_package(spark)
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents to the target weights; adds ``mix_epoch``."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from all documents."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
