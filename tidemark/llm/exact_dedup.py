"""Exact duplicates by salted groups.

Texts are equal when they are identical after every run of ASCII white space
becomes one space. Each task first combines its own copies, salted groups then
combine across tasks, and the winners of the salts combine last. Every step
groups by the whole text, so a digest never decides alone. A text that fills a
third of the table is spread over all salts, and its last step sees one row
for each salt.

Null text counts as empty. Of equal texts the smallest id stays; a null id is
larger than any other. Rows that repeat an id and its text share one verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.steps import broadcast_if_small, quoted, settled

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Parts over which the copies of one text are spread.
SALTS = 256


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``keep_id``
    (the id that stays), ``group_size``, ``kept`` and ``text_sha256``."""
    body = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    rows = docs.select("doc_id", body.alias("body")).select(
        "doc_id",
        "body",
        F.unhex(F.sha2("body", 256)).alias("digest"),
        F.xxhash64("body").alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    salted = rows.groupBy("digest", "check", "salt", "body").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    same = Window.partitionBy("digest", "body")
    verdicts = salted.select(
        "digest", "check", "salt", F.min("first").over(same).alias("keep_id"), F.sum("n").over(same).alias("group_size")
    )
    return (
        rows.select("doc_id", "digest", "check", "salt")
        .join(verdicts, ["digest", "check", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Of rows that
    repeat an id and its text, one stays."""
    changes = settled(
        duplicate_groups(docs)
        .groupBy(F.col("doc_id").alias("at_id"), F.col("text_sha256").alias("at_sha"), "kept")
        .agg(F.count("*").alias("n"))
        .filter("NOT kept OR n > 1")
    )
    body = F.regexp_replace(F.coalesce("row.text", F.lit("")), WHITE_SPACE, " ")
    same = F.col("row.doc_id").eqNullSafe(F.col("at_id")) & (F.sha2(body, 256) == F.col("at_sha"))
    rows = docs.select(F.struct(*quoted(docs.columns)).alias("row"))
    stay = rows.join(broadcast_if_small(changes), same, "left_anti").select("row.*")
    repeated = changes.filter("kept")
    if repeated.isEmpty():
        return stay
    once = Window.partitionBy("at_id", "at_sha").orderBy(F.xxhash64("row"))
    return stay.union(
        rows.join(broadcast_if_small(repeated), same).withColumn("nth", F.row_number().over(once)).filter("nth = 1").select("row.*")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER g AS keep_id,
       count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept,
       text_sha256
FROM d
WINDOW g AS (PARTITION BY text_sha256)
"""
