"""Remove runs of lines that stand elsewhere before.

Lines are compared without the white space at their ends. Of every window of
neighbouring lines the one with the smallest hash is its fingerprint, so two
equal windows always have the same one. Fingerprints are joined across all
documents, each with the lines on both sides of it that complete the window, and
the first position keeps its lines. Windows that repeat an earlier position and
overlap extend each other both ways into one run, and the whole run goes. A line
of 50 characters or more is a run of its own, whatever stands around it.

Positions are ordered by doc_id, then by line, so a run may also repeat one of
its own document. Null text is one empty line. Rows that repeat an id are one
position: they lose what either repeats of earlier ones. Windows of blank lines
are never removed alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import SALTS

#: Lines of the shortest run that is removed.
RUN_LINES = 2
#: Characters of the shortest line that is removed alone.
LONE_CHARS = 50


def without_ends(line: Column) -> Column:
    """``line`` without the ASCII white space at its ends."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def line_windows(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """The windows of each document: doc_id, ``at`` (its first line, from 0),
    ``n_lines``, ``fingerprint`` and ``window``, which also covers the lines
    around it. Long lines are windows too."""
    texts = docs.select("doc_id", F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), without_ends).alias("texts"))
    blank = F.xxhash64(F.lit(""))

    def window(at: Column) -> Column:
        around = F.slice("lines", at + 1, run_lines)
        return F.struct(at.alias("at"), around.alias("around"))

    # Small rows are made before they are dealt out, so that none carries the whole text.
    runs = (
        texts.select("doc_id", F.transform("texts", lambda x: F.xxhash64(x)).alias("lines")).filter(F.size("lines") >= run_lines)
        .select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - run_lines), window)).alias("w"))
        .select("doc_id", "w.at", "w.around")
        .filter(F.exists("around", lambda x: x != blank))
        .select(
            "doc_id", "at", F.lit(run_lines).alias("n_lines"), F.array_min("around").alias("fingerprint"),
            F.struct(F.array_position("around", F.array_min("around")).alias("place"), F.xxhash64("around").alias("lines")).alias("window"),
        )
    )
    lone = (
        texts.select("doc_id", F.posexplode("texts").alias("at", "line")).filter(F.length("line") >= LONE_CHARS)
        .select("doc_id", "at", F.lit(1).alias("n_lines"), F.xxhash64("line").alias("fingerprint"))
        .withColumn("window", F.struct(F.lit(0).cast("long").alias("place"), F.col("fingerprint").alias("lines")))
    )
    return runs.unionByName(lone)


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """doc_id and ``gone``, the lines that belong to repeated runs."""
    position = F.struct("doc_id", "at")
    keys = ["fingerprint", "window", "salt"]
    windows = line_windows(docs, run_lines).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    firsts = (
        windows.groupBy(*keys).agg(F.min(position).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("fingerprint", "window")))
    )
    return (
        windows.join(firsts, keys).filter(position > F.col("first"))
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("n_lines") - 1)))).alias("gone"))
    )


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``text`` without
    repeated runs, n_lines and n_removed."""
    gone = repeated_lines(docs, run_lines).withColumnRenamed("doc_id", "cut_id")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return (
        docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("cut_id")), "left")
        .select("doc_id", "gone", lines.alias("lines"))
        .withColumn("stay", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"))
        .withColumn("left", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform("stay", lambda i: F.get("lines", i))))
        .select(
            "doc_id",
            F.array_join("left", "\n").alias("text"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("left")).alias("n_removed"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand elsewhere before."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
