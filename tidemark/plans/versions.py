"""What happened to each mirrored file: its versions, their headers, and which
downloads could have been skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import mirror
from tidemark.operators.lookups import broadcast_if_small
from tidemark.plans.acquisition import LANDED_MAX_ROWS, FetchReplay
from tidemark.sources.delimited import AGREED_COLUMNS
from tidemark.sources.tables import materialize, read_table

VERSION_COLUMNS = [
    "source_url", "name", "version", "first_run", "visible_from", "end_run", "visible_to", "ended_as", "bytes", "sha256",
]


def file_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each mirrored file with the runs and times between which
    it was visible. Those without an end are the files landed now."""
    replay = FetchReplay(read_table(spark, tables_dir, "fetches"))
    return mirror.file_versions(replay.state, replay.runs).select(*VERSION_COLUMNS)


def files_at(spark: SparkSession, tables_dir: str, source_url: str, at: str | None = None) -> DataFrame:
    """The files of a directory that were visible at a time, with their bytes;
    those visible now if no time is given. Removed and replaced files stay
    readable this way, but only for those who ask for the past."""
    fetches = read_table(spark, tables_dir, "fetches")
    replay = FetchReplay(fetches)
    versions = mirror.file_versions(replay.state, replay.runs).filter(F.col("source_url") == source_url)
    if at is None:
        seen = versions.filter("end_run IS NULL")
    else:
        moment = F.lit(at).cast("timestamp")
        seen = versions.filter((F.col("visible_from") <= moment) & (F.col("visible_to").isNull() | (F.col("visible_to") > moment)))
    return contents_of(seen, fetches).select("name", "version", "bytes", "sha256", "content")


def contents_of(versions: DataFrame, fetches: DataFrame) -> DataFrame:
    """``versions`` with their ``content``. The short list of files goes to the
    bytes, not the other way round."""
    wanted = broadcast_if_small(materialize(versions), LANDED_MAX_ROWS)
    contents = fetches.select(F.col("fetch_id").alias("fetch_order"), F.coalesce("content", F.lit(b"")).alias("content"))
    return contents.join(wanted, "fetch_order")


def header_names(content: Column) -> Column:
    """Names in the first line of a tab-separated file, without outer white
    space of any kind; none if that line is blank."""
    line = F.substring_index(content.cast("string"), "\n", 1)
    names = F.transform(F.split(line, "\t", -1), lambda n: F.regexp_replace(n, r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++$", ""))
    return F.when(line.rlike(r"^\p{IsWhite_Space}*+$"), F.array().cast("array<string>")).otherwise(names)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header of every version of every data file against the agreed
    columns, so that a changed layout is seen before the file is cleaned."""
    fetches = read_table(spark, tables_dir, "fetches")
    replay = FetchReplay(fetches)
    parts = []
    for prefix, agreed in AGREED_COLUMNS.items():
        versions = mirror.file_versions(replay.state, replay.runs).filter(F.col("name").startswith(prefix))
        found = contents_of(versions, fetches).withColumn("columns", header_names(F.col("content")))
        wanted, columns = F.lit(list(agreed)), F.col("columns")
        repeated_or_new = lambda name, i: ~F.array_contains(wanted, name) | (F.array_position(columns, name) <= i)
        before = F.lag("columns").over(Window.partitionBy("source_url", "name").orderBy("version"))
        parts.append(
            found.select("source_url", "name", "version", "columns")
            .withColumns({
                "missing": F.filter(wanted, lambda name: ~F.array_contains(columns, name)),
                "extra": F.filter(columns, repeated_or_new),
            })
            .withColumns({"valid": (F.size("missing") == 0) & (F.size("extra") == 0), "changed": before != columns})
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def download_decisions(downloads: DataFrame, landed: DataFrame, headers: DataFrame) -> DataFrame:
    """``downloads`` (fetch_id, prev_ok, name) with a ``decision`` taken from
    response headers alone: 'new', 'download' or 'skip'. ``landed`` has the
    download (fetch_order) of each file that a run left.

    Equal strong validators prove equal bytes, and different ones a change. Without
    two strong validators, date and length must both be known and equal."""
    sent = headers.select(
        "fetch_id", *[F.trim(c).alias(c) for c in ("etag", "last_modified", "content_length")]
    ).select(
        "fetch_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("etag", "last_modified", "content_length")]
    ).select(
        "fetch_id", F.when(~F.col("etag").startswith("W/"), F.col("etag")).alias("strong"),
        F.struct("last_modified", "content_length").alias("weak"),
    )
    before = landed.select(F.col("run_id").alias("prev_ok"), "name", F.col("fetch_order").alias("landed_id"))
    old = sent.select(F.col("fetch_id").alias("landed_id"), F.col("strong").alias("old_strong"), F.col("weak").alias("old_weak"))
    both = downloads.join(before, ["prev_ok", "name"], "left").join(sent, "fetch_id", "left").join(old, "landed_id", "left")
    same = F.when(F.col("strong").isNotNull() & F.col("old_strong").isNotNull(), F.col("strong") == F.col("old_strong")).otherwise(
        (F.col("weak.last_modified") == F.col("old_weak.last_modified")) & (F.col("weak.content_length") == F.col("old_weak.content_length"))
    )
    decision = F.when(F.col("landed_id").isNull(), "new").when(F.coalesce(same, F.lit(False)), "skip").otherwise("download")
    return both.select("fetch_id", decision.alias("decision"))


def skip_unchanged_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each download whether its response headers would have saved it, and
    whether trusting them would have missed a change."""
    replay = FetchReplay(read_table(spark, tables_dir, "fetches"))
    decisions = download_decisions(
        replay.changes.select("fetch_id", "prev_ok", "name"), replay.state, read_table(spark, tables_dir, "fetch_headers")
    )
    return replay.changes.join(decisions, "fetch_id").select(
        "fetch_id", "run_id", "source_url", "name", "decision",
        ((F.col("decision") == "skip") & (F.col("action") != "unchanged")).alias("missed_change"), "bytes",
    )
