"""Keep a landing folder in step with a list of sources.

A run goes through three stages: everything is downloaded, every source is checked,
and only then are files written and listed. A source with any failed download keeps
the files it had."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import mirror
from tidemark.plans.acquisition import (
    FetchReplay,
    document_actions,
    files_of,
    listed_outcomes,
    listing_runs,
    routed_sources,
    run_outcomes,
)
from tidemark.sources.http import fetch_to_table
from tidemark.sources.published import publish
from tidemark.sources.tables import materialize, read_table, replace_table
from tidemark.streaming.workspace import fresh_folder

PUBLISHED_COLUMNS = ["source_type", "source_url", "path", "bytes", "sha256"]


def targets_of(sources: DataFrame) -> DataFrame:
    """Sources that have a target, with its trimmed path."""
    known = routed_sources(sources).filter("route != 'error'")
    return known.select("source_type", "source_url", F.trim("target_path").alias("target")).filter("target != ''").distinct()


def landed_directories(runs: DataFrame, run_files: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The safe files (source_url, name, identity, content) that the last
    successful run of each directory leaves, and these runs. A directory without
    a successful run has neither."""
    last = runs.filter("ok").groupBy("source_url").agg(F.max_by("run_id", "seq").alias("run_id"))
    state = mirror.landed_state(run_files, runs).filter(mirror.safe_name(F.col("name")))
    files = state.join(last, "run_id").select("source_url", "name", F.col("sha256").alias("identity"), "fetch_order")
    contents = fetches.select(F.col("fetch_id").alias("fetch_order"), F.coalesce("content", F.lit(b"")).alias("content"))
    return contents.join(files, "fetch_order").drop("fetch_order"), last


def landed_documents(docs: DataFrame) -> DataFrame:
    """The last new or changed document of each API source."""
    actions = document_actions(docs).filter(F.col("action").isin("new", "changed"))
    last = actions.groupBy("source_url").agg(F.max(F.struct("fetched_at", "doc_id", "identity")).alias("last"))
    wanted = last.select(F.col("last.doc_id").alias("doc_id"), "last.identity")
    return docs.join(wanted, "doc_id").select("source_url", "identity", F.encode("body", "UTF-8").alias("content"))


STAGED = ["source_type", "source_url", "path", "identity", "content"]


def staged_directories(sources: DataFrame, runs: DataFrame, run_files: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What :func:`tidemark.sources.published.publish` takes, for the website sources."""
    websites = targets_of(sources).filter("source_type = 'website'")
    files, last = landed_directories(runs, run_files, fetches)
    slash = F.when(F.col("target").endswith("/"), "").otherwise("/")
    staged = files.join(websites, "source_url").withColumn("path", F.concat("target", slash, "name"))
    return staged.select(STAGED), websites.join(last, "source_url").select("source_type", "source_url")


def publish_answers(
    spark: SparkSession, sources: DataFrame, listings: DataFrame, fetches: DataFrame, docs: DataFrame, root: str
) -> DataFrame:
    """Bring the landing folder ``root`` to the state after all runs that
    ``listings``, ``fetches`` and ``docs`` record; returns its list of files."""
    files, finished = staged_directories(sources, *listing_runs(listings, fetches)[:2], fetches)
    apis = targets_of(sources).filter("source_type = 'api'")
    bodies = landed_documents(docs).join(apis, "source_url").withColumnRenamed("target", "path")
    return publish(spark, root, files.unionByName(bodies.select(STAGED)), finished.union(bodies.select("source_type", "source_url")))


def sync_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files that each source leaves in the landing folder after all recorded
    runs, written and listed in a new folder."""
    tables = [read_table(spark, tables_dir, t) for t in ("sources", "listings", "fetches", "population_docs")]
    return publish_answers(spark, *tables, fresh_folder(spark, "landing")).select(PUBLISHED_COLUMNS).distinct()


def land_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a new landing folder to the state after all download runs, and report
    what every run did to each file. A run with a failed download does nothing."""
    sources, fetches = (read_table(spark, tables_dir, t) for t in ("sources", "fetches"))
    replay = FetchReplay(fetches)
    publish(spark, fresh_folder(spark, "landing"), *staged_directories(sources, replay.runs, replay.files.filter("status = 200"), fetches))
    return run_outcomes(replay.runs, replay.changes, replay.stale())


def land_listed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`land_runs`, for runs that download what a listing page names. A
    run fails if the page or a listed file is missing, or if it lists nothing."""
    sources, listings, fetches = (read_table(spark, tables_dir, t) for t in ("sources", "listings", "fetches"))
    runs, run_files, listed = listing_runs(listings, fetches)
    publish(spark, fresh_folder(spark, "landing"), *staged_directories(sources, runs, run_files, fetches))
    return listed_outcomes(runs, run_files, listed)


def ingest_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every source by its type and report how each was routed. Sources
    with the route 'error' land nothing; :func:`sync_now` fails a run for them."""
    sync_sources(spark, tables_dir)
    return routed_sources(read_table(spark, tables_dir, "sources"))


def sync_now(
    spark: SparkSession, sources: DataFrame, root: str, contact: str, download: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """One run against the sources themselves; returns the files landed after it.

    Every request names ``contact``. ``download`` may replace the downloader: it
    takes and returns what :func:`tidemark.sources.http.fetch` does, and must keep
    the answers, as they are read more than once. The outcome of each source is
    written to ``root/reports``: landed, failed or error, which is an unknown type.
    If any source did not land, the run fails after all others have."""
    download = download or (lambda urls: fetch_to_table(urls, contact, f"{root}/responses"))
    routed = materialize(routed_sources(sources))
    urls = lambda route: routed.filter(F.col("route") == route).select(F.col("source_url").alias("url")).distinct()
    run = F.xxhash64("url")
    listings = download(urls("website")).select(
        run.alias("page_id"), run.alias("run_id"), F.col("url").alias("listing_url"), "fetched_at", "status",
        F.col("content").cast("string").alias("html"),
    )
    files = files_of(listings).select("run_id", "name", F.col("file_url").alias("url")).distinct()
    answers = download(files.select("url").union(urls("api")))
    directories = listings.select("run_id", F.col("listing_url").alias("source_url"))
    fetches = files.join(answers, "url").join(directories, "run_id").withColumns({"fetch_id": run, "file_url": F.col("url")})
    docs = answers.join(urls("api"), "url", "left_semi").filter("status = 200").select(
        run.alias("doc_id"), "fetched_at", F.col("url").alias("source_url"), F.col("content").cast("string").alias("body")
    )
    after = publish_answers(spark, sources, listings, fetches, docs, root)

    good = listing_runs(listings, fetches)[0].filter("ok").select("source_url").union(landed_documents(docs).select("source_url"))
    outcome = F.when(F.col("route") == "error", "error").when(F.col("good"), "landed").otherwise("failed")
    report = routed.join(good.distinct().withColumn("good", F.lit(True)), "source_url", "left").withColumn("outcome", outcome)
    written = spark.read.parquet(replace_table(report.drop("good"), f"{root}/reports"))
    bad = written.filter("outcome != 'landed'")
    shown = bad.limit(20).collect()
    if shown:
        listed = ", ".join(f"{r.source_type!r} {r.source_url} ({r.outcome})" for r in shown)
        raise RuntimeError(f"{bad.count()} sources did not land (see {root}/reports): {listed}")
    return after.select(PUBLISHED_COLUMNS)
