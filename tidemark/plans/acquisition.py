"""Acquisition: directory listings, mirror runs, API snapshots, the source
list and the scans of landed files.

Landed bytes are read from the ``fetches`` table (one row per download with
its content); everything runs as Spark joins, windows over the small runs
table and JVM string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.html import hrefs, hrefs_with_text
from tidemark.functions.json_text import canonical_json
from tidemark.functions.text import table_name_of
from tidemark.operators import mirror
from tidemark.operators.cleaning import clean_observation_rows
from tidemark.operators.lookups import broadcast_if_small
from tidemark.sources.delimited import lines_of_contents
from tidemark.sources.json_documents import document_fields
from tidemark.sources.landing import write_files
from tidemark.sources.tables import materialize, read_table, replace_table


# ----------------------------------------------------------------- listings
def links_of(listings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every non-empty anchor href of every page, numbered per page. The
    ``carry`` columns of the page ride along through the explode, so no
    join back to the pages is needed."""
    return listings.select(
        "page_id", *carry, F.posexplode(hrefs(F.col("html"))).alias("pos", "href")
    ).select("page_id", *carry, F.col("pos").cast("int").alias("pos"), "href")


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchor hrefs of every listing page, in page order."""
    return links_of(read_table(spark, tables_dir, "listings"))


def url_path(url: Column) -> Column:
    """Path part of a URL: from the first '/' after the host."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)?$", 1)


def files_of(listings: DataFrame) -> DataFrame:
    """File names a mirror must fetch, from pages with status 200: hrefs
    under the listing's own path that are not directories."""
    return files_among(links_of(listings.filter(F.col("status") == 200), carry=("run_id", "listing_url")))


def files_among(links: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ``links`` of listing pages that name files."""
    prefix = url_path(F.col("listing_url"))
    kept = links.filter(
        (F.length(prefix) > 0) & F.col("href").startswith(prefix) & ~F.col("href").endswith("/")
    )
    name = F.substring(F.col("href"), F.length(prefix) + 1, 1 << 30)
    return kept.select(
        "page_id", "run_id", "pos", name.alias("name"), F.concat(F.col("listing_url"), name).alias("file_url"), *carry
    )


def listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and URLs of the files each listing page offers."""
    return files_of(read_table(spark, tables_dir, "listings"))


# What stands before the anchor of a file: its date, time and size.
LISTED_PATTERN = r"(?i)^\s*(\d{2}/\d{2}/\d{4})\s+(\d{1,2}:\d{2}\s+[ap]m)\s+(\d+)\s*$"


def listing_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file with the date and size on its page and the bytes that
    its download has: truncated and missing files show as 'different' and 'missing'."""
    pages = read_table(spark, tables_dir, "listings").filter(F.col("status") == 200)
    links = pages.select("page_id", "run_id", "listing_url", F.posexplode(hrefs_with_text(F.col("html"))).alias("pos", "link"))
    files = files_among(links.select("page_id", "run_id", "listing_url", "pos", "link.href", "link.before"), carry=("before",))
    date, time, size = (F.regexp_extract("before", LISTED_PATTERN, i) for i in (1, 2, 3))
    clock = F.lpad(F.upper(F.regexp_replace(time, r"\s+", " ")), 8, "0")
    listed = files.select(
        "page_id", "pos", "run_id", "name",
        F.try_to_timestamp(F.concat_ws(" ", date, clock), F.lit("MM/dd/yyyy hh:mm a")).alias("at"), size.try_cast("bigint").alias("size"),
    )
    both = F.col("at").isNotNull() & F.col("size").isNotNull()
    fetched = (
        read_table(spark, tables_dir, "fetches").filter(F.col("status") == 200)
        .select("run_id", "name", "fetch_id", F.coalesce(F.length("content"), F.lit(0)).cast("bigint").alias("bytes"))
        .groupBy("run_id", "name").agg(F.max_by("bytes", "fetch_id").alias("fetched_bytes"))
    )
    outcome = (
        F.when(F.col("fetched_bytes").isNull(), "missing").when(F.col("listed_bytes").isNull(), "unlisted")
        .when(F.col("listed_bytes") == F.col("fetched_bytes"), "equal").otherwise("different")
    )
    return (
        listed.withColumns({"listed_at": F.when(both, F.col("at")), "listed_bytes": F.when(both, F.col("size"))})
        .join(fetched, ["run_id", "name"], "left")
        .select("page_id", "pos", "run_id", "name", "listed_at", "listed_bytes", "fetched_bytes", outcome.alias("outcome"))
    )


def failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose listing failed or with at least one failed download."""
    listings = read_table(spark, tables_dir, "listings")
    failed = (
        read_table(spark, tables_dir, "fetches")
        .filter(F.col("status") != 200)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("failed_files"))
    )
    joined = listings.join(failed, "run_id", "left")
    return joined.filter((F.col("status") != 200) | F.col("failed_files").isNotNull()).select(
        "run_id",
        F.col("listing_url").alias("source_url"),
        F.col("status").alias("listing_status"),
        F.coalesce("failed_files", F.lit(0)).cast("bigint").alias("failed_files"),
    )


# ------------------------------------------------------------- mirror runs
def fetch_digests(fetches: DataFrame) -> DataFrame:
    """Fetches with the digest and length of their content, NULL counting as
    empty; the bytes themselves are not carried further."""
    content = F.coalesce("content", F.lit(b""))
    return fetches.select(
        "fetch_id", "run_id", "source_url", "name", "status", "fetched_at",
        F.col("fetch_id").alias("fetch_order"),
        mirror.digest(content).alias("sha256"),
        F.length(content).cast("bigint").alias("bytes"),
    )


def fetch_runs(fetches: DataFrame) -> DataFrame:
    """One row per run of the fetches table: start time and success (every
    fetch of the run answered 200), with its previous successful run."""
    runs = fetches.groupBy("source_url", "run_id").agg(
        F.min("fetched_at").alias("started"),
        (F.min(F.when(F.col("status") == 200, 1).otherwise(0)) == 1).alias("ok"),
    )
    return mirror.order_runs(runs)


class FetchReplay:
    """The mirror runs of a fetches table, paired with their landed state."""

    def __init__(self, fetches: DataFrame):
        # File bytes are read once: the digests are checkpointed and every
        # branch of the replay reads them instead of the content column.
        self.files = materialize(fetch_digests(fetches))
        # One row per run: joins on the run id ship this table to the files
        # (after a size check), so a run holding most of the files is never
        # gathered into one task by a shuffle on its id.
        self.runs = broadcast_if_small(fetch_runs(self.files))
        good = self.files.filter(F.col("status") == 200)
        self.state = mirror.landed_state(good, self.runs)
        self.changes = mirror.classify(good, self.runs, self.state)

    def stale(self) -> DataFrame:
        return mirror.stale(self.runs, self.state, self.files)

    def final(self) -> DataFrame:
        return mirror.final_state(self.runs, self.state, self.changes)


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful download classified as new, changed or unchanged
    against the files landed before its run."""
    replay = FetchReplay(read_table(spark, tables_dir, "fetches"))
    return replay.changes.select("fetch_id", "run_id", "source_url", "name", "action")


def stale_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files each run no longer sees at the source."""
    return FetchReplay(read_table(spark, tables_dir, "fetches")).stale()


def mirror_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folders' contents after replaying every run."""
    final = FetchReplay(read_table(spark, tables_dir, "fetches")).final()
    return final.select("source_url", "name", "bytes", "sha256", "run_id")


def run_outcomes(runs: DataFrame, changes: DataFrame, removed: DataFrame) -> DataFrame:
    """Report rows of a replay: one 'failed' row per failed run; per file of
    a successful run its action ('rejected' for unsafe names) and size; and
    'removed' for stale names."""
    failed = runs.filter(~F.col("ok")).select(
        "run_id", "source_url", F.lit(None).cast("string").alias("name"),
        F.lit("failed").alias("action"), F.lit(None).cast("bigint").alias("bytes"),
    )
    ok = runs.filter("ok").select("run_id")
    files = changes.join(ok, "run_id").select(
        "run_id", "source_url", "name",
        F.when(mirror.safe_name(F.col("name")), F.col("action")).otherwise("rejected").alias("action"),
        "bytes",
    )
    gone = removed.join(ok, "run_id").select(
        "run_id", "source_url", "name", F.lit("removed").alias("action"), F.lit(None).cast("bigint").alias("bytes")
    )
    return failed.unionByName(files).unionByName(gone)


def land_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of applying every run of the fetches table to its folder."""
    replay = FetchReplay(read_table(spark, tables_dir, "fetches"))
    return run_outcomes(replay.runs, replay.changes, replay.stale())


def listing_runs(listings: DataFrame, fetches: DataFrame):
    """Runs defined by listing pages: each page is one run of its
    directory; a run succeeds when the page answered 200, lists at least one
    file and every listed name has a successful download in the run. The
    run's files are the listed names with their downloaded content."""
    pages = listings.select(
        F.col("listing_url").alias("source_url"), "run_id", "page_id",
        F.col("fetched_at").alias("started"), "status",
    )
    listed = files_of(listings).select("run_id", "name").distinct()
    got = materialize(fetch_digests(fetches)).filter(F.col("status") == 200).drop("source_url")
    items = listed.join(got, ["run_id", "name"], "left")
    per_name = items.groupBy("run_id", "name").agg(
        F.max(F.struct("fetch_order", "sha256", "bytes")).alias("w"),
        F.count("fetch_id").alias("n"),
    )
    counts = per_name.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listed"), F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("fetched")
    )
    runs = pages.join(counts, "run_id", "left").select(
        "source_url", "run_id",
        F.struct("started", "page_id").alias("started"),
        ((F.col("status") == 200) & (F.coalesce("listed", F.lit(0)) > 0) & (F.col("listed") == F.col("fetched"))).alias("ok"),
    )
    ordered = broadcast_if_small(mirror.order_runs(runs))
    run_files = per_name.filter(F.col("n") > 0).join(ordered.select("run_id", "source_url"), "run_id").select(
        "run_id", "source_url", "name", "w.fetch_order", "w.sha256", "w.bytes"
    )
    return ordered, run_files, listed


def mirror_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole directory mirror, run by run, from listing pages and their
    downloads: per file new, changed, unchanged or rejected; stale names
    removed; failed runs (bad page, empty listing, missing download) change
    nothing."""
    return listed_outcomes(*listing_runs(read_table(spark, tables_dir, "listings"), read_table(spark, tables_dir, "fetches")))


def listed_outcomes(ordered: DataFrame, run_files: DataFrame, listed: DataFrame) -> DataFrame:
    """The report of :func:`listing_runs`."""
    state = mirror.landed_state(run_files, ordered)
    changes = mirror.classify(run_files, ordered, state)
    removed = mirror.stale(ordered, state, listed)
    return run_outcomes(ordered, changes, removed)


def discover_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw table name per distinct landed file name, flagging names
    that collide after lower-casing and replacing dots."""
    names = mirror_state(spark, tables_dir).select("name").distinct()
    named = names.withColumn("table_name", table_name_of(F.col("name")))
    per_table = named.groupBy("table_name").agg(F.count(F.lit(1)).alias("__n"))
    return named.join(per_table, "table_name").select(
        "name", "table_name", (F.col("__n") > 1).alias("collision")
    )


# -------------------------------------------------------------- API and sources
def document_actions(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source_url, fetched_at, body) with an ``action`` against
    the last earlier valid document of their source: 'invalid' JSON, 'new',
    'unchanged' or 'changed'. ``identity`` is the digest of the JSON value.

    Documents are compared by the digest of a canonical text (keys sorted,
    whitespace and escapes normalised, numbers by value), so the window
    carries short digests, not bodies."""
    canon = canonical_json(docs.sparkSession, F.col("body"))
    keyed = docs.select("doc_id", "source_url", "fetched_at", F.sha2(canon, 256).alias("identity"))
    w = Window.partitionBy("source_url").orderBy("fetched_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("identity", ignorenulls=True).over(w)
    action = (
        F.when(F.col("identity").isNull(), "invalid")
        .when(prev.isNull(), "new")
        .when(prev == F.col("identity"), "unchanged")
        .otherwise("changed")
    )
    return keyed.withColumn("action", action)


def snapshot_api_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each API document means for the file that keeps its source."""
    return document_actions(read_table(spark, tables_dir, "population_docs")).select("doc_id", "source_url", "action")


def routed_sources(sources: DataFrame) -> DataFrame:
    """Distinct sources with their route: 'website', 'api' or 'error'. The
    type must match exactly; no trimming or case folding."""
    route = (
        F.when(F.col("source_type") == "website", "website")
        .when(F.col("source_type") == "api", "api")
        .otherwise("error")
    )
    return sources.select("source_type", "source_url", "target_path").distinct().withColumn("route", route)


def ingest_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source list routed by type."""
    return routed_sources(read_table(spark, tables_dir, "sources"))


# --------------------------------------------------------------- file scans
# Most landed files whose names are sent to every task that reads downloads.
LANDED_MAX_ROWS = 1_000_000


def landed_contents(fetches: DataFrame, prefix: str = "px.data.", final: DataFrame | None = None) -> DataFrame:
    """Landed files whose name starts with ``prefix``, with their bytes:
    ``source_url, name, content``. The replay names one download holding
    each file's bytes, so the content is fetched by one join on the unique
    download id. ``final`` is the replayed landed state if already
    computed."""
    final = (FetchReplay(fetches).final() if final is None else final).filter(F.col("name").startswith(prefix))
    contents = fetches.select(F.col("fetch_id").alias("fetch_order"), "content")
    # The short list of landed files goes to the bytes, not the other way round.
    landed = broadcast_if_small(materialize(final.select("source_url", "name", "fetch_order")), LANDED_MAX_ROWS)
    return contents.join(landed, "fetch_order").select(
        "source_url", "name", "content"
    )


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-string rows of every landed data file, bad lines kept."""
    lines = lines_of_contents(landed_contents(read_table(spark, tables_dir, "fetches")))
    return lines.select(
        "source_url", "name", "line", "series_id", "year", "period", "value", "footnote_codes", "corrupt_record"
    )


def rescue_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed data files that do not fit their header."""
    lines = lines_of_contents(landed_contents(read_table(spark, tables_dir, "fetches")))
    return lines.filter(F.col("corrupt_record").isNotNull()).select(
        "source_url", "name", "line", "raw_line", "fields", "header_fields"
    )


def scan_json_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API document as one raw row: its 'data' and 'source' values as
    JSON text, or the body in ``corrupt_record`` when it is not an object."""
    docs = read_table(spark, tables_dir, "population_docs").select("doc_id", "body")
    return document_fields(docs, ["data", "source"]).select("doc_id", "data", "source", "corrupt_record")


def refresh_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned observation lines of the files landed now: removed files
    contribute nothing and a changed file only its current lines, because
    the lines are read from the final landed state rather than appended
    run after run."""
    lines = lines_of_contents(landed_contents(read_table(spark, tables_dir, "fetches")))
    clean = clean_observation_rows(lines, keep=("source_url", "name"))
    return clean.select("source_url", "name", "series_id", "year", "period", "value", "footnote_codes")


def land_final_state(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write the landed state of every mirrored directory under ``root``
    followed by the trimmed target path of its website source: new and
    changed files byte for byte, files already in place untouched, unsafe
    names rejected. All comparisons finish in earlier stages (shuffles of
    digests) before the write stage runs; the report is lazy and writes
    when evaluated."""
    fetches = read_table(spark, tables_dir, "fetches")
    contents = landed_contents(fetches, prefix="")
    targets = (
        routed_sources(read_table(spark, tables_dir, "sources"))
        .filter((F.col("route") == "website") & F.col("target_path").isNotNull())
        .select("source_url", F.trim("target_path").alias("target_path"))
        .distinct()
    )
    files = contents.join(targets, "source_url").select(
        F.concat(F.lit(root.rstrip("/")), F.lit("/"), F.regexp_replace("target_path", "^/+", "")).alias("target_dir"),
        "name",
        "content",
    )
    return write_files(files)


def land_api_documents(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write the body of each API source's last new or changed document, as
    received, to ``root`` followed by the source's target file. Invalid
    documents never land; unchanged ones leave the file as it is."""
    docs = read_table(spark, tables_dir, "population_docs")
    actions = snapshot_api_document(spark, tables_dir).filter(F.col("action").isin("new", "changed"))
    landed = docs.join(actions.select("doc_id"), "doc_id").groupBy("source_url").agg(
        F.max(F.struct("fetched_at", "doc_id", "body")).alias("w")
    )
    targets = (
        routed_sources(read_table(spark, tables_dir, "sources"))
        .filter((F.col("route") == "api") & F.col("target_path").isNotNull())
        .select("source_url", F.trim("target_path").alias("target_path"))
        .distinct()
    )
    path = F.regexp_replace("target_path", "^/+", "")
    files = landed.join(targets, "source_url").select(
        F.concat(F.lit(root.rstrip("/") + "/"), F.regexp_extract(path, r"^(.*)/[^/]*$", 1)).alias("target_dir"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("name"),
        F.encode(F.col("w.body"), "UTF-8").alias("content"),
    )
    return write_files(files)


def run_ingestion(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Acquisition entry point: route every source, mirror the website
    sources and land the API documents under ``root``, and return the
    routing report with the landing outcomes. Sources of an unknown type
    fail the run after the report is written to ``root/_reports``."""
    report = ingest_sources(spark, tables_dir)
    report_path = replace_table(report, f"{root.rstrip('/')}/_reports/sources")
    outcomes = land_final_state(spark, tables_dir, root).unionByName(land_api_documents(spark, tables_dir, root))
    written = replace_table(outcomes, f"{root.rstrip('/')}/_reports/landing")
    errors = spark.read.parquet(report_path).filter(F.col("route") == "error")
    shown = errors.limit(20).collect()
    if shown:
        listed = ", ".join(f"{r.source_type!r} {r.source_url}" for r in shown)
        raise ValueError(f"{errors.count()} sources of unknown type (see {report_path}): {listed}")
    return spark.read.parquet(written)


def mirror_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mirrored directory: runs, the last run and last successful run
    times, how many runs have failed since the last success, and how many
    files are landed now. A directory that never succeeded has NULL success
    time, every run counted as failing and no files."""
    replay = FetchReplay(read_table(spark, tables_dir, "fetches"))
    runs = replay.runs
    last_ok = runs.filter("ok").groupBy("source_url").agg(
        F.max("started").alias("last_success_at"), F.max("seq").alias("last_success")
    )
    per_dir = runs.join(last_ok, "source_url", "left").groupBy("source_url").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("started").alias("last_run_at"),
        F.max("last_success_at").alias("last_success_at"),
        F.sum(
            F.when(~F.col("ok") & (F.col("last_success_at").isNull() | (F.col("seq") > F.col("last_success"))), 1)
            .otherwise(0)
        ).cast("bigint").alias("failures_since_success"),
    )
    landed = replay.final().groupBy("source_url").agg(F.count(F.lit(1)).alias("files"))
    return per_dir.join(landed, "source_url", "left").select(
        "source_url", "runs", "last_run_at", "last_success_at", "failures_since_success",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )
