"""Replaying directory mirror runs as joins.

A *run* mirrors one directory (``source_url``) once. Runs of a directory are
ordered by their start time, then run id, and a successful run leaves the
landing folder holding exactly its files. The files landed before a run are
therefore those of the last earlier successful run of the same directory.

Instead of replaying runs one by one, every run is paired with that
previous successful run by a window over the (small) table of runs, and
files are compared through an equi-join on ``(previous run, name)``. Only
SHA-256 digests and lengths travel through the shuffles, never file bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def digest(content: Column) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(content, 256)


def safe_name(name: Column) -> Column:
    """A file name that may be written inside the target folder: no path
    separator and not a dot name."""
    return ~(name.contains("/") | name.isin(".", ".."))


def order_runs(runs: DataFrame) -> DataFrame:
    """Add ``prev_ok`` (the last earlier successful run of the directory, or
    NULL) and ``seq`` (the run's place in its directory's order).

    ``runs`` has ``source_url, run_id, started, ok``."""
    w = Window.partitionBy("source_url").orderBy("started", "run_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn(
        "prev_ok", F.last(F.when(F.col("ok"), F.col("run_id")), ignorenulls=True).over(before)
    ).withColumn("seq", F.row_number().over(w))


def landed_state(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files each successful run leaves landed: ``run_id, name, sha256,
    bytes, fetch_order`` (the download holding the bytes). A name fetched
    twice in one run keeps the fetch with the greatest id."""
    ok_runs = runs.filter("ok").select("run_id")
    last = files.join(ok_runs, "run_id").groupBy("run_id", "name").agg(
        F.max(F.struct("fetch_order", "sha256", "bytes")).alias("w")
    )
    return last.select("run_id", "name", "w.sha256", "w.bytes", "w.fetch_order")


def classify(items: DataFrame, ordered: DataFrame, state: DataFrame) -> DataFrame:
    """Action of each item (``run_id, name, sha256, ...``) against the files
    landed before its run: 'new', 'changed' or 'unchanged'."""
    with_prev = items.join(ordered.select("run_id", "prev_ok"), "run_id")
    before = state.select(
        F.col("run_id").alias("prev_ok"), "name", F.lit(True).alias("__known"),
        F.col("sha256").alias("__prev_sha"), F.col("bytes").alias("__prev_bytes"),
    )
    joined = with_prev.join(before, ["prev_ok", "name"], "left")
    same = F.col("__prev_sha").eqNullSafe(F.col("sha256")) & F.col("__prev_bytes").eqNullSafe(F.col("bytes"))
    action = F.when(F.col("__known").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return joined.withColumn("action", action).drop("__known", "__prev_sha", "__prev_bytes")


def stale(ordered: DataFrame, state: DataFrame, seen: DataFrame) -> DataFrame:
    """Names landed before each run that the run no longer sees: ``run_id,
    source_url, name``. ``seen`` has the ``run_id, name`` pairs a run saw."""
    before = ordered.filter(F.col("prev_ok").isNotNull()).select("run_id", "source_url", "prev_ok").join(
        state.select(F.col("run_id").alias("prev_ok"), "name"), "prev_ok"
    )
    return before.join(seen.select("run_id", "name").distinct(), ["run_id", "name"], "left_anti").select(
        "run_id", "source_url", "name"
    )


def final_state(ordered: DataFrame, state: DataFrame, classified: DataFrame) -> DataFrame:
    """Files landed after each directory's last successful run, with the
    run that last wrote their bytes: ``source_url, name, bytes, sha256,
    run_id, fetch_order``. ``fetch_order`` names a download holding those
    bytes (the last run's; the bytes are the same as when written)."""
    ok = ordered.filter("ok")
    last_ok = ok.groupBy("source_url").agg(F.max(F.struct("seq", "run_id")).alias("w")).select(
        "source_url", F.col("w.run_id").alias("run_id")
    )
    files = last_ok.join(state, "run_id")
    writes = (
        classified.join(ok.select("run_id", "seq"), "run_id")
        .filter(F.col("action").isin("new", "changed"))
        .groupBy("source_url", "name")
        .agg(F.max(F.struct("seq", "run_id")).alias("w"))
        .select("source_url", "name", F.col("w.run_id").alias("written_by"))
    )
    return files.join(writes, ["source_url", "name"], "left").select(
        "source_url", "name", "bytes", "sha256", F.col("written_by").alias("run_id"), "fetch_order"
    )


def file_versions(state: DataFrame, ordered: DataFrame) -> DataFrame:
    """Unbroken stretches of successful runs in which a file kept its bytes:
    ``source_url, name, version, first_run, visible_from, end_run, visible_to,
    ended_as, bytes, sha256, fetch_order`` (a download holding the bytes).

    ``ended_as`` is 'changed' or 'removed', NULL while the file is landed. The
    successful runs of a directory are numbered without gaps, so a stretch breaks
    where the number of a file's next run is not the next one."""
    by_start = Window.partitionBy("source_url").orderBy("seq")
    good = ordered.filter("ok").select("source_url", "run_id", "started", "seq").withColumns({
        "nth": F.row_number().over(by_start),
        "end_run": F.lead("run_id").over(by_start),
        "visible_to": F.lead("started").over(by_start),
    })
    of_file = Window.partitionBy("source_url", "name").orderBy("nth")
    kept = (F.lag("nth").over(of_file) == F.col("nth") - 1) & (F.lag("sha256").over(of_file) == F.col("sha256"))
    runs = state.join(good, "run_id").withColumn("starts", F.when(kept, 0).otherwise(1))
    last = F.max_by(F.struct("nth", "end_run", "visible_to"), "nth").alias("last")
    stretches = (
        runs.withColumn("version", F.sum("starts").over(of_file).cast("int"))
        .groupBy("source_url", "name", "version")
        .agg(
            F.min(F.struct("nth", "run_id", "started", "bytes", "sha256", "fetch_order")).alias("first"), last,
        )
    )
    next_start = F.lead("first.nth").over(Window.partitionBy("source_url", "name").orderBy("version"))
    return stretches.select(
        "source_url", "name", "version", F.col("first.run_id").alias("first_run"), F.col("first.started").alias("visible_from"),
        "last.end_run", "last.visible_to",
        F.when(F.col("last.end_run").isNull(), None).when(next_start == F.col("last.nth") + 1, "changed").otherwise("removed").alias("ended_as"),
        "first.bytes", "first.sha256", "first.fetch_order",
    )
