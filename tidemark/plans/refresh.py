"""Raw, cleaned and answer tables that follow the mirror, run after run.

All layers live in one lasting place. The unit of work is a version of a file: its
lines are loaded, cleaned and answered once, when a run first lands these bytes.
Files that keep their bytes are never touched again, and a run without new bytes
adds no rows to any layer. Each refresh takes the runs since the last one, however
many, reads only their downloads, and writes its rows to folders of its own. They
count once the refresh is listed, which is its last step, so one that was stopped
leaves nothing behind and is simply repeated.

Runs of a directory are expected in the order in which they started."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import mirror
from tidemark.operators.cleaning import OBSERVATION_COLUMNS, clean_observation_rows
from tidemark.operators.ranking import top_with_ties
from tidemark.plans.acquisition import FetchReplay
from tidemark.plans.versions import contents_of
from tidemark.sources.delimited import DATA_COLUMNS, lines_of_contents
from tidemark.sources.tables import read_table
from tidemark.streaming.workspace import fresh_folder

VERSION = ["source_url", "name", "sha256"]
COUNTS = ["raw_rows", "clean_rows", "best_years"]
LOG_COLUMNS = ["source_url", "run_id", "name", "action", "raw_rows", "clean_rows", "dropped_rows", "best_years"]

# Tables of the lasting place: what has been done, and the three layers.
SCHEMAS = {
    "runs": "source_url string, run_id bigint, ok boolean, started timestamp",
    "log": "source_url string, run_id bigint, name string, action string, sha256 string, raw_rows bigint, clean_rows bigint, "
    "dropped_rows bigint, best_years bigint",
    "versions": "source_url string, name string, sha256 string, raw_rows bigint, clean_rows bigint, best_years bigint",
    "raw": "source_url string, name string, sha256 string, line int, series_id string, year string, period string, value string, "
    "footnote_codes string, _rescued_data string, source_file string, ingested_at timestamp",
    "clean": "source_url string, name string, sha256 string, series_id string, year int, period string, value double, footnote_codes string",
    "answers": "source_url string, name string, sha256 string, series_id string, year int, value_sum double",
}


class Layers:
    """The tables under ``root``, as all listed refreshes left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, table: str) -> DataFrame:
        try:
            done = [r.refresh for r in self.spark.read.parquet(f"{self.root}/refreshes").select("refresh").distinct().collect()]
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*[f"{self.root}/{table}/{refresh}" for refresh in done])

    def write(self, table: str, refresh: str, rows: DataFrame) -> DataFrame:
        folder = f"{self.root}/{table}/{refresh}"
        rows.write.parquet(folder)
        return self.spark.read.schema(SCHEMAS[table]).parquet(folder)

    def finish(self, refresh: str) -> None:
        done = self.spark.range(1).select(F.lit(refresh).alias("refresh"), F.current_timestamp().alias("finished_at"))
        done.write.mode("append").parquet(f"{self.root}/refreshes")

    def current(self, table: str) -> DataFrame:
        """Rows of a layer that come from the files landed now."""
        runs = self.read("runs").filter("ok").groupBy("source_url").agg(F.max_by("run_id", F.struct("started", "run_id")).alias("run_id"))
        landed = self.read("log").filter("action != 'removed'").join(runs, ["source_url", "run_id"]).select(VERSION)
        return self.read(table).join(landed, VERSION)


def best_years_of_files(clean: DataFrame) -> DataFrame:
    """The years with the largest sum for each series of each file version."""
    series = F.struct(*VERSION, "series_id")
    sums = clean.groupBy(series.alias("series_id"), "year").agg(F.sum("value").alias("value_sum"))
    return top_with_ties(sums).select("series_id.*", "year", "value_sum")


def load_versions(layers: Layers, refresh: str, versions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Write all three layers for new ``versions``, each from the one before,
    and return the row counts of each version."""
    lines = lines_of_contents(contents_of(versions, fetches), carry=["sha256"])
    raw = layers.write("raw", refresh, lines.select(
        *VERSION, "line", *DATA_COLUMNS, F.col("corrupt_record").alias("_rescued_data"), F.col("name").alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    ))
    clean = layers.write("clean", refresh, clean_observation_rows(raw, keep=VERSION).select(*VERSION, *OBSERVATION_COLUMNS))
    answers = layers.write("answers", refresh, best_years_of_files(clean))
    counted = versions.select(VERSION)
    for name, rows in zip(COUNTS, (raw, clean, answers)):
        counted = counted.join(rows.groupBy(VERSION).agg(F.count(F.lit(1)).alias(name)), VERSION, "left")
    return layers.write("versions", refresh, counted.fillna(0, COUNTS))


def refresh(spark: SparkSession, fetches: DataFrame, root: str) -> None:
    """Take all runs of ``fetches`` that the layers under ``root`` have not seen."""
    layers, name = Layers(spark, root), uuid.uuid4().hex
    seen = layers.read("runs")
    found = fetches.join(seen, ["source_url", "run_id"], "left_anti").agg(F.min("fetched_at")).first()[0]
    if found is None:
        return
    # The time reaches the scan, which then skips the bytes of older downloads.
    new = fetches.filter(F.col("fetched_at") >= F.lit(found)).join(seen, ["source_url", "run_id"], "left_anti")
    replay = FetchReplay(new)
    wanted = F.col("name").startswith("px.data.")

    # Before its first new run, a directory has the files of its last logged one.
    last = seen.filter("ok").groupBy("source_url").agg(F.max_by("run_id", F.struct("started", "run_id")).alias("logged"))
    runs = replay.runs.filter("ok").join(last, "source_url", "left").select(
        "source_url", "run_id", F.coalesce("prev_ok", "logged").alias("before_run")
    )
    logged = layers.read("log").filter("action != 'removed'").join(last, "source_url").filter("run_id = logged")
    state = replay.state.filter(wanted).join(replay.runs.select("run_id", "source_url"), "run_id")
    before = state.select("source_url", "run_id", "name", "sha256").union(logged.select("source_url", "run_id", "name", "sha256"))
    before = runs.join(before.withColumnsRenamed({"run_id": "before_run", "sha256": "old"}), ["source_url", "before_run"])
    outcomes = state.select("source_url", "run_id", "name", "sha256").join(
        before.select("source_url", "run_id", "name", "old"), ["source_url", "run_id", "name"], "full"
    )
    action = (
        F.when(F.col("old").isNull(), "loaded").when(F.col("sha256").isNull(), "removed")
        .when(F.col("old") == F.col("sha256"), "kept").otherwise("rebuilt")
    )

    known = layers.read("versions")
    versions = state.groupBy(VERSION).agg(F.min("fetch_order").alias("fetch_order")).join(known, VERSION, "left_anti")
    counts = known.unionByName(load_versions(layers, name, versions, new))
    log = outcomes.withColumn("action", action).join(counts, VERSION, "left").fillna(0, COUNTS)
    layers.write("log", name, log.withColumn("dropped_rows", F.col("raw_rows") - F.col("clean_rows")).select(*LOG_COLUMNS, "sha256"))
    layers.write("runs", name, replay.runs.select("source_url", "run_id", "ok", "started"))
    layers.finish(name)


def refresh_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of the three layers over all mirror runs: what became of each data file
    in each successful run, and how many rows its tables have after it."""
    root = fresh_folder(spark, "layers")
    refresh(spark, read_table(spark, tables_dir, "fetches"), root)
    return Layers(spark, root).read("log").select(LOG_COLUMNS)
