"""The layered pipeline: landed files in, raw, cleaned and answer tables
out, layer after layer.

Raw tables are written per landed file kind into *generation* folders named
by a digest of the files that feed them. A table whose files did not change
keeps its folder and is not touched; a changed or removed file gives its
table a new generation, rebuilt from the files landed now, with its own
stream progress. Nothing is appended twice and nothing is deleted: a small
manifest names the current generation of every table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import table_name_of
from tidemark.operators.cleaning import (
    CURRENT_FILE,
    clean_lookup_rows,
    clean_observation_rows,
    clean_series_rows,
    flat_population,
)
from tidemark.operators.latest import merge_latest
from tidemark.operators.lookups import LOOKUPS, broadcast_if_small, code_label
from tidemark.operators.ranking import top_with_ties, yearly_sums
from tidemark.plans.acquisition import FetchReplay, landed_contents
from tidemark.plans.answers import label_best_years
from tidemark.plans.catalog import SERIES_ATTRIBUTES
from tidemark.plans.refresh import Layers, refresh
from tidemark.sources.json_documents import document_fields
from tidemark.sources.tables import materialize, read_table, register_table, replace_table, table_path
from tidemark.streaming.incremental import (
    POPULATION_SCHEMA,
    FactTables,
    read_clean_facts,
    run_clean_facts,
    run_population,
)
from tidemark.streaming.workspace import MAX_FILE_AGE, fresh_folder

# Driver threads used to overlap independent table writes.
WRITE_WORKERS = 8

# Catalog comments of the tables the pipeline writes.
TABLE_COMMENTS = {
    "population_raw": "API population documents as received, one row each, with lineage",
    "pr_data_current": "Cleaned, typed observations of the current data file",
    "pr_data_alldata": "Cleaned, typed observations of the full-history data file",
    "pr_series": "Cleaned series catalog, every landing kept",
    "population": "One typed row per population record",
    "pr_series_current": "Current catalog row per series, the latest landing winning",
    "pr_data_latest": "Current value per file, series, year and period, the latest landing winning",
    "population_current": "Current population figure per nation and year, the latest fetch winning",
    "pr_data_best_year": "Best year(s) per series with readable labels",
    "population_stats": "Mean and sample standard deviation of population over a year range",
    "series_with_population": "One series and period by year beside that year's population",
}


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def landed_lines(files: DataFrame) -> DataFrame:
    """Every line of every landed file, its header as line 1: ``table_name,
    source_url, name, line, raw_line``. A final empty line is none."""
    lines = files.select(
        "source_url", "name", table_name_of(F.col("name")).alias("table_name"),
        F.split(F.col("content").cast("string"), "\n", -1).alias("lines"),
    )
    n = F.size("lines")
    body = F.when(F.get("lines", n - 1) == "", F.slice("lines", 1, n - 1)).otherwise(F.col("lines"))
    return lines.select("table_name", "source_url", "name", F.posexplode(body).alias("idx", "raw_line")).select(
        "table_name", "source_url", "name", (F.col("idx") + 1).alias("line"), "raw_line"
    )


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines after the header with their ``fields``, and what ``headers``
    (source_url, name, ...) has for their file. There is one header for each file,
    so it meets the lines here instead of being stored with each of them."""
    rows = lines.filter("line > 1").withColumn("fields", F.split("raw_line", "\t", -1))
    return rows.join(broadcast_if_small(headers), ["source_url", "name"])


def table_generations(final: DataFrame) -> DataFrame:
    """Fingerprint of the landed files (directory, name and bytes) feeding
    each raw table; it changes exactly when one of its files changes,
    appears or goes away.

    The fingerprint is order-independent and built by partial aggregation:
    the XOR of two differently salted 64-bit hashes of each file plus the
    file count, so no table's file list is ever gathered in one place."""
    named = final.withColumn("table_name", table_name_of(F.col("name")))
    member = F.concat_ws("\u0001", "source_url", "name", F.coalesce("sha256", F.lit("")))
    fp = named.groupBy("table_name").agg(
        F.bit_xor(F.xxhash64(F.lit("first"), member)).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), member)).alias("h2"),
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("name").alias("names"),
    )
    generation = F.concat_ws(
        "-", F.lpad(F.hex("h1"), 16, "0"), F.lpad(F.hex("h2"), 16, "0"), F.col("files").cast("string")
    )
    return fp.select("table_name", F.lower(generation).alias("generation"), "names")


def _written_generations(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of complete raw tables by generation folder, as recorded."""
    if not _exists(spark, f"{root}/raw/_manifest"):
        return {}
    return {r.generation: r.path for r in spark.read.parquet(f"{root}/raw/_manifest").select("generation", "path").collect()}


def run_concurrently(jobs, workers: int = WRITE_WORKERS) -> None:
    """Run independent Spark actions from a few driver threads so their
    small jobs overlap on the cluster instead of queueing one by one."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


def write_raw_tables(spark: SparkSession, fetches: DataFrame, root: str) -> list[tuple[str, str]]:
    """Write one raw all-string table per landed file kind with lineage
    columns; returns ``(table_name, path)`` of the current generations.

    Fails when two file names map to the same table name."""
    # The landed state is small (one row per file); it is kept for the
    # generations and the content join instead of being replayed twice.
    final = FetchReplay(fetches).final().persist()
    gens = table_generations(final).collect()
    clashes = [g.table_name for g in gens if g.names > 1]
    if clashes:
        final.unpersist()
        raise ValueError(f"file names collide on table names: {sorted(clashes)}")
    # A table stopped while it was written is written anew beside the rest.
    done, attempt = _written_generations(spark, root), uuid.uuid4().hex[:12]
    folders = [(g.table_name, f"{root}/raw/{g.table_name}/generation={g.generation}") for g in gens]
    written = [(t, done.get(f, f"{f}/attempt={attempt}")) for t, f in folders]
    todo = [(t, f, p) for (t, f), (_, p) in zip(folders, written) if f not in done]
    if todo:
        # All lines are written once in long form, partitioned by table
        # name; each raw table then reads only its own partition.
        staged = f"{root}/raw/_lines/{uuid.uuid4().hex}"
        landed_lines(landed_contents(fetches, prefix="", final=final)).write.partitionBy("table_name").parquet(staged)
        lines = spark.read.parquet(staged)
        names = F.transform(F.split("raw_line", "\t", -1), lambda h: F.trim(h))
        heads = materialize(lines.filter("line = 1").select("table_name", "source_url", "name", names.alias("header")))
        headers: dict[str, list[str]] = {}
        for r in heads.select("table_name", "header").distinct().collect():
            cols = headers.setdefault(r.table_name, [])
            cols.extend(h for h in r.header if h not in cols and h != "")

        def writer(table: str, generation: str, path: str):
            def job():
                here = F.col("table_name") == table
                rows = with_headers(lines.filter(here), heads.filter(here).drop("table_name"))
                pos = {c: F.array_position("header", c) for c in headers.get(table, [])}
                picked = [F.when(p > 0, F.get("fields", (p - 1).cast("int"))).alias(c) for c, p in pos.items()]
                rows.select(
                    *picked,
                    F.when(F.size("fields") != F.size("header"), F.col("raw_line")).alias("_rescued_data"),
                    F.col("name").alias("source_file"),
                    F.current_timestamp().alias("ingested_at"),
                ).write.parquet(path)
                # Each table has its own folder of the manifest: tables finish side by side.
                spark.range(1).select(
                    F.lit(generation).alias("generation"), F.lit(path).alias("path"), F.current_timestamp().alias("written_at")
                ).write.mode("append").parquet(f"{root}/raw/_manifest/table_name={table}")
            return job

        run_concurrently([writer(*x) for x in todo])
    final.unpersist()
    return written


def start_clean_raw_facts(spark: SparkSession, raw_path: str):
    """Start a triggered stream cleaning a raw data-file table; its output
    and progress live inside the raw table's generation folder, so a
    rebuilt raw table starts its cleaned table and progress afresh and an
    unchanged one appends nothing on a rerun. Returns ``(query, path)``."""
    out, progress = f"{raw_path}/_clean", f"{raw_path}/_clean_progress"
    schema = spark.read.parquet(raw_path).schema
    stream = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(raw_path)
    # A file whose header lacks a data column reads it as NULL.
    for c in ("series_id", "year", "period", "value", "footnote_codes"):
        if c not in stream.columns:
            stream = stream.withColumn(c, F.lit(None).cast("string"))
    clean = clean_observation_rows(stream, keep=("source_file",))
    query = (
        clean.writeStream.format("parquet").option("path", out).option("checkpointLocation", progress)
        .trigger(availableNow=True).start()
    )
    return query, out


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def clean_raw_facts(spark: SparkSession, raw_path: str) -> str:
    """Clean one raw data-file table (see :func:`start_clean_raw_facts`)
    and wait for it; returns the cleaned table's path."""
    query, out = start_clean_raw_facts(spark, raw_path)
    await_all([query])
    return out


def write_population_raw(spark: SparkSession, docs: DataFrame, root: str) -> str:
    """The API documents as one raw row each, with lineage."""
    path = f"{root}/raw/population_raw"
    raw = document_fields(docs, ["data", "source"]).select(
        "doc_id", "data", "source", F.col("corrupt_record").alias("_rescued_data"),
        F.col("source_url").alias("source_file"), F.current_timestamp().alias("ingested_at"),
    )
    return replace_table(raw, path)


def _count(spark: SparkSession, layer: str, table: str, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.col("rows")
    )


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file (from the mirror's downloads) and every API
    document as raw all-string tables with lineage, one table per file
    kind; returns the row count of each table written."""
    root = fresh_folder(spark, "raw_tables")
    written = write_raw_tables(spark, read_table(spark, tables_dir, "fetches"), root)
    pop = write_population_raw(spark, read_table(spark, tables_dir, "population_docs"), root)
    tables = [*written, ("population_raw", pop)]
    parts: dict[int, DataFrame] = {}

    def count_job(i: int, t: str, p: str):
        def job():
            parts[i] = _count(spark, "raw", t, p)
        return job

    run_concurrently([count_job(i, t, p) for i, (t, p) in enumerate(tables)])
    return reduce(DataFrame.unionByName, [parts[i] for i in range(len(tables))])


def run_all_layers(
    spark: SparkSession,
    tables_dir: str,
    first_year: int = 2013,
    last_year: int = 2018,
    series_id: str = "PXU850001300000001",
    period: str = "Q01",
    root: str | None = None,
) -> DataFrame:
    """Run raw, cleaned and answer layers in order and return the row count of
    every table. ``root`` is where they live, a fresh folder if none is given. A
    later run in the same place continues from the last one, and adds no rows
    unless there are new ones."""
    root = root or fresh_folder(spark, "all_layers")
    counts = []

    # Raw layer: landed files and API documents. Each version of a data file is
    # loaded, cleaned and answered once, each layer from the one before.
    fetches = read_table(spark, tables_dir, "fetches")
    counts += [("raw", t, p) for t, p in write_raw_tables(spark, fetches, root)]
    refresh(spark, fetches, f"{root}/mirrored")
    counts.append(("raw", "population_raw", write_population_raw(spark, read_table(spark, tables_dir, "population_docs"), root)))

    # Cleaned layer: facts incrementally, catalog and lookups replaced.
    facts = FactTables(f"{root}/clean")
    run_clean_facts(spark, table_path(tables_dir, "observations"), facts)
    for name in ("pr_data_current", "pr_data_alldata"):
        counts.append(("clean", name, facts.table(name)))
    replaced = {"pr_series": clean_series_rows(read_table(spark, tables_dir, "series"))}
    replaced |= {t: clean_lookup_rows(read_table(spark, tables_dir, t)) for t in LOOKUPS}
    paths: dict[str, str] = {}
    writes = [lambda t=t, rows=rows: paths.update({t: replace_table(rows, f"{root}/clean/{t}")}) for t, rows in replaced.items()]
    pop_path = f"{root}/clean/population"
    writes.append(
        lambda: run_population(
            spark, table_path(tables_dir, "population_docs"), pop_path, f"{root}/clean/_progress/population"
        )
    )
    counts.append(("clean", "population", pop_path))
    run_concurrently(writes)
    counts += [("clean", t, paths[t]) for t in replaced]

    # Keyed tables, upserted: the current catalog row per series and the
    # current value per observation key.
    catalog_rows = clean_series_rows(read_table(spark, tables_dir, "series"), keep_ingested_at=True).filter(
        F.col("series_id") != ""
    )
    catalog_path = merge_latest(
        spark, catalog_rows, f"{root}/clean/pr_series_current", ["series_id"], ["ingested_at", *SERIES_ATTRIBUTES]
    )
    counts.append(("clean", "pr_series_current", catalog_path))
    facts_with_time = clean_observation_rows(
        read_table(spark, tables_dir, "observations"), keep=("source_file", "ingested_at")
    )
    latest_path = merge_latest(
        spark, facts_with_time, f"{root}/clean/pr_data_latest",
        ["source_file", "series_id", "year", "period"], ["ingested_at", "value", "footnote_codes"],
    )
    counts.append(("clean", "pr_data_latest", latest_path))
    population_rows = flat_population(read_table(spark, tables_dir, "population_docs")).filter(
        F.col("nation_id").isNotNull()
    )
    population_path = merge_latest(
        spark, population_rows, f"{root}/clean/population_current",
        ["nation_id", "year"], ["fetched_at", "doc_id", "pos"], ["nation", "population"],
    )
    counts.append(("clean", "population_current", population_path))

    # Answer layer, read from the cleaned tables.
    current = read_clean_facts(spark, facts).filter(F.col("source_file") == CURRENT_FILE)
    winners = top_with_ties(yearly_sums(current)).drop("rows")
    pairs = {t: code_label(spark.read.parquet(paths[t]), t) for t in LOOKUPS}
    best = label_best_years(winners, spark.read.parquet(paths["pr_series"]), pairs, "sector_code")
    best_path = f"{root}/answers/pr_data_best_year"
    best_path = replace_table(best, best_path)
    counts.append(("answers", "pr_data_best_year", best_path))
    pop = spark.read.schema(POPULATION_SCHEMA).parquet(pop_path)
    stats_path = f"{root}/answers/population_stats"
    stats_path = replace_table(pop.filter(F.col("year").between(first_year, last_year)).agg(
        F.avg("population").alias("mean_population"), F.stddev_samp("population").alias("stddev_population")
    ), stats_path)
    counts.append(("answers", "population_stats", stats_path))
    picked = current.filter((F.col("series_id") == series_id) & (F.col("period") == period))
    joined = picked.join(pop.select(F.col("year").alias("p_year"), "population"), F.col("year") == F.col("p_year"), "left")
    swp_path = f"{root}/answers/series_with_population"
    swp_path = replace_table(joined.select(
        "year", "value", F.coalesce(F.col("population").cast("string"), F.lit("not available")).alias("population")
    ).orderBy("year"), swp_path)
    counts.append(("answers", "series_with_population", swp_path))

    summaries: dict[int, DataFrame] = {}

    def register_and_count(i: int, layer: str, t: str, p: str):
        def job():
            register_table(spark, layer, t, p, TABLE_COMMENTS.get(t, f"{layer} table {t}"), {"layer": layer})
            summaries[i] = _count(spark, layer, t, p)
        return job

    run_concurrently([register_and_count(i, *c) for i, c in enumerate(counts)])
    mirrored = Layers(spark, f"{root}/mirrored")
    landed = [
        mirrored.current(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(f"data_files_{table}").alias("table_name"), "rows")
        for layer, table in (("raw", "raw"), ("clean", "clean"), ("answers", "answers"))
    ]
    return reduce(DataFrame.unionByName, [*[summaries[i] for i in range(len(counts))], *landed])
