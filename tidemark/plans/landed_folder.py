"""Raw tables from files landed on shared storage.

Each landed file becomes one raw table named after it (lower-cased, dots as
underscores); names that collide fail the load. Tab-separated files are read
as all-string rows under their header's names (outer spaces stripped), lines
that do not fit the header kept in ``_rescued_data``; JSON documents are read
whole, one row each, with every top-level value kept as JSON text. Every raw
row carries ``source_file`` and ``ingested_at``. Each table is a file stream
with its own checkpoint, run with a trigger that takes the files not yet
seen and stops, so a rerun appends nothing and a new file is loaded once.

A table lives in a generation folder keyed by its file's modification time
and length (taken from the file listing, without reading bytes). A changed
file therefore gets a fresh table and fresh stream progress instead of being
appended twice, and a removed file drops out of the manifest of current
tables that each load writes as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators.cleaning import add_lineage, strip_column_names
from tidemark.sources.delimited import header_of, read_delimited_dir
from tidemark.sources.tables import read_output, replace_table
from tidemark.streaming.incremental import glob_escape
from tidemark.streaming.workspace import MAX_FILE_AGE


def landed_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """File name -> change fingerprint (full path, modification time and
    length) of the files directly in ``folder``; only the listing is read,
    not bytes."""
    listed = spark.read.format("binaryFile").load(folder).select(
        "path", F.unix_micros("modificationTime").alias("mtime"), "length",
        F.substring(F.sha2("path", 256), 1, 12).alias("where"),
    )
    return {r.path.rstrip("/").rsplit("/", 1)[-1]: f"{r.where}-{r.mtime}-{r.length}" for r in listed.collect()}


def landed_names(spark: SparkSession, folder: str) -> list[str]:
    """File names directly in ``folder``."""
    return sorted(landed_files(spark, folder))


def raw_table_names(names: list[str]) -> dict[str, str]:
    """Table name of every file name; fails when two names collide."""
    tables: dict[str, str] = {}
    for n in names:
        t = n.lower().replace(".", "_")
        if t in tables:
            raise ValueError(f"file names {tables[t]!r} and {n!r} both give table {t!r}")
        tables[t] = n
    return tables


def json_keys(spark: SparkSession, path: str) -> list[str]:
    """Top-level keys of a JSON document file, from a one-file batch read."""
    doc = spark.read.option("multiLine", "true").json(path)
    return [f.name for f in doc.schema.fields if f.name != "_corrupt_record"]


def raw_stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The all-string stream of one landed file, with lineage."""
    path = f"{folder.rstrip('/')}/{name}"
    if name.lower().endswith(".json"):
        keys = json_keys(spark, path)
        schema = StructType([StructField(k, StringType()) for k in keys] + [StructField("_rescued_data", StringType())])
        stream = (
            spark.readStream.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_rescued_data").option("pathGlobFilter", glob_escape(name))
            .option("maxFileAge", MAX_FILE_AGE).json(folder)
        )
    else:
        stream = read_delimited_dir(spark, folder, glob_escape(name), header_of(spark, path), streaming=True)
    return add_lineage(strip_column_names(stream))


def load_landed_folder(spark: SparkSession, folder: str, root: str) -> dict[str, str]:
    """Load every file in ``folder`` into its raw table under ``root``;
    returns table name -> path of the table's current generation."""
    files = landed_files(spark, folder)
    tables = raw_table_names(sorted(files))
    queries, paths = [], {}
    for table, name in tables.items():
        path = f"{root.rstrip('/')}/raw/{table}/generation={files[name]}"
        q = (
            raw_stream_of(spark, folder, name).writeStream.format("parquet")
            .option("path", path).option("checkpointLocation", f"{path}/_progress")
            .trigger(availableNow=True).start()
        )
        queries.append(q)
        paths[table] = path
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    manifest = spark.createDataFrame(sorted(paths.items()), "table_name string, path string")
    replace_table(manifest.coalesce(1), f"{root.rstrip('/')}/raw/_current")
    return paths


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> current generation path, from the latest manifest."""
    return {r.table_name: r.path for r in read_output(spark, f"{root.rstrip('/')}/raw/_current").collect()}


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw table written by :func:`load_landed_folder`; only committed
    batches are read."""
    return spark.read.parquet(path)
