"""Landed lookup and text files, cleaned whatever columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.acquisition import landed_contents
from tidemark.plans.layers import landed_lines, run_concurrently, with_headers
from tidemark.sources.tables import materialize, read_table
from tidemark.streaming.workspace import fresh_folder

# Files that describe the data: code lookups, periods, contacts, documentation.
LOOKUP_FILES = [f"px.{n}" for n in ("class", "contacts", "duration", "footnote", "measure", "period", "seasonal", "sector", "txt")]


def stripped(name: Column) -> Column:
    """Without outer white space of any kind."""
    return F.regexp_replace(name, r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++$", "")


def column_keys(names: Column) -> Column:
    """Names for the columns of a table: empty ones and those that differ at most
    in case from one before get their place."""
    folded = F.transform(names, F.lower)

    def key(name: Column, i: Column) -> Column:
        repeated = F.array_position(folded, F.lower(name)) <= i
        return F.when((name == "") | repeated, F.concat_ws("_", F.when(name != "", name), i.cast("string"))).otherwise(name)

    return F.transform(names, key)


def cleaned_fields(fields: Column, place: Column) -> Column:
    """The field at a place, trimmed; NULL if it is empty or missing."""
    field = F.get(fields, place)
    return F.when(field != "", F.trim(field))


def clean_lookup_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Load ``files`` (source_url, name, content) as raw lines, and write a cleaned
    table for each kind of file below ``root/clean``, with the column names that
    the files have. Returns the cleaned fields one by one: ``source_url, name,
    line, pos, column_name, value``."""
    landed_lines(files).write.partitionBy("table_name").parquet(f"{root}/raw")
    lines = spark.read.schema("source_url string, name string, line int, raw_line string, table_name string").parquet(f"{root}/raw")
    names = F.transform(F.split("raw_line", "\t", -1), stripped)
    headers = lines.filter("line = 1").select("table_name", "source_url", "name", names.alias("names"))
    headers = materialize(headers.withColumn("keys", column_keys(F.col("names"))))
    columns: dict[str, dict[str, str]] = {}
    for r in headers.select("table_name", "keys").distinct().orderBy("table_name", "keys").collect():
        for key in r["keys"]:
            columns.setdefault(r.table_name, {}).setdefault(key.lower(), key)
    rows = with_headers(lines, headers.drop("table_name")).filter(~F.col("raw_line").rlike(r"^\p{IsWhite_Space}*+$"))

    def writer(table: str):
        folded = F.transform("keys", F.lower)
        place = {name: F.array_position(folded, F.lit(low)) for low, name in columns[table].items()}
        wide = rows.filter(F.col("table_name") == table).select(
            *[F.when(p > 0, cleaned_fields(F.col("fields"), (p - 1).cast("int"))).alias(c) for c, p in place.items()]
        )
        return lambda: wide.write.parquet(f"{root}/clean/{table}")

    run_concurrently([writer(t) for t in columns])
    cells = rows.select("source_url", "name", "line", "fields", F.posexplode("names").alias("pos", "column_name"))
    return cells.select("source_url", "name", "line", "pos", "column_name", cleaned_fields(F.col("fields"), F.col("pos")).alias("value"))


def clean_landed_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the lookup and text files landed now, cleaned."""
    files = landed_contents(read_table(spark, tables_dir, "fetches"), prefix="px.").filter(F.col("name").isin(LOOKUP_FILES))
    return clean_lookup_files(spark, files, fresh_folder(spark, "lookup_files"))
