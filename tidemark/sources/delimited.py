"""Tab-separated landed files with a header row, read as all-string rows.

Two entry points: :func:`lines_of_contents` splits file contents held in a
binary column (the landed bytes of a mirror), and :func:`read_delimited_dir`
reads files on shared storage with Spark's CSV source, which splits large
files across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.streaming.workspace import MAX_FILE_AGE

# Columns of the observation data files, in file order.
DATA_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")

# The registry of agreed layouts: columns of the files whose names begin so.
AGREED_COLUMNS = {"px.data.": DATA_COLUMNS}


def lines_of_contents(files: DataFrame, columns: Sequence[str] = DATA_COLUMNS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per data line of each file in ``files`` (``source_url, name,
    content``): UTF-8 text (malformed bytes do not fail the job) split at
    '\\n', the first line the header (names
    trimmed), a final empty line dropped. Fields are split at tabs; each
    wanted column is the field under its header name (NULL if the header
    lacks it or the line is short), an empty field is NULL, spaces stay.
    ``corrupt_record`` holds the line when its field count differs from the
    header's. Columns of ``files`` named in ``carry`` come along."""
    text = files.select(
        "source_url", "name", *carry, F.split(F.col("content").cast("string"), "\n", -1).alias("lines")
    )
    n = F.size("lines")
    last_empty = F.get(F.col("lines"), n - 1) == F.lit("")
    body = F.when(last_empty, F.slice("lines", 1, n - 1)).otherwise(F.col("lines"))
    header = F.transform(F.split(F.get(F.col("lines"), 0), "\t", -1), lambda h: F.trim(h))
    prepared = text.select("source_url", "name", *carry, header.alias("header"), body.alias("body"))
    exploded = prepared.select(
        "source_url", "name", *carry, "header", F.posexplode_outer("body").alias("idx", "raw_line")
    ).filter(F.col("idx") > 0)
    fields = F.split(F.col("raw_line"), "\t", -1)
    out = [
        "source_url", "name", *carry, (F.col("idx") + 1).cast("int").alias("line"),
    ]
    for c in columns:
        pos = F.array_position(F.col("header"), F.lit(c))
        v = F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))
        out.append(F.when(v != "", v).alias(c))
    out += [
        F.when(F.size(fields) != F.size("header"), F.col("raw_line")).alias("corrupt_record"),
        F.size(fields).cast("int").alias("fields"),
        F.size("header").cast("int").alias("header_fields"),
        "raw_line",
    ]
    return exploded.select(*out)


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Trimmed column names from the header line of a delimited file,
    read by a one-line batch scan; streams need the schema up front."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    return [h.strip(" ") for h in first[0][0].split("\t")]


def read_delimited_dir(
    spark: SparkSession, folder: str, glob: str, header: Sequence[str], streaming: bool = False
) -> DataFrame:
    """All-string rows of the tab-separated files matching ``glob`` in
    ``folder``. Lines that do not fit the header are kept whole in
    ``_rescued_data``. Quotes are not special, so a stray '"' cannot swallow
    the following fields."""
    schema = StructType(
        [StructField(h, StringType()) for h in header] + [StructField("_rescued_data", StringType())]
    )
    reader = spark.readStream if streaming else spark.read
    if streaming:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.format("csv")
        .schema(schema)
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_rescued_data")
        .option("pathGlobFilter", glob)
        .load(folder)
    )
