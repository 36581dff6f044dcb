"""Input tables and table sinks.

Raw input tables live as Parquet datasets named ``<name>.parquet`` inside one
folder. Outputs are written as path-based Parquet tables, so every job can
run against shared storage with no metastore.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of the input table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a whole input table. Filters and projections written
    after this call are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with the batch result ``df``.

    Each run writes a new ``version=<n>`` folder and then names it in the
    list ``_versions``, whose last entry readers take (:func:`read_output`).
    So a replacement never deletes files an earlier run wrote, a reader never
    sees a half-written table, and an empty result replaces a table too.
    Returns the folder written."""
    version = time.time_ns()
    folder = f"{path.rstrip('/')}/version={version:020d}"
    df.write.parquet(folder)
    named = df.sparkSession.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
    named.write.mode("append").parquet(f"{path.rstrip('/')}/_versions")
    return folder


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    latest = spark.read.parquet(f"{path.rstrip('/')}/_versions").agg(F.max_by("folder", "version")).first()[0]
    return spark.read.parquet(latest)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut long lineages and keep stream progress under this folder. It
    must be storage that every executor sees; it is read from the session.
    Only a local-mode session without the setting gets a temporary folder."""
    from tidemark.streaming.workspace import work_root

    return work_root(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint under the
    session's checkpoint folder, so a lost executor does not force a
    recomputation from the raw inputs and iterative jobs read a short plan."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)


def register_table(
    spark: SparkSession,
    layer: str,
    name: str,
    path: str,
    comment: str = "",
    properties: dict[str, str] | None = None,
) -> str:
    """Register the Parquet table at ``path`` in the session catalog as
    ``<layer>.<name>`` with a comment and table properties; an existing
    registration is replaced. Names are back-quoted, so odd characters are
    safe. Returns the qualified name."""
    def q(s: str) -> str:
        return "`" + s.replace("`", "``") + "`"

    def lit(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(layer)}")
    qualified = f"{q(layer)}.{q(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    props = ", ".join(f"{lit(k)} = {lit(v)}" for k, v in (properties or {}).items())
    spark.sql(
        f"CREATE TABLE {qualified} USING parquet LOCATION {lit(path)} COMMENT {lit(comment)}"
        + (f" TBLPROPERTIES ({props})" if props else "")
    )
    return f"{layer}.{name}"
