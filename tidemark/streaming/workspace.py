"""Where streaming jobs keep their tables and progress.

Outputs and checkpoints go under the session's ``spark.checkpoint.dir``,
which a cluster points at storage every executor shares. Only a local-mode
session without that setting gets a fresh temporary folder of its own."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# File streams skip files this much older than the newest one. The span
# reaches back past 1970, so restored and archived files are read too.
MAX_FILE_AGE = "40000d"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise ValueError("spark.checkpoint.dir is not set; point it at storage all executors share")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
