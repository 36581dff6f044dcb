"""A landing folder that readers see through its newest list of files.

Files are staged under the digest of their bytes, so a new version never touches
an old one, and a file that is already there is not written again. Only when all
are in place does a new list name the files that count. Until then readers see the
list before. A file that left its source is missing from the next list, which is
the last step; its bytes stay readable for those who ask for an earlier list.

``source_type, source_url, path`` identify a file. ``identity`` says what makes
two versions equal: the digest of the bytes, or that of the JSON value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landing import write_files
from tidemark.sources.tables import materialize, read_output, replace_table

FILE_KEY = ["source_type", "source_url", "path"]
LISTED = "source_type string, source_url string, path string, bytes bigint, sha256 string, identity string"


def published_files(spark: SparkSession, root: str) -> DataFrame:
    """The newest list, with the ``location`` of each file's bytes."""
    try:
        listed = read_output(spark, f"{root}/lists")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        listed = spark.createDataFrame([], LISTED)
    return listed.withColumn("location", F.concat(F.lit(f"{root}/files/"), F.substring("sha256", 1, 2), F.lit("/"), F.col("sha256")))


def publish(spark: SparkSession, root: str, staged: DataFrame, finished: DataFrame) -> DataFrame:
    """Write ``staged`` files (key, identity, content) and list them in place of
    what the ``finished`` sources (source_type, source_url) had. Other sources
    keep their files. Nothing is written for files with an equal identity, and no
    list if all is as before. Returns the new list."""
    root = root.rstrip("/")
    before = published_files(spark, root).drop("location")
    new = staged.join(before.select(*FILE_KEY, "identity"), [*FILE_KEY, "identity"], "left_anti")
    digest = F.sha2("content", 256)
    written = write_files(new.select(
        F.concat(F.lit(f"{root}/files/"), F.substring(digest, 1, 2)).alias("target_dir"), digest.alias("name"), "content"
    ))
    # The writes end here, before any list changes.
    written.write.format("noop").mode("overwrite").save()

    listed = new.select(*FILE_KEY, F.length("content").cast("bigint").alias("bytes"), digest.alias("sha256"), "identity")
    same = before.join(staged.select(*FILE_KEY, "identity"), [*FILE_KEY, "identity"], "left_semi")
    others = before.join(finished.distinct(), FILE_KEY[:2], "left_anti")
    after = materialize(listed.unionByName(same).unionByName(others).distinct())
    if not (after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()):
        replace_table(after, f"{root}/lists")
    return after
