"""Latest-row-per-key selection and version history.

The winner of a key is found with a max over a struct whose leading fields
are the ordering columns. That is an ordinary aggregate: it combines
map-side, so a key holding a large share of the rows never has to be
gathered in one task, and the result does not depend on batch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), with
    the ``carry`` columns of that row and, if ``count_as`` is given, the
    key's row count."""
    fields = list(dict.fromkeys([*order, *carry]))
    aggs = [F.max(F.struct(*[F.col(f"`{c}`") for c in fields])).alias("__w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"`{k}`") for k in keys] + [F.col("__w").getField(c).alias(c) for c in fields]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def merge_latest(
    spark,
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> str:
    """Upsert ``changes`` into the keyed table at ``path``: a key's row is
    replaced when a change is greater by ``order`` (NULL lowest) and
    inserted when new. The merged table is written as a new version, so the
    table being read is never overwritten; merging the same changes again,
    or the same rows split into other batches, gives the same table.
    Returns the version folder written."""
    from tidemark.sources.tables import read_output, replace_table

    columns = list(dict.fromkeys([*keys, *order, *carry]))
    incoming = changes.select(*[F.col(f"`{c}`") for c in columns])
    try:
        current = read_output(spark, path).select(*[F.col(f"`{c}`") for c in columns])
        incoming = current.unionByName(incoming)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    return replace_table(latest_by_key(incoming, keys, order, carry), path)
