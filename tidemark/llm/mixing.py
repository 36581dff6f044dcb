"""Mix sources to target weights.

Documents form a tree of domains, languages and sources. Every node passes its
token budget to its children in proportion to their weights. A child can take
no more than its tokens times the most epochs allowed; what it cannot take
goes to its siblings first, and only what the whole family cannot take goes to
the siblings of their parent. Each source then gives whole epochs and, for the
rest, the shortest prefix of its documents in a seeded order that reaches the
budget. Only small per-source tables decide this: documents are filtered where
they are read, and their texts are never shuffled.

Tokens are runs of characters other than white space. Documents without any
take part in no mix. A null or unlisted tree value is a node of its own, with
weight 1. Rows that repeat an id are drawn together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.steps import broadcast_if_small, quoted, settled

LEVELS = ("domain", "lang", "source")
#: Ranges of the seeded order in which tokens are summed before documents are.
RANGES = 4096
#: Target weights of the production mix; values not listed weigh 1.
WEIGHTS = {
    "domain": {"long": 3.0, "medium": 2.0, "short": 1.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}


def length_domain(text: Column) -> Column:
    """Domain of a document by its form: notes, articles or long reads."""
    n = F.length(text)
    return F.when(n >= 10_000, "long").when(n >= 1_000, "medium").otherwise("short")


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def weight_of(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Give ``budget`` of a parent to its children by ``weight``, none above
    its ``capacity``: adds ``share``.

    Children are filled in order of capacity for each unit of weight. One is
    full if its siblings still ahead would get at least as much per weight."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy("fill", "node")
    before, ahead = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    return (
        nodes.withColumn("fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")))
        .withColumn("used", F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
        .withColumn("weights_ahead", F.sum("weight").over(ahead))
        .withColumn("level", (F.col("budget") - F.col("used")) / F.nullif("weights_ahead", F.lit(0.0)))
        .withColumn("full", F.col("level") >= F.col("fill"))
        .withColumn("open_level", F.max(F.when(~F.col("full"), F.col("level"))).over(family))
        .withColumn(
            "share",
            F.when(F.col("full"), F.col("capacity")).otherwise(F.coalesce(F.col("weight") * F.col("open_level"), F.lit(0.0))),
        )
        .drop("fill", "used", "weights_ahead", "level", "full", "open_level")
    )


def leaf_budgets(leaves: DataFrame, weights: Mapping, total: float | None, max_epochs: int) -> DataFrame:
    """Token budget of each leaf: ``leaves`` has the levels and ``tokens``.
    Without ``total`` the mix is as large as the table."""
    nodes = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    budgets = leaves.agg((F.sum("tokens").cast("double") if total is None else F.lit(float(total))).alias("budget"))
    path: list[str] = []
    for level in LEVELS:
        children = nodes.groupBy(*path, level).agg(F.sum("capacity").alias("capacity"))
        if path:
            same = [F.col(f"up.{c}").eqNullSafe(F.col(f"down.{c}")) for c in path]
            children = children.alias("down").join(budgets.alias("up"), same).select("down.*", "up.budget")
        else:
            children = children.join(F.broadcast(budgets))
        children = children.withColumn("weight", weight_of(level, weights)).withColumn("node", F.col(level))
        budgets = share_budget(children, path).select(*path, level, F.col("share").alias("budget"))
        path.append(level)
    return budgets


def mix(docs: DataFrame, weights: Mapping = WEIGHTS, total: float | None = None, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Rows of ``docs`` as drawn, one for each epoch, with ``mix_epoch``
    counted from 1. ``docs`` has doc_id, text, lang and source; a column
    named ``mix_epoch`` is replaced."""
    columns = [c for c in docs.columns if c != "mix_epoch"]
    order = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = docs.select(F.struct(*quoted(columns)).alias("row")).select(
        "row",
        length_domain(F.col("row.text")).alias("domain"),
        F.col("row.lang").alias("lang"),
        F.col("row.source").alias("source"),
        token_count(F.col("row.text")).alias("tokens"),
        order.alias("place"),
        F.floor(order / F.lit(2.0**64 / RANGES)).cast("int").alias("range"),
    ).filter("tokens > 0")
    small = rows.select(*LEVELS, "range", "place", "tokens")
    ranges = settled(small.groupBy(*LEVELS, "range").agg(F.sum("tokens").alias("tokens")))
    leaves = ranges.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, weights, total, max_epochs)

    def same(a: str, b: str) -> list[Column]:
        return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in LEVELS]

    plan = settled(
        leaves.alias("l").join(budgets.alias("b"), same("l", "b"))
        .select("l.*", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("epochs"), "budget")
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
    )
    # The range of the order in which each leaf's prefix ends, and the tokens wanted of it.
    upto = Window.partitionBy(*LEVELS).orderBy("range")
    ends = (
        ranges.withColumn("sum", F.sum("tokens").over(upto)).alias("r")
        .join(plan.alias("p"), same("r", "p"))
        .filter((F.col("sum") >= F.col("rest")) & (F.col("sum") - F.col("r.tokens") < F.col("rest")))
        .select("r.domain", "r.lang", "r.source", "r.range", (F.col("rest") - F.col("sum") + F.col("r.tokens")).alias("wanted"))
    )
    within = Window.partitionBy(*LEVELS, "range").orderBy("place")
    cuts = (
        small.alias("s").join(broadcast_if_small(settled(ends)).alias("e"), [*same("s", "e"), F.col("s.range") == F.col("e.range")])
        .select("s.*", "wanted")
        .withColumn("before", F.sum("tokens").over(within) - F.col("tokens"))
        .filter(F.col("before") < F.col("wanted"))
        .groupBy(*LEVELS).agg(F.max("place").alias("cut"))
    )
    draws = settled(
        plan.alias("p").join(cuts.alias("c"), same("p", "c"), "left").select("p.domain", "p.lang", "p.source", "epochs", "cut")
    )
    copies = F.col("epochs") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    return (
        rows.alias("d").join(broadcast_if_small(draws).alias("w"), same("d", "w"))
        .withColumn("copies", copies).filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("mix_epoch"))
        .select("row.*", "mix_epoch")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production mix of all documents."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
