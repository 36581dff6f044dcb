"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node, and the conversations that begin
with it are its members. A server that keeps the state of a beginning needs to
read it once for all members; ``saved_tokens`` says how much that saves.

The turns of a conversation become columns, eight to a row, and one ``ROLLUP``
over these columns gives all beginnings at once; ``grouping_id`` tells how many
turns each has. A longer conversation goes on in further rows. Their key is the
node at which the row before ended, so that they group below it.

Totals of a subtree need no walk through the tree. Every node belongs to its
smallest member, which hands the node's share to all of its own beginnings: a
second ``ROLLUP`` adds up the shares. What a member's shares hold of the levels
above a node is taken off again.

Turns stand in the order of ``turn``, null first; equal numbers stand in an order
that their contents alone decide. Null roles and texts count as empty. Turns
without a conversation id belong to no conversation and are left out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.steps import settled

#: Turns in a row.
WIDTH = 8
TURNS = [f"turn_{i}" for i in range(WIDTH)]
#: What identifies a node: how many turns it has, and two hashes of them.
NODE = ["depth", "hash_a", "hash_b"]


def placed(place: Column, turn: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place. Those of a beginning are combined by
    exclusive or."""
    return F.xxhash64(place, turn), F.xxhash64(turn, place)


def placed_turns(turns: DataFrame) -> DataFrame:
    """Each turn's ``conv_id``, ``place`` from 0, content and hashes. Texts go
    no further than this."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.struct(
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text))).alias("id"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    rows = (
        turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", content.alias("content"))
        .select("conv_id", "content", (F.row_number().over(order) - 1).cast("long").alias("place"))
    )
    a, b = placed(F.col("place"), F.col("content.id"))
    return rows.withColumns({"hash_a": a, "hash_b": b})


def rows_of_turns(turns: DataFrame, silent: DataFrame) -> DataFrame:
    """A row for every eight turns of a conversation: ``conv_id``, ``before``
    (turns in the rows before), the hashes of these, and the eight turns.
    ``silent`` conversations have one row without turns."""
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    slot = F.pmod("place", F.lit(WIDTH))
    above = [F.coalesce(F.bit_xor(h).over(earlier), F.lit(0).cast("long")).alias(h) for h in NODE[1:]]
    wide = (
        turns.select("conv_id", "content", (F.col("place") - slot).alias("before"), slot.alias("slot"), *above)
        .groupBy("conv_id", "before")
        .agg(
            *[F.max(F.when(F.col("slot") == 0, F.col(h))).alias(h) for h in NODE[1:]],
            *[F.max(F.when(F.col("slot") == i, F.col("content"))).alias(t) for i, t in enumerate(TURNS)],
        )
    )
    none = [F.lit(0).cast("long").alias(c) for c in ("before", *NODE[1:])]
    return wide.unionByName(silent.select("conv_id", *none), allowMissingColumns=True)


def rolled_up(rows: DataFrame, **totals: str) -> DataFrame:
    """One row per node: its key, ``parent`` key, the ``bytes`` of its last text
    and ``totals``, SQL aggregates over the rows of its members."""
    turns = ", ".join(TURNS)
    wanted = ", ".join(f"{sql} AS {name}" for name, sql in totals.items())
    found = rows.sparkSession.sql(
        f"""SELECT before, hash_a, hash_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS here, {wanted}
        FROM {{rows}} GROUP BY before, hash_a, hash_b, ROLLUP({turns})""",
        rows=rows,
    )
    # A conversation that ends within the row has no turn in the columns after.
    filled = sum(F.col(t).isNotNull().cast("int") for t in TURNS)
    found = found.filter((F.col("here") == filled) & ((F.col("here") > 0) | (F.col("before") == 0)))
    last = F.coalesce(*TURNS[::-1])
    steps = [placed(F.col("before") + i, F.col(f"{t}.id")) for i, t in enumerate(TURNS)]
    depth = F.col("before") + F.col("here")
    own = placed(depth - 1, last["id"])
    hashes = [
        reduce(Column.bitwiseXOR, [F.when(F.col(t).isNotNull(), step[k]).otherwise(0) for t, step in zip(TURNS, steps)], F.col(h))
        for k, h in enumerate(NODE[1:])
    ]
    return found.select(
        depth.cast("long").alias("depth"), *[h.alias(name) for h, name in zip(hashes, NODE[1:])],
        F.coalesce(last["bytes"], F.lit(0)).alias("bytes"), *totals, *[o.alias(f"own_{k}") for k, o in enumerate(own)],
    ).select(
        *NODE, "bytes", *totals,
        F.when(F.col("depth") > 0, F.struct(
            (F.col("depth") - 1).alias("depth"), *[F.col(h).bitwiseXOR(F.col(f"own_{k}")).alias(h) for k, h in enumerate(NODE[1:])]
        )).alias("parent"),
    )


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in
    ascending order with commas between. Ids stream into it, so any number of
    them may end at one node."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        done = []
        for node, members in groupby(rows, lambda row: row[:3]):
            digest = hashlib.sha256(str(next(members)[3]).encode())
            for row in members:
                digest.update(f",{row[3]}".encode())
            done.append((*node, digest.hexdigest()))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
                done = []
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])

    dealt = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return dealt.mapInPandas(run, "depth long, hash_a long, hash_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).
    ``conversations`` (conv_id) may name some that have no turns.

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns;
    together they identify it. ``parent_conv_id`` is the smallest member of the
    node one turn shorter, ``n_convs`` counts members, ``n_children`` the nodes one
    turn longer, and ``n_leaves`` the nodes without children in the subtree.
    ``saved_tokens`` adds up, over the subtree, the UTF-8 bytes of each node's last
    text for every member but one. ``ends_sha256`` is the digest of the ids of
    the conversations that end here. The root has no turns; without any
    conversation there is no node."""
    placed_rows = settled(placed_turns(turns))
    ends = placed_rows.groupBy("conv_id").agg(
        F.count("*").alias("depth"), *[F.bit_xor(h).alias(h) for h in NODE[1:]]
    )
    silent = turns.select("conv_id").limit(0)
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        silent = settled(silent)
        ends = ends.union(silent.select("conv_id", *[F.lit(0).cast("long") for _ in NODE]))
    rows = settled(rows_of_turns(placed_rows, silent))

    nodes = settled(rolled_up(rows, n_convs="count(*)", conv_id="min(conv_id)"))
    children = nodes.filter("depth > 0").groupBy(*[F.col(f"parent.{c}").alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "share": (F.col("n_convs") - 1) * F.col("bytes"),
    })
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = settled(nodes.withColumn("shares_above", F.coalesce(F.sum("share").over(before), F.lit(0))))

    owners = nodes.groupBy("conv_id").agg(F.sum("share").alias("shares"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    subtrees = rolled_up(rows.join(owners, "conv_id", "left"), shares="coalesce(sum(shares), 0)", n_leaves="coalesce(sum(leaves), 0)")
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(subtrees.select(*NODE, "shares", "n_leaves"), NODE)
        .join(digests_of_ends(ends), NODE, "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("shares") - F.col("shares_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
