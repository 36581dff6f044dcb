"""Near duplicates by order MinHash.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before. Every sketch takes the labelled shingles with the three
smallest hashes and keeps them in text order, so two texts share a sketch only
if these parts stand in the same order in both. Texts that share one of the
sketches are candidates. A banded alignment of their shingles decides: their
similarity is the number of shingles aligned in order, over the number in either
text, and 0.8 or more makes a link. Linked texts form one class.

Texts of the same words are one node, and the nodes that share a sketch are a
bucket. All of a bucket are compared with its smallest node first, which takes
one comparison for each of many copies of one text. Then every pair that is still
in different classes is compared, except where bitmaps of the shingles prove that
the two differ too much. So no link within a bucket is missed. These comparisons
happen where the bucket is, and only links that join two classes leave the task.

Texts of one to four words have one shingle, all their words. Null and empty
texts are their own class each; so is a null id."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import components, with_first
from tidemark.llm.hashing import RangeHashes, mixed
from tidemark.llm.steps import broadcast_if_small, settled
from tidemark.shipping import ship_package

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Sketches of each text, and shingles in each.
SKETCHES, PARTS = 16, 3
#: Characters that are sketched at once.
BATCH_CHARS = 2_000_000
#: Comparing with one node of each bucket goes on while this share of the
#: comparisons joins classes.
PIVOT_GAIN = 0.1
#: Shingles of a bucket that one task holds, and has compared with as many others.
BLOCK_SHINGLES = 500_000

_WORD = re.compile(r"\w+")
_NONE = np.uint64(2**64 - 1)


def labelled_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the labelled shingles of all texts in order, and how many
    each text has."""
    words = [_WORD.findall(t.lower()) for t in texts]
    n_words = np.array([len(w) for w in words])
    counts = np.where(n_words, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    data = np.frombuffer((" ".join(" ".join(w) for w in words if w) + " ").encode(), np.uint8)
    if not n_words.sum():
        return np.zeros(0, np.uint64), counts
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    text_of = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (np.cumsum(n_words) - n_words)[text_of] + nth
    last = first + np.minimum(SHINGLE_WORDS, n_words[text_of]) - 1
    hashes = mixed(RangeHashes(data).of(starts[first], ends[last]))
    own = hashes ^ mixed(text_of.astype(np.uint64), 3)
    order = np.argsort(own, kind="stable")
    new = np.r_[True, own[order][1:] != own[order][:-1]]
    place = np.arange(len(order))
    seen = np.empty(len(order), np.uint64)
    seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(hashes + seen * np.uint64(0x9E3779B97F4A7C15), 5), counts


def order_sketches(texts: list[str]) -> list[np.ndarray | None]:
    """For each text a hash of its whole word sequence, then its sketches;
    None for a text without words."""
    hashes, counts = labelled_shingles(texts)
    full = np.flatnonzero(counts)
    if not len(full):
        return [None] * len(texts)
    sizes = counts[full]
    begins = np.cumsum(sizes) - sizes
    out = np.empty((len(full), SKETCHES + 1), np.uint64)
    places = np.arange(len(hashes)) - np.repeat(begins, sizes)
    out[:, 0] = np.add.reduceat(mixed(hashes ^ mixed(places.astype(np.uint64), 11), 13), begins)
    for k in range(SKETCHES):
        ranks = mixed(hashes, 100 + k)
        places = np.empty((len(full), PARTS), np.int64)
        for j in range(PARTS):
            least = np.minimum.reduceat(ranks, begins)
            at = np.flatnonzero(ranks == np.repeat(least, sizes))
            owner = np.searchsorted(begins, at, "right") - 1
            places[owner, j] = at
            places[sizes <= j, j] = -1
            ranks[at] = _NONE
        places.sort(axis=1)
        sketch = np.full(len(full), k, np.uint64)
        for j in range(PARTS):
            part = np.where(places[:, j] >= 0, hashes[places[:, j]], np.uint64(0))
            sketch = mixed(sketch * np.uint64(31) + part, 9)
        out[:, k + 1] = sketch
    result: list[np.ndarray | None] = [None] * len(texts)
    for i, row in zip(full, out.view(np.int64)):
        result[i] = row
    return result


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned shingles over all shingles of two texts, given by hashes.

    A labelled shingle occurs once in a text, so an alignment is an increasing
    run of common shingles. None can lie further off the diagonal than the
    shingles that may be missing at this similarity: that is the band."""
    n, m = len(a), len(b)
    if not n or not m:
        return 0.0
    if min(n, m) < SIMILARITY * max(n, m):
        return min(n, m) / max(n, m) * 0.5
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - SIMILARITY) / SIMILARITY * max(n, m)
    inside = np.abs(at - to) <= band
    to = to[inside][np.argsort(at[inside])]
    if len(to) and not (np.diff(to) > 0).all():
        run: list[int] = []
        for x in to.tolist():
            i = bisect_left(run, x)
            run[i : i + 1] = [x]
        common = len(run)
    else:
        common = len(to)
    return common / (n + m - common)


def similarity(a: str, b: str) -> float:
    """Aligned shingles over all shingles of two texts."""
    hashes, (n, _) = labelled_shingles([a, b])
    return aligned(hashes[:n], hashes[n:])


def sketched(docs: DataFrame) -> DataFrame:
    """Each doc_id whose text has words, with ``same``, equal for texts of
    the same words, and ``sketches``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            ends = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    hashes = order_sketches([texts[i] for i in part])
                    yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "hashes": hashes})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.col("doc_id").isNotNull())
    return (
        rows.mapInPandas(run, "doc_id long, hashes array<long>").filter("hashes IS NOT NULL")
        .select("doc_id", F.get("hashes", F.lit(0)).alias("same"), F.slice("hashes", 2, SKETCHES).alias("sketches"))
    )


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids`` (doc_id)."""
    return docs.select("doc_id", "text").join(broadcast_if_small(ids.distinct()), "doc_id", "left_semi")


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit for each hash, in four to eight times as many bits."""
    bits = np.zeros(max(64, 4 << (len(hashes) - 1).bit_length()), np.uint8)
    bits[hashes & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def with_shingles(texts: DataFrame) -> DataFrame:
    """doc_id, the number of shingles ``n`` and their ``hashes`` in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [labelled_shingles([t])[0].view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(h) for h in hashes], "hashes": hashes})

    return texts.mapInPandas(run, "doc_id long, n long, hashes array<long>")


def possible_links(n: np.ndarray, bits: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text with those of no fewer shingles that may be similar enough.

    Every bit that only one of two texts has is a shingle that the other lacks,
    so no pair that is similar enough is left out."""
    order = np.argsort(n, kind="stable")
    lengths = np.array([len(x) for x in bits])[order]
    for length in np.unique(lengths):
        # Texts of the next length can be similar too: halves of their bitmap are laid on each other.
        start, middle, end = np.searchsorted(lengths, [length, length + 1, 2 * length + 1])
        own = np.frombuffer(b"".join(bits[i] for i in order[start:middle]), np.uint64).reshape(middle - start, -1)
        longer = np.frombuffer(b"".join(bits[i] for i in order[middle:end]), np.uint64).reshape(end - middle, 2, -1 if end > middle else own.shape[1])
        table, sizes = np.concatenate([own, longer[:, 0] | longer[:, 1]]), n[order[start:end]]
        for i in range(middle - start):
            last = np.searchsorted(sizes, sizes[i] / SIMILARITY + 1e-6, "right")
            differ = np.bitwise_count(table[i + 1 : last] ^ table[i]).sum(axis=1, dtype=np.int64)
            most = (sizes[i + 1 : last] + sizes[i]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
            yield order[start + i], order[start + i + 1 : start + last][differ <= most]


def joining_links(cell: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Links between classes of a cell's members that join these classes.

    A pair that has a smaller bucket in common is left to that one. Pairs of one
    block are left to the cell which has only that block."""
    hashes = [np.asarray(h).view(np.uint64) for h in cell["hashes"]]
    classes, blocks, buckets = (cell[c].to_numpy() for c in ("class_id", "block", "buckets"))
    groups, alone, here = classes.copy(), blocks.min() == blocks.max(), cell["bucket"].iloc[0]
    smaller = [b[b < here] for b in buckets]
    for x, others in possible_links(np.array([len(h) for h in hashes]), [bitmap(h) for h in hashes]):
        for y in others[(groups[others] != groups[x]) & (alone | (blocks[others] != blocks[x]))]:
            if groups[x] == groups[y] or np.isin(smaller[x], smaller[y]).any():
                continue
            if aligned(hashes[x], hashes[y]) >= SIMILARITY:
                groups[groups == groups[y]] = groups[x]
                yield min(classes[x], classes[y]), max(classes[x], classes[y])


def links_within(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the classes of nodes that share a bucket. ``rows`` has
    bucket, doc_id and class_id.

    A bucket that is too large for one task is cut into blocks, and each two
    blocks meet in a task of their own."""
    shingled = settled(with_shingles(texts_of(docs, rows.select("doc_id"))).dropDuplicates(["doc_id"]))
    blocks = rows.join(shingled.select("doc_id", "n"), "doc_id").groupBy("bucket").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    buckets = rows.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
    cells = (
        rows.select("bucket", "doc_id", "class_id").join(blocks, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .join(shingled.join(buckets, "doc_id"), "doc_id")
        .select("bucket", "i", "j", "block", "class_id", "hashes", "buckets")
    )

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(joining_links(cell), columns=["a", "b"], dtype="int64")

    return cells.groupBy("bucket", "i", "j").applyInPandas(run, "a long, b long")


def joined(links: DataFrame) -> DataFrame:
    """``class_id`` and ``new_id`` of the classes that ``links`` (a, b) join."""
    return settled(components(links).select(F.col("id").alias("class_id"), F.col("class_id").alias("new_id")))


def linked_classes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``class_id`` and ``new_id`` of the classes that the similar ones of
    ``pairs`` (a, b, low, high) join."""

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x or "", y or "") for x, y in zip(a, b)], dtype="float64")

    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    return joined(
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .filter(alike("text_a", "text_b") >= SIMILARITY)
        .select(F.col("low").alias("a"), F.col("high").alias("b"))
    )


def renamed(rows: DataFrame, new: DataFrame) -> DataFrame:
    """``rows`` with the ``new`` ids (class_id, new_id) of their classes."""
    return rows.join(broadcast_if_small(new), "class_id", "left").withColumn("class_id", F.coalesce("new_id", "class_id")).drop("new_id")


def node_classes(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and class_id of ``nodes`` (doc_id, sketches)."""
    rows = nodes.select("doc_id", F.posexplode("sketches").alias("k", "sketch")).select(
        F.xxhash64("k", "sketch").alias("bucket"), "doc_id", F.col("doc_id").alias("class_id")
    )
    classes = nodes.select("doc_id", F.col("doc_id").alias("class_id"))
    pivots_join = True
    while True:
        buckets = rows.groupBy("bucket").agg(
            F.min(F.struct("doc_id", "class_id")).alias("pivot"),
            F.min("class_id").alias("least"), F.max("class_id").alias("most"),
        )
        open_buckets = settled(buckets.filter("least < most").drop("least", "most"))
        rows = settled(rows.join(broadcast_if_small(open_buckets), "bucket"))
        if not pivots_join:
            return renamed(classes, joined(links_within(rows, docs)))
        pairs = settled(
            rows.filter("class_id != pivot.class_id")
            .select(
                F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b"),
                F.least("class_id", "pivot.class_id").alias("low"), F.greatest("class_id", "pivot.class_id").alias("high"),
            )
            .distinct()
        )
        new = linked_classes(pairs, docs)
        classes = renamed(classes, new)
        rows = renamed(rows.filter("doc_id != pivot.doc_id").drop("pivot"), new)
        pivots_join = new.filter("class_id != new_id").count() > PIVOT_GAIN * pairs.count()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id`` and ``class_id``,
    the smallest id of its class."""
    sketches = settled(with_first(settled(sketched(docs)), "same", "doc_id", "node").drop("same"))
    classes = node_classes(sketches.filter("doc_id = node").select("doc_id", "sketches"), docs).withColumnRenamed("doc_id", "id")
    nodes = sketches.select("doc_id", "node").distinct()
    members = nodes.join(classes.distinct(), nodes["node"] == classes["id"], "left").select(
        F.col("doc_id").alias("member"), F.coalesce("class_id", "node").alias("class_id")
    )
    return (
        docs.select("doc_id").join(members, F.col("doc_id") == F.col("member"), "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that a class has besides its first."""
    gone = settled(near_duplicate_classes(docs).filter("doc_id != class_id").select(F.col("doc_id").alias("gone_id")).distinct())
    return docs.join(broadcast_if_small(gone), docs["doc_id"] == gone["gone_id"], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    ship_package(spark)
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
