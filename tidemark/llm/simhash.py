"""Near duplicates by SimHash.

A text's fingerprint has a bit set where more than half of the hashes of its
four-word shingles have it set, so texts that share most shingles differ in few
bits. Fingerprints that differ in at most four bits are linked, and linked ones
form a component.

To find the links, fingerprints are cut into blocks. Four differing bits spoil at
most four blocks, so two linked fingerprints agree in all others, and for one
choice of these they land in the same bucket. Six blocks with two kept give 15
buckets for each fingerprint. In a bucket each fingerprint is linked to one that
reaches it, so a group of many near copies gives as many links as it has members,
not all its pairs. Fingerprints of buckets that are too large for one task are
cut again into more blocks, of which more have to agree. With sixteen blocks only
16 bits are free, so that no bucket can have more than 65,536 fingerprints.

Words are separated by ASCII white space, and only A to Z are lower-cased. A text
of one to three words has one shingle, all its words. Texts without words, null
ones too, have the fingerprint zero and are linked like any other. A null id never
names a component, unless it holds no other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.groups import components, with_first
from tidemark.llm.steps import settled
from tidemark.shipping import ship_package

SHINGLE_WORDS, SEED = 4, 42
#: Most bits in which linked fingerprints differ.
DISTANCE = 4
#: Blocks of a fingerprint, for all and then for those in buckets of more than
#: BUCKET fingerprints.
BLOCKS = 6, 10, 16
BUCKET = 10_000
#: Hashes whose bits are counted at once.
HASHES = 65_536


def shingle_hashes(text: str) -> np.ndarray:
    words = text.encode().lower().split()
    n, width = len(words), min(SHINGLE_WORDS, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps[: n - width] + 1).tolist()]
    ends = [*gaps[width - 1 :].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n - width + 1)


def fingerprint(text: str | None) -> int:
    """The fingerprint as a signed 64-bit number."""
    hashes = shingle_hashes(text or "")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES):
        part = hashes[i : i + HASHES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    return docs.select("doc_id", read("text").alias("fingerprint"))


def kept_bits(blocks: int) -> list[int]:
    """Masks of all choices of the blocks that must agree, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - DISTANCE)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket which close pairs connect."""
    left, reached, ends = np.asarray(bucket), [], [[], []]
    while len(left) or reached:
        if not reached:
            reached, left = [left[0]], left[1:]
        x = reached.pop()
        close = np.bitwise_count((left ^ x).view(np.uint64)) <= DISTANCE
        if close.any():
            found, left = left[close], left[~close]
            reached.extend(found)
            ends[0].append(np.full(len(found), x))
            ends[1].append(found)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(ends[0] or none), np.concatenate(ends[1] or none)


def bucket_links(buckets: DataFrame) -> DataFrame:
    """Links (a, b) within each row's ``members``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [spanning_links(members) for members in batch["members"]]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return buckets.select("members").mapInPandas(run, "a long, b long")


def close_pairs(prints: DataFrame, most: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values of
    ``prints`` which differ in at most four bits."""
    links = None
    for blocks in BLOCKS:
        rows = prints.select("fingerprint", F.posexplode(F.lit(kept_bits(blocks))).alias("choice", "mask")).select(
            "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
        )
        sizes = rows.groupBy("choice", "bits").agg(F.count("*").alias("size")).filter("size > 1")
        shared = settled(rows.join(sizes, ["choice", "bits"]))
        here = shared if blocks == BLOCKS[-1] else shared.filter(F.col("size") <= most)
        found = bucket_links(here.groupBy("choice", "bits").agg(F.collect_list("fingerprint").alias("members")))
        links = found if links is None else links.union(found)
        prints = shared.filter(F.col("size") > most).select("fingerprint").distinct()
        if blocks == BLOCKS[-1] or prints.isEmpty():
            return links.distinct()


def linked_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``fingerprint``
    as 16 hexadecimal digits and ``component_id``, the smallest id of the
    documents it is connected to."""
    ship_package(docs.sparkSession)
    rows = settled(with_fingerprints(docs))
    prints = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    joined = components(close_pairs(prints)).withColumnRenamed("id", "fingerprint")
    classes = prints.join(joined, "fingerprint", "left").withColumn("class_id", F.coalesce("class_id", "fingerprint"))
    named = with_first(classes, "class_id", "first", "component_id").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return linked_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
