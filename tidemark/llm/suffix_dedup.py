"""Remove long strings that an earlier document has too.

Every 50-byte string of a document that also starts in a document with a
smaller id goes. Matches are found with suffix arrays cut to that length and
ordered by a hash of those bytes, kept as a logarithmic family: each batch of
documents gets an array, the arrays of earlier batches are searched for its
strings, and arrays of equal size merge into one of twice the size.

One array of all suffixes would be many times larger than the texts. So each
50-byte string is represented by an anchor, a 31-byte piece of it that its
bytes alone select, the same wherever the string stands. Neighbouring strings
mostly share their anchor. Anchors are dealt to buckets by hash, each with the
few bytes around it, and a bucket unfolds the strings of an anchor only if
two documents have it. Buckets hold a set amount of text, whatever the size of
the table. Strings whose surroundings repeat within a task are settled there
and sent once, so a passage that most documents share does not fill a bucket;
only its first and last anchor differ and are sent by each document.

Null text is empty. A null id counts as larger than any other. Texts shorter
than 50 bytes lose nothing. Rows that repeat an id never match each other and
lose the same places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import RangeHashes, mixed
from tidemark.llm.steps import free_disk, settled
from tidemark.shipping import ship_package

#: Bytes of a match, of an anchor and of the pieces that select it.
MATCH, ANCHOR, PIECE = 50, 31, 11
CHOICES = MATCH - ANCHOR + 1
#: Bytes of text that a task works on at once, and that a bucket stands for.
BATCH_BYTES, BUCKET_BYTES = 2_000_000, 6_000_000
#: Strings in a batch of the index.
INDEX_BATCH = 300_000
NO_ID = np.iinfo(np.int64).max

_ENTRY = [("doc", np.int64), ("start", np.int32), ("anchor", np.uint32), ("more", np.uint16), ("before", np.uint8), ("n", np.uint8)]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - starts, lengths)


def anchors_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, RangeHashes]:
    """Runs of neighbouring strings with one anchor: the first string of
    each, their number, and the anchor's place. ``ends`` are the ends of the
    documents in ``data``."""
    hashes = RangeHashes(data)
    if len(data) < MATCH:
        none = np.zeros(0, np.int64)
        return none, none, none, hashes
    place = np.arange(len(data) - PIECE + 1, dtype=np.uint64)
    least = mixed(hashes.windows(PIECE)) & np.uint64(0xFFFFFFFF00000000) | place
    have, want = 1, MATCH - PIECE + 1
    while have < want:  # minimum over ``want`` places by doubling
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    starts = np.arange(len(least))
    anchor = starts + ((least & np.uint64(0xFFFFFFFF)).astype(np.int64) - starts) % CHOICES
    doc = np.searchsorted(ends, starts, "right")
    inside = starts + MATCH <= ends[doc]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]] & inside
    first = np.flatnonzero(new)
    number = np.add.reduceat(inside.astype(np.int64), first) if len(first) else first
    return first, number, anchor[first], hashes


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that touch or overlap within a document, joined."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    group = np.cumsum(np.r_[0, docs[1:] != docs[:-1]])
    reach = np.maximum.accumulate(ends + (group << 32)) - (group << 32)
    new = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > reach[:-1])]
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(docs) - 1]
    return docs[new], starts[new], reach[last]


def ranges_frame(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    docs, starts, ends = merged(docs, starts, ends)
    return pd.DataFrame({"doc_id": docs, "start": starts.astype(np.int32), "end": ends.astype(np.int32)})


_ZSTD = pa.Codec("zstd", compression_level=7)


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value."""
    data = b"".join(a.tobytes() for a in arrays)
    return len(data).to_bytes(4, "big") + _ZSTD.compress(data, asbytes=True)


def pack_entries(entries: np.ndarray, around: np.ndarray) -> bytes:
    head = np.array([len(entries)], np.int64)
    doc = np.diff(entries["doc"], prepend=0)
    return packed(head, doc, entries["start"], entries["anchor"], entries["more"], entries["before"], entries["n"], around)


def unpack_entries(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = pa.decompress(value[4:], decompressed_size=int.from_bytes(value[:4], "big"), codec="zstd", asbytes=True)
    n, at = int(np.frombuffer(data, np.int64, 1)[0]), 8
    entries = np.empty(n, _ENTRY)
    for name, kind in _ENTRY:
        entries[name] = np.frombuffer(data, kind, n, at)
        at += n * np.dtype(kind).itemsize
    entries["doc"] = np.cumsum(entries["doc"])
    return entries, np.frombuffer(data, np.uint8, offset=at)


def local_matches(ids: np.ndarray, texts: list[bytes], buckets: int) -> tuple[pd.DataFrame, dict[int, bytes]]:
    """Ranges settled among these documents, and the entries for each bucket."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
    ends = np.cumsum([len(texts[i]) for i in order])
    first, number, anchor, hashes = anchors_of(data, ends)
    doc = np.searchsorted(ends, first, "right")
    start = first - np.r_[0, ends][doc]
    stop = first + number - 1 + MATCH
    same = mixed(hashes.of(first, stop) ^ mixed((anchor - first + 64 * number).astype(np.uint64), 1))
    by = np.argsort(same, kind="stable")
    leads = np.r_[True, same[by][1:] != same[by][:-1]][: len(by)]
    lead = np.empty(len(by), np.int64)
    lead[by] = by[np.maximum.accumulate(np.where(leads, np.arange(len(by)), 0))] if len(by) else by
    known = ids[doc] > ids[doc[lead]]
    ranges = ranges_frame(ids[doc[known]], start[known], (start + number - 1 + MATCH)[known])
    send = np.flatnonzero(~known)
    keys = mixed(hashes.of(anchor[send], anchor[send] + ANCHOR), 2)
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    out = {}
    for part in np.split(np.argsort(bucket, kind="stable"), np.flatnonzero(np.diff(np.sort(bucket))) + 1):
        if len(part):
            i = send[part]
            entries = np.empty(len(i), _ENTRY)
            entries["doc"], entries["start"] = ids[doc[i]], start[i]
            entries["anchor"], entries["more"] = keys[part] >> np.uint64(32), keys[part] >> np.uint64(16) & np.uint64(0xFFFF)
            entries["before"], entries["n"] = anchor[i] - first[i], number[i]
            left, right = anchor[i] - first[i], stop[i] - anchor[i] - ANCHOR
            at = np.stack([first[i], anchor[i] + ANCHOR], 1).ravel()
            out[int(bucket[part[0]])] = pack_entries(entries, data[spread(at, np.stack([left, right], 1).ravel())])
    return ranges, out


class SuffixFamily:
    """Sorted arrays of the strings seen so far, each about twice as large
    as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index a batch whose documents follow all before. True for strings
        that an earlier document has."""
        order = np.lexsort((docs, strings))
        ranked, owner = strings[order], docs[order]
        new = np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)]
        unique = ranked[new]
        old = np.zeros(len(unique), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, unique), len(level) - 1)
            old |= level[at] == unique
        group = np.cumsum(new) - 1
        found = np.empty(len(strings), bool)
        found[order] = old[group] | (owner > owner[new][group])
        array = unique[~old]
        while self.levels and len(self.levels[-1]) <= len(array):
            array = np.sort(np.concatenate([self.levels.pop(), array]), kind="stable")
        if len(array):
            self.levels.append(array)
        return found


def bucket_matches(values: list[bytes]) -> pd.DataFrame:
    """Ranges of the entries of one bucket that an earlier document has."""
    parts = [unpack_entries(v) for v in values]
    entries, around = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    anchors = entries["anchor"].astype(np.uint64) << np.uint64(16) | entries["more"]
    before, n = entries["before"].astype(np.int64), entries["n"].astype(np.int64)
    size = n - 1 + MATCH - ANCHOR
    at = np.cumsum(size) - size
    # Only anchors that two documents have can be part of a match.
    order = np.lexsort((entries["doc"], anchors))
    key, doc = anchors[order], entries["doc"][order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    last = np.r_[new[1:], len(key)] - 1
    shared = order[np.repeat(doc[new] != doc[last], last - new + 1)]
    shared = shared[np.argsort(entries["doc"][shared], kind="stable")]
    around = around[spread(at[shared], size[shared])]
    at[shared] = np.cumsum(size[shared]) - size[shared]
    hashes, family, found = RangeHashes(around), SuffixFamily(), []
    begin = 0
    while begin < len(shared):
        total = np.cumsum(n[shared[begin : begin + INDEX_BATCH]])
        end = begin + max(1, int(np.searchsorted(total, INDEX_BATCH)))
        while end < len(shared) and entries["doc"][shared[end]] == entries["doc"][shared[end - 1]]:
            end += 1
        rows = np.repeat(shared[begin:end], n[shared[begin:end]])
        nth = spread(np.zeros(end - begin, np.int64), n[shared[begin:end]])
        middle = at[rows] + before[rows]
        left = hashes.of(at[rows] + nth, middle)
        right = hashes.of(middle, at[rows] + nth + MATCH - ANCHOR)
        strings = mixed(mixed(anchors[rows] + left, 4) + right + (before[rows] - nth).astype(np.uint64), 5)
        hit = family.add(strings, entries["doc"][rows])
        start = entries["start"][rows[hit]] + nth[hit]
        found.append((entries["doc"][rows[hit]], start, start + MATCH))
        begin = end
    none = np.zeros(0, np.int64)
    return ranges_frame(*(np.concatenate([none, *(f[i] for f in found)]) for i in range(3)))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, start, end) of ``docs`` (doc_id, text) that an
    earlier document has; ranges of a document may overlap."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = size // BUCKET_BYTES + 1
    schema = "bucket int, entries binary, doc_id long, start int, end int"

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        texts: list[bytes] = []

        def settle() -> Iterator[pd.DataFrame]:
            ranges, values = local_matches(np.array(ids, np.int64), texts, buckets)
            yield ranges.assign(bucket=ranges["doc_id"] % buckets, entries=None)[["bucket", "entries", "doc_id", "start", "end"]]
            yield pd.DataFrame({"bucket": list(values), "entries": list(values.values())}).assign(doc_id=0, start=0, end=0)
            ids.clear()
            texts.clear()

        held = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc)
                texts.append(text)
                held += len(text)
                if held >= BATCH_BYTES:
                    yield from settle()
                    held = 0
        if ids:
            yield from settle()

    def matches(rows: pd.DataFrame) -> pd.DataFrame:
        sent = rows["entries"].notna()
        ranges = rows.loc[~sent, ["doc_id", "start", "end"]]
        return pd.concat([ranges, bucket_matches(rows.loc[sent, "entries"].tolist())]) if sent.any() else ranges

    rows = docs.select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).filter(F.octet_length("text") >= MATCH)
    return rows.mapInPandas(entries, schema).groupBy("bucket").applyInPandas(matches, "doc_id long, start int, end int")


def cut_text(text: bytes, starts: list[int], ends: list[int]) -> tuple[int, int, bytes]:
    """Bytes and runs removed, and what is left."""
    none = np.zeros(len(starts), np.int64)
    _, starts, ends = merged(none, np.asarray(starts), np.asarray(ends))
    kept, at = [], 0
    for start, end in zip(starts, np.minimum(ends, len(text))):
        kept.append(text[at:start])
        at = end
    rest = b"".join([*kept, text[at:]])
    return len(text) - len(rest), len(starts), rest


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``kept`` (the
    bytes that are left), n_bytes, n_removed, n_spans."""
    found = settled(repeated_ranges(docs))
    free_disk(docs.sparkSession)  # the entries are larger than the texts
    ranges = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = [(0, 0, t) if s is None else cut_text(t, s, e) for t, s, e in zip(text, starts, ends)]
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    body = F.coalesce(docs["text"], F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(int(NO_ID))).alias("key"), body.alias("body"))
    return (
        rows.join(ranges.withColumnRenamed("doc_id", "key"), "key", "left")
        .select("doc_id", F.octet_length("body").cast("long").alias("n_bytes"), cut("body", "ranges.start", "ranges.end").alias("cut"))
        .select("doc_id", "cut.kept", "n_bytes", "cut.n_removed", "cut.n_spans")
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier ones, and a digest of the rest."""
    ship_package(spark)
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
