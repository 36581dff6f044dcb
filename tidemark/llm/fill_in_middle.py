"""Fill-in-the-middle training texts.

A text is cut into lines, and two cuts between lines split it into a prefix, a
middle and a suffix. The middle moves to the end, behind marks that name the
parts, so that a model learns to fill gaps. The cuts come from a hash of the
document's id and a seed, so they never change.

Texts are not assembled in memory. Each becomes pieces of whole lines, keyed by
document and place in the output. Repartitioning by document and sorting within
partitions brings the pieces together in that order, and they stream into a
digest. The same partitions are then sorted by place in the source, which needs no
second shuffle, and stream into the digest of the restored text: whether it
equals that of the source shows that nothing was lost.

Null texts count as empty. Empty texts, and those that contain a mark
themselves, stay as they are. A null id is hashed as an empty one; rows that
repeat an id are documents of their own."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.shipping import ship_package

#: Marks before the parts, in the order of the parts in the source.
PREFIX, MIDDLE, SUFFIX = MARKS = "<P>", "<M>", "<S>"
#: Most characters of a piece, and pieces handed to Spark at once.
PIECE_CHARS, ROWS = 8192, 1000

#: Columns of a piece: where it belongs, its place in the output, its part of the
#: source, and its text. Then follow the facts of the document, in a row of their own.
KEY = "owner long, task int, row long, place long, part int, piece string"
FACTS = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, output string"
NO_FACTS = (None,) * 7


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of whole lines; a longer line is cut."""
    start = 0
    while start < len(text):
        end = start + PIECE_CHARS
        if end < len(text):
            end = text.rfind("\n", start, end) + 1 or end
        yield text[start:end]
        start = end


def line_end(text: str, lines: int) -> int:
    """Where the first ``lines`` lines of ``text`` end."""
    if not lines:
        return 0
    newline = next(islice(re.finditer("\n", text), lines - 1, None), None)
    return newline.end() if newline else len(text)


def arranged(doc_id: object, text: str, seed: int, rate: int, suffix_first: int) -> tuple[tuple, list[str]]:
    """The facts (lines, form, prefix and middle characters) of a document and
    the parts of its output."""
    lines = text.count("\n") + (text[-1:] not in ("", "\n"))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= rate:
        return (lines, "plain", None, None), [text]
    a, b = (line_end(text, cut) for cut in sorted((one % (lines + 1), two % (lines + 1))))
    prefix, middle, suffix = [PREFIX, text[:a]], [MIDDLE, text[a:b]], [SUFFIX, text[b:]]
    if order % 100 < suffix_first:
        return (lines, "spm", a, b - a), suffix + prefix + middle
    return (lines, "psm", a, b - a), prefix + suffix + middle


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def keyed_pieces(rows: Iterator[tuple], **rule: int) -> Iterator[tuple]:
    """The pieces of all documents by owner, task, row and place. Place 0 has
    the facts of the document."""
    task = TaskContext.get().partitionId()
    for row, (doc_id, text, owner) in enumerate(rows):
        facts, parts = arranged(doc_id, text, **rule)
        yield owner, task, row, 0, None, None, doc_id, *facts, None, None
        for place, piece in enumerate((p for part in parts for p in pieces(part)), 1):
            yield owner, task, row, place, None, piece, *NO_FACTS


def outputs(rows: Iterator[tuple], with_text: bool) -> Iterator[tuple]:
    """Digest each output, and give its pieces the part of the source that the
    marks in the output name. The facts now come last."""
    for document, found in groupby(rows, itemgetter(0, 1, 2)):
        facts = next(found)[6:-2]
        digest, kept, part = hashlib.sha256(), [], 0
        for _, _, _, place, _, piece, *_ in found:
            digest.update(piece.encode())
            if with_text:
                kept.append(piece)
            if facts[2] != "plain" and piece in MARKS:
                part = MARKS.index(piece)
            else:
                yield *document, place, part, piece, *NO_FACTS
        yield *document, 0, len(MARKS), None, *facts, digest.hexdigest(), "".join(kept) if with_text else None


def restored(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Digest the source that each output gives back."""
    for _, found in groupby(rows, itemgetter(0, 1, 2)):
        digest = hashlib.sha256()
        for _, _, _, _, _, piece, *facts in found:
            if piece is not None:
                digest.update(piece.encode())
        yield *facts, digest.hexdigest()


def streamed(rows: DataFrame, through: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """``rows`` passed ``through`` a generator in each task."""
    types = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: batches_of(through(rows_of(batches)), types), schema)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, with_text: bool = True
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, the number of
    lines ``n``, ``form`` (plain, psm or spm), ``prefix_chars``,
    ``middle_chars``, ``output_sha256``, ``restored_sha256`` and ``output``,
    the training text (null unless ``with_text``).

    ``rate`` is the percentage of documents that are rearranged, and
    ``suffix_first`` that of those which begin with the suffix (spm)."""
    ship_package(docs.sparkSession)
    facts = [docs.schema["doc_id"], *StructType.fromDDL(FACTS)]
    keyed = StructType([*StructType.fromDDL(KEY), *facts])
    document = "owner", "task", "row"

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("owner"))
    found = streamed(rows, partial(keyed_pieces, seed=seed, rate=rate, suffix_first=suffix_first), keyed)
    in_output_order = found.repartition("owner").sortWithinPartitions(*document, "place")
    found = streamed(in_output_order, partial(outputs, with_text=with_text), keyed)
    in_source_order = found.sortWithinPartitions(*document, "part", "place")
    found = streamed(in_source_order, restored, StructType([*facts, StructField("restored_sha256", StringType())]))
    return found.select(*[c for c in found.columns if c != "output"], "output")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the training text of every document and of what it restores."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return fill_in_middle(docs, with_text=False).drop("output")
