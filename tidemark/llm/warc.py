"""Write pages to WARC archives and read archives back.

Long records are cut into segments, as archives with a size limit hold them: a
first record and continuation records that name its id. The reader groups
segments by that id, orders them by number, checks the total length and undoes
the chunked transfer coding of the stored HTTP response.

A page whose payload repeats that of another page with a smaller id is stored
as a revisit, without the payload, unless it is short. Null html is an empty
payload. Records whose segments do not add up are returned with a null digest
and length, so a damaged archive shows."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.groups import with_first
from tidemark.shipping import ship_package
from tidemark.streaming.workspace import fresh_folder

#: Payloads shorter than this are always stored.
REVISIT_BYTES = 100
SEGMENT_BYTES, CHUNK_BYTES = 32_768, 8_192
RECORDS_PER_FILE = 4_000
BREAK = b"\r\n\r\n"


def cut(data: bytes, size: int) -> list[bytes]:
    """``data`` in parts of at most ``size`` bytes that end between characters."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[at:end])
        at = end
    return parts


def chunked(payload: bytes) -> bytes:
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cut(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + size + 4


def record(kind: str, record_id: str, block: bytes, **fields: object) -> str:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 2024-01-01T00:00:00Z"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines) + "\r\n\r\n" + block.decode()


def page_records(page: str, row: int, url: str | None, html: str | None, digest: str, n: int, first: str) -> list[str]:
    """The records of one page: a revisit, a response, or its segments."""
    record_id = f"urn:page:{page}#{row}"
    common = {"WARC_Target_URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%") or None, "WARC_Payload_Digest": f"sha256:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first != page:
        block = head + b"Content-Length: %d\r\n\r\n" % n
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [record("revisit", record_id, block, WARC_Refers_To=f"<urn:page:{first}>", WARC_Profile=profile, **common)]
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked((html or "").encode())
    parts = cut(block, SEGMENT_BYTES)
    if len(parts) == 1:
        return [record("response", record_id, block, **common)]
    out = [record("response", record_id, parts[0], WARC_Segment_Number=1, **common)]
    for i, part in enumerate(parts[1:], 2):
        total = len(block) if i == len(parts) else None
        more = {"WARC_Segment_Origin_ID": f"<{record_id}>", "WARC_Segment_Number": i, "WARC_Segment_Total_Length": total}
        out.append(record("continuation", f"{record_id}/{i}", part, **more))
    return out


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html)."""
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    rows = pages.select("page_id", "url", "html", digest.alias("digest"), F.octet_length(F.coalesce("html", F.lit(""))).alias("n"))
    rows = with_first(rows, "digest", "page_id", "first").withColumn("row", F.monotonically_increasing_id())

    @F.pandas_udf("array<string>")
    def records(
        page: pd.Series, row: pd.Series, url: pd.Series, html: pd.Series, digest: pd.Series, n: pd.Series, first: pd.Series
    ) -> pd.Series:
        return pd.Series([page_records(*x) for x in zip(page, row, url, html, digest, n, first)])

    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    first = F.when(F.col("n") >= REVISIT_BYTES, F.coalesce(F.col("first").cast("string"), F.lit(""))).otherwise(page)
    html = F.when(first == page, F.col("html"))
    (
        rows.select(F.explode(records(page, "row", "url", html, "digest", "n", first)).alias("value"))
        .write.option("lineSep", BREAK.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record."""
    data, at = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive, 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(BREAK, at)
        fields = dict(re.split(r":\s*", line, maxsplit=1) for line in data[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


def payload_of(block: bytes) -> tuple[int, str | None]:
    """Length and digest of the payload of an HTTP response; for a response
    without its body, the length it names."""
    head, _, body = block.partition(BREAK)
    head = head.lower()
    if b"transfer-encoding: chunked" in head:
        body = unchunked(body)
    elif not body and (m := re.search(rb"content-length: (\d+)", head)):
        return int(m[1]), None
    return len(body), hashlib.sha256(body).hexdigest()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, segments joined:
    record_id, record_type, refers_to, payload_bytes, payload_digest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["record_id", "segment", "total", "record_type", "refers_to", "digest", "payload_bytes", "payload_digest", "block"]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for f, block in parse(content):
                    number = int(f.get("warc-segment-number", 0))
                    total = int(x) if (x := f.get("warc-segment-total-length")) else None
                    n, digest = (None, None) if number else payload_of(block)
                    named = f.get("warc-payload-digest", "").removeprefix("sha256:") or None
                    origin = f.get("warc-segment-origin-id", f["warc-record-id"]).strip("<>")
                    kind = None if f["warc-type"] == "continuation" else f["warc-type"]
                    refers = f.get("warc-refers-to", "").strip("<>") or None
                    rows.append((origin, number, total, kind, refers, named, n, digest or named, block if number else None))
                yield pd.DataFrame(rows, columns=names).astype({"total": "Int64", "payload_bytes": "Int64"})

    @F.pandas_udf("payload_bytes long, payload_digest string")
    def joined(blocks: pd.Series, numbers: pd.Series, total: pd.Series) -> pd.DataFrame:
        out = []
        for parts, order, length in zip(blocks, numbers, total):
            block = b"".join(parts)
            whole = len(parts) and list(order) == list(range(1, len(order) + 1)) and len(block) == length
            out.append(payload_of(block) if whole else (None, None))
        return pd.DataFrame(out, columns=["payload_bytes", "payload_digest"]).astype({"payload_bytes": "Int64"})

    records = spark.read.format("binaryFile").load(folder).select("content").mapInPandas(
        run,
        "record_id string, segment int, total long, record_type string, refers_to string, digest string, "
        "payload_bytes long, payload_digest string, block binary",
    )
    segments = F.array_sort(F.collect_list(F.when(F.col("segment") > 0, F.struct("segment", "block"))))
    firsts = [F.max(c).alias(c) for c in ("record_type", "refers_to", "total", "payload_bytes", "payload_digest")]
    rows = records.groupBy("record_id").agg(segments.alias("segments"), *firsts)
    rows = rows.withColumn("joined", joined("segments.block", "segments.segment", "total"))
    cut_up = F.size("segments") > 0
    return rows.select(
        "record_id",
        "record_type",
        "refers_to",
        F.when(cut_up, F.col("joined.payload_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(cut_up, F.col("joined.payload_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record has it."""
    ship_package(spark)
    folder = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)

    def page(uri: str):
        return F.nullif(F.regexp_extract(uri, r"^urn:page:(-?\d*)", 1), F.lit("")).cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS html, strlen(coalesce(html, '')) AS n FROM pages),
q AS (SELECT page_id, n, sha256(html) AS digest, min(page_id) OVER (PARTITION BY html) AS first FROM p)
SELECT page_id,
       n AS payload_bytes,
       digest AS payload_digest,
       CASE WHEN n >= 100 AND first <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN n >= 100 AND first <> page_id THEN first END AS refers_to
FROM q
"""
