"""Parallel downloads: a DataFrame of URLs in, one row per response out.

URLs are spread over a bounded number of partitions (which caps the load on
the source); each partition opens one connection opener and sends a
``User-Agent`` naming a contact address, as public statistics sites ask.
Bodies stay on the executors. :func:`require_ok` fails the job on any
status but 200 before anything downstream writes.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.shipping import ship_package
from tidemark.sources.tables import replace_table

FETCH_SCHEMA = "url string, status int, content binary, fetched_at timestamp"

# Seconds before a single request is abandoned.
DEFAULT_TIMEOUT = 60


def urllib_transport(contact: str, timeout: float = DEFAULT_TIMEOUT) -> Callable[[str], tuple[int, bytes | None]]:
    """A transport for ``http``, ``https`` and ``file`` URLs."""
    opener = urllib.request.build_opener()
    opener.addheaders = [("User-Agent", f"tidemark mirror ({contact})")]

    def get(url: str) -> tuple[int, bytes | None]:
        try:
            with opener.open(url, timeout=timeout) as resp:
                body = resp.read()
                code = resp.getcode()
                return (200 if code is None else int(code)), body
        except urllib.error.HTTPError as err:
            return int(err.code), None
        except (urllib.error.URLError, OSError):
            return 0, None

    return get


def _fetcher(contact: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = urllib_transport(contact, timeout)
        for batch in batches:
            rows = []
            for url in batch["url"]:
                status, body = get(url)
                rows.append((url, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=["url", "status", "content", "fetched_at"])

    return run


def fetch(urls: DataFrame, contact: str, partitions: int = 8, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Download every distinct ``url`` of ``urls``. ``partitions`` bounds
    the number of concurrent requests against the sources."""
    ship_package(urls.sparkSession)
    distinct = urls.select("url").distinct().repartition(partitions, "url")
    return distinct.mapInPandas(_fetcher(contact, timeout), FETCH_SCHEMA)


def fetch_to_table(urls: DataFrame, contact: str, path: str, partitions: int = 8,
                   timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Download once and keep the responses: they are written as a new
    version of the table at ``path`` and read back, so later steps (change
    detection, writes) reuse the stored bytes instead of downloading again
    when a plan is re-evaluated."""
    folder = replace_table(fetch(urls, contact, partitions, timeout), path)
    return urls.sparkSession.read.parquet(folder)


def require_ok(fetched: DataFrame) -> DataFrame:
    """The same rows, failing the job if any status is not 200."""
    message = F.concat(
        F.lit("fetch failed with status "), F.col("status").cast("string"), F.lit(": "), F.col("url")
    )
    check: Column = F.when(F.col("status") != 200, F.raise_error(message))
    return fetched.filter(F.coalesce(check.isNull(), F.lit(True)))
