"""Landing files on shared storage from executors.

Each partition writes its own rows: a file is written to a temporary name in
the target folder and renamed over the final name, so readers never see a
half-written file; a file whose bytes are already in place is left
untouched, so a rerun (or a retried task) changes nothing. Unsafe names
(with a path separator, or '.' and '..') are never written. Files are not
deleted here: names a mirror no longer lists are reported as removed and
left for the operator's retention policy.

Targets are folders of a file system that every executor has mounted, as a
path or a ``file:`` address. Any other address, such as one of an object store,
fails the job: Python would take it for a folder beside the worker.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.shipping import ship_package

WRITE_REPORT_SCHEMA = "target_dir string, name string, action string, bytes bigint"


def _safe(name: str) -> bool:
    return bool(name) and "/" not in name and "\\" not in name and name not in (".", "..")


def mounted_folder(target: str) -> str:
    """The path of a target folder; ValueError if it is not on a mounted
    file system."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", target):
        return target
    address = urlsplit(target)
    if address.scheme != "file" or address.netloc not in ("", "localhost"):
        raise ValueError(f"files cannot be landed in {target}: not a folder of a mounted file system")
    return unquote(address.path)


def _same_bytes(path: str, content: bytes) -> bool:
    try:
        if os.path.getsize(path) != len(content):
            return False
        with open(path, "rb") as fh:
            return hashlib.sha256(fh.read()).digest() == hashlib.sha256(content).digest()
    except FileNotFoundError:
        return False


def _write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for target, name, content in zip(batch["target_dir"], batch["name"], batch["content"]):
            data = b"" if content is None else bytes(content)
            if not _safe(name):
                out.append((target, name, "rejected", len(data)))
                continue
            folder = mounted_folder(target)
            path = os.path.join(folder, name)
            if _same_bytes(path, data):
                out.append((target, name, "unchanged", len(data)))
                continue
            os.makedirs(folder, exist_ok=True)
            tmp = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
            with open(tmp, "wb") as fh:
                fh.write(data)
            existed = os.path.exists(path)
            os.replace(tmp, path)
            out.append((target, name, "changed" if existed else "new", len(data)))
        yield pd.DataFrame(out, columns=["target_dir", "name", "action", "bytes"])


def write_files(files: DataFrame) -> DataFrame:
    """Write ``content`` to ``target_dir/name`` for every row of ``files``;
    returns one report row per file. Lazy: nothing is written until the
    report is evaluated. ``target_dir`` must be storage every executor
    sees."""
    ship_package(files.sparkSession)
    return files.select("target_dir", "name", "content").mapInPandas(_write_partition, WRITE_REPORT_SCHEMA)
