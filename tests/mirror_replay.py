"""The mirror runs of a downloads table replayed one by one in plain Python."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import duckdb
import pytest

from tests.conftest import data_root


@dataclass
class Run:
    run_id: int
    source_url: str
    started: object
    fetches: list[dict]
    ok: bool
    before: dict[str, dict] = field(default_factory=dict)
    after: dict[str, dict] = field(default_factory=dict)


def tables(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def rows_of(tables_dir: str, table: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM '{tables_dir}/{table}.parquet'")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def replayed(tables_dir: str) -> dict[str, list[Run]]:
    """Runs of each directory in order, with the files landed before and after."""
    grouped: dict[tuple, list[dict]] = {}
    for f in rows_of(tables_dir, "fetches"):
        f["content"] = f["content"] or b""
        grouped.setdefault((f["source_url"], f["run_id"]), []).append(f)
    runs: dict[str, list[Run]] = {}
    for (url, run_id), fetches in grouped.items():
        run = Run(run_id, url, min(f["fetched_at"] for f in fetches), fetches, all(f["status"] == 200 for f in fetches))
        runs.setdefault(url, []).append(run)
    for of_directory in runs.values():
        of_directory.sort(key=lambda r: (r.started, r.run_id))
        landed: dict[str, dict] = {}
        for run in of_directory:
            run.before = landed
            if run.ok:
                landed = {f["name"]: f for f in sorted(run.fetches, key=lambda f: f["fetch_id"])}
            run.after = landed
    return runs
