"""A directory mirrored over four runs, on made-up downloads: files are
added, left alone, edited at the same length, dropped and added, and a
failed run changes nothing. Also: file names that collide on a table name
fail the raw load."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.plans import acquisition
from tidemark.plans.layers import write_raw_tables

URL = "https://files.example/pub/d/"
SCHEMA = (
    "fetch_id bigint, run_id bigint, source_url string, name string, file_url string, status int, "
    "fetched_at timestamp, content binary"
)


def fetch_rows(runs):
    rows, fid = [], 0
    for run_id, files in runs:
        for name, status, content in files:
            rows.append((fid, run_id, URL, name, URL + name, status, dt.datetime(2024, 1, run_id, 0, fid), content))
            fid += 1
    return rows


def tables_with(spark, root, runs):
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame(fetch_rows(runs), SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/fetches.parquet")
    spark.createDataFrame([("website", URL, " /landing/d ")], "source_type string, source_url string, target_path string") \
        .write.mode("overwrite").parquet(f"{root}/sources.parquet")
    return root


RUNS = [
    (1, [("a", 200, b"a\tb\n1\t2\n"), ("b", 200, b"x\n")]),
    (2, [("a", 200, b"a\tb\n1\t2\n"), ("b", 200, b"x\n")]),
    (3, [("a", 200, b"a\tb\n1\t3\n"), ("c", 200, b"y\n")]),
    (4, [("a", 200, b"a\tb\n1\t3\n"), ("c", 403, None)]),
]


def test_four_runs(spark, scratch_dir):
    tables = tables_with(spark, f"{scratch_dir}/tables", RUNS)
    report = {(r.run_id, r.name): r.action for r in acquisition.land_files(spark, tables).collect()}
    assert report == {
        (1, "a"): "new", (1, "b"): "new",
        (2, "a"): "unchanged", (2, "b"): "unchanged",
        (3, "a"): "changed", (3, "c"): "new", (3, "b"): "removed",
        (4, None): "failed",
    }
    state = {r.name: r.run_id for r in acquisition.mirror_state(spark, tables).collect()}
    assert state == {"a": 3, "c": 3}

    landing = f"{scratch_dir}/landing"
    written = {r.name: r.action for r in acquisition.land_final_state(spark, tables, landing).collect()}
    assert written == {"a": "new", "c": "new"}
    assert open(f"{landing}/landing/d/a", "rb").read() == b"a\tb\n1\t3\n"
    again = {r.name: r.action for r in acquisition.land_final_state(spark, tables, landing).collect()}
    assert again == {"a": "unchanged", "c": "unchanged"}


def test_colliding_names_fail_the_raw_load(spark, scratch_dir):
    runs = [(1, [("px.Class", 200, b"h\n1\n"), ("px_class", 200, b"h\n2\n")])]
    tables = tables_with(spark, f"{scratch_dir}/tables", runs)
    flagged = {r.name: r.collision for r in acquisition.discover_tables(spark, tables).collect()}
    assert flagged == {"px.Class": True, "px_class": True}
    with pytest.raises(ValueError, match="collide"):
        write_raw_tables(spark, spark.read.parquet(f"{tables}/fetches.parquet"), f"{scratch_dir}/out")
