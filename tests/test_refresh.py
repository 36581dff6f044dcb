"""Layers that follow the mirror, against a plain replay."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.mirror_replay import replayed, tables
from tidemark.plans import refresh


def plain_counts(content: bytes) -> tuple[int, int, int, int]:
    """Lines, cleaned lines, dropped lines and best years of one data file."""
    lines = content.decode(errors="replace").split("\n")
    lines = lines[:-1] if lines[-1] == "" else lines
    header = [h.strip(" ") for h in lines[0].split("\t")] if lines else []
    clean, sums = 0, {}
    for line in lines[1:]:
        row = {h: f for h, f in reversed([*zip(header, line.split("\t"))]) if f}
        year, value = row.get("year", "").strip(" "), row.get("value", "").strip(" ")
        if "series_id" in row and re.fullmatch(r"[+-]?[0-9]+", year, re.ASCII):
            clean += 1
            number = float(value) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", value, re.ASCII) else None
            series = sums.setdefault(row["series_id"].strip(" "), {})
            series[int(year)] = (series.get(int(year)) or 0) + number if number is not None else series.get(int(year))
    best = 0
    for years in sums.values():
        totals = [-math.inf if v is None else round(v, 6) for v in years.values()]
        best += totals.count(max(totals))
    raw = max(len(lines) - 1, 0)
    return raw, clean, raw - clean, best


def plain_log(path: str) -> set[tuple]:
    found = set()
    for url, runs in replayed(path).items():
        for run in (r for r in runs if r.ok):
            for name in run.before.keys() | run.after.keys():
                if name.startswith("px.data."):
                    old, new = run.before.get(name), run.after.get(name)
                    action = "loaded" if not old else "removed" if not new else "kept" if old["content"] == new["content"] else "rebuilt"
                    found.add((url, run.run_id, name, action, *(plain_counts(new["content"]) if new else (0, 0, 0, 0))))
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_log(spark, dataset):
    path = tables(dataset)
    rows = refresh.refresh_layers(spark, path).collect()
    expected = plain_log(path)
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_runs_one_after_another(spark, scratch_dir):
    path = tables("sf0.01")
    fetches = spark.read.parquet(f"{path}/fetches.parquet")
    starts = sorted(r.started for runs in replayed(path).values() for r in runs)
    layers = refresh.Layers(spark, f"{scratch_dir}/layers")
    for end in (starts[3], starts[4], starts[-1]):
        early = fetches.groupBy("source_url", "run_id").agg(F.min("fetched_at").alias("s")).filter(F.col("s") <= F.lit(end))
        refresh.refresh(spark, fetches.join(early, ["source_url", "run_id"]).select(fetches.columns), layers.root)
    assert set(map(tuple, layers.read("log").select(refresh.LOG_COLUMNS).collect())) == plain_log(path)

    sizes = {t: layers.read(t).count() for t in refresh.SCHEMAS}
    refresh.refresh(spark, fetches, layers.root)
    assert {t: layers.read(t).count() for t in refresh.SCHEMAS} == sizes
    landed = sum(plain_counts(f["content"])[1] for runs in replayed(path).values() for n, f in runs[-1].after.items() if n.startswith("px.data."))
    assert layers.current("clean").count() == landed
