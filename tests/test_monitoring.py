"""The table of mirror runs against plain Python, and runs recorded bit by bit."""

from __future__ import annotations

import re

import pytest

from tests.mirror_replay import rows_of, tables
from tidemark.plans import monitoring
from tidemark.sources.tables import read_table


def line_counts(content: bytes) -> tuple[int, int]:
    """Lines below the header, and those with a series id and a year."""
    lines = content.decode("utf-8", "replace").split("\n")
    if lines[-1] == "":
        lines.pop()
    if not lines:
        return 0, 0
    header, good = [h.strip(" ") for h in lines[0].split("\t")], 0
    for line in lines[1:]:
        row, fields = {}, line.split("\t")
        for i, name in enumerate(header):
            row.setdefault(name, fields[i] if i < len(fields) else "")
        year = row.get("year", "").strip(" ")
        good += row.get("series_id", "") != "" and bool(re.fullmatch("[+-]?[0-9]+", year)) and -(2**31) <= int(year) < 2**31
    return len(lines) - 1, good


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_run_metrics(spark, dataset):
    path = tables(dataset)
    fetches: dict[int, list[dict]] = {}
    for f in rows_of(path, "fetches"):
        fetches.setdefault(f["run_id"], []).append(f)
    expected, last_good = {}, {}
    for run in sorted(rows_of(path, "listings"), key=lambda r: (r["fetched_at"], r["page_id"])):
        of_run = fetches.get(run["run_id"], [])
        ok = [f for f in of_run if f["status"] == 200]
        counts = [line_counts(f["content"] or b"") for f in ok if f["name"].startswith("px.data.")]
        raw, clean = (sum(c[i] for c in counts) for i in (0, 1))
        seconds = (max([run["fetched_at"], *(f["fetched_at"] for f in of_run)]) - run["fetched_at"]).total_seconds()
        succeeded = run["status"] == 200 and 0 < len(ok) == len(of_run)
        expected[run["page_id"]] = (
            run["run_id"], seconds, succeeded, len(ok), len(of_run) - len(ok), sum(len(f["content"] or b"") for f in ok), raw, clean,
            last_good.get(run["listing_url"]),
        )
        if succeeded:
            last_good[run["listing_url"]] = clean
    rows = monitoring.run_metrics(spark, path).collect()
    assert len(rows) == len(expected)
    columns = "run_id seconds succeeded files failed_files bytes raw_rows clean_rows previous_clean_rows".split()
    assert {r["page_id"]: tuple(r[c] for c in columns) for r in rows} == expected


def test_runs_are_recorded_once(spark, sf0001, scratch_dir):
    listings, fetches = (read_table(spark, sf0001, t) for t in ("listings", "fetches"))
    times = sorted(r["fetched_at"] for r in listings.select("fetched_at").collect())
    middle = times[len(times) // 2]
    alerts: list[int] = []

    def alert(failed):
        alerts.extend(r["page_id"] for r in failed.collect())

    for part in (listings.filter(listings.fetched_at <= middle), listings, listings):
        monitoring.record_runs(spark, part, fetches, f"{scratch_dir}/bits", alert)
    monitoring.record_runs(spark, listings, fetches, f"{scratch_dir}/whole", lambda failed: None)
    bits, whole = (monitoring.recorded_runs(spark, f"{scratch_dir}/{t}").collect() for t in ("bits", "whole"))
    assert sorted(map(str, bits)) == sorted(map(str, whole)) and len(whole) == listings.count()
    assert sorted(alerts) == sorted(r["page_id"] for r in whole if not r["succeeded"])
