"""File versions, headers and download decisions against a plain replay."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from tests.mirror_replay import replayed, rows_of, tables
from tidemark.plans import versions

DATASETS = ["sf0.01", "odd"]


def plain_history(tables_dir: str) -> list[dict]:
    found = []
    for url, runs in replayed(tables_dir).items():
        current: dict[str, dict] = {}
        counts: dict[str, int] = {}
        for run in filter(lambda r: r.ok, runs):
            for name in [*current]:
                landed = run.after.get(name)
                if landed is None or landed["content"] != current[name]["content"]:
                    current.pop(name).update(end_run=run.run_id, visible_to=run.started, ended_as="changed" if landed else "removed")
            for name, f in run.after.items():
                if name not in current:
                    counts[name] = counts.get(name, 0) + 1
                    current[name] = {
                        "source_url": url, "name": name, "version": counts[name], "first_run": run.run_id, "visible_from": run.started,
                        "end_run": None, "visible_to": None, "ended_as": None, "content": f["content"],
                    }
                    found.append(current[name])
    return found


@pytest.mark.parametrize("dataset", DATASETS)
def test_file_history(spark, dataset):
    path = tables(dataset)
    expected = {
        (v["source_url"], v["name"], v["version"]): (
            v["first_run"], v["visible_from"], v["end_run"], v["visible_to"], v["ended_as"], len(v["content"]), hashlib.sha256(v["content"]).hexdigest()
        )
        for v in plain_history(path)
    }
    rows = versions.file_history(spark, path).collect()
    got = {tuple(r[:3]): tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r[3:]) for r in rows}
    plain = {k: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in v) for k, v in expected.items()}
    assert len(got) == len(rows) and got == plain


def test_past_states_stay_readable(spark):
    path = tables("sf0.01")
    history = plain_history(path)
    gone = next(v for v in history if v["ended_as"] == "removed")
    now = {r["name"]: bytes(r["content"]) for r in versions.files_at(spark, path, gone["source_url"]).collect()}
    assert now == {v["name"]: v["content"] for v in history if v["source_url"] == gone["source_url"] and v["end_run"] is None}
    then = versions.files_at(spark, path, gone["source_url"], str(gone["visible_from"]).removesuffix("+00:00"))
    assert {r["name"]: bytes(r["content"]) for r in then.collect()}[gone["name"]] == gone["content"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_schema_drift(spark, dataset):
    path = tables(dataset)
    agreed = ["series_id", "year", "period", "value", "footnote_codes"]
    before: dict[tuple, list] = {}
    expected = set()
    for v in plain_history(path):
        if v["name"].startswith("px.data."):
            first = v["content"].decode(errors="replace").split("\n")[0]
            columns = [c.strip() for c in first.split("\t")] if first.strip() else []
            missing = [c for c in agreed if c not in columns]
            extra = [c for i, c in enumerate(columns) if c not in agreed or c in columns[:i]]
            key = v["source_url"], v["name"]
            changed = None if v["version"] == 1 else columns != before[key]
            before[key] = columns
            expected.add((*key, v["version"], *map(tuple, (columns, missing, extra)), not missing and not extra, changed))
    rows = versions.schema_drift(spark, path).collect()
    assert len(rows) == len(expected)
    assert {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows} == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_download_decisions(spark, dataset):
    path = tables(dataset)
    sent = {h["fetch_id"]: {k: (v or "").strip(" ") for k, v in h.items() if k != "fetch_id"} for h in rows_of(path, "fetch_headers")}
    none = {"etag": "", "last_modified": "", "content_length": ""}
    expected = {}
    for runs in replayed(path).values():
        for run in runs:
            for f in (f for f in run.fetches if f["status"] == 200):
                landed = run.before.get(f["name"])
                new, old = sent.get(f["fetch_id"], none), sent.get(landed["fetch_id"], none) if landed else none
                if not landed:
                    decision = "new"
                elif all(h["etag"] and not h["etag"].startswith("W/") for h in (new, old)):
                    decision = "skip" if new["etag"] == old["etag"] else "download"
                else:
                    weak = [(h["last_modified"], h["content_length"]) for h in (new, old)]
                    decision = "skip" if all(weak[0]) and weak[0] == weak[1] else "download"
                missed = decision == "skip" and landed["content"] != f["content"]
                expected[f["fetch_id"]] = run.run_id, run.source_url, f["name"], decision, missed, len(f["content"])
    rows = versions.skip_unchanged_downloads(spark, path).collect()
    assert len(rows) == len(expected) and {r[0]: tuple(r[1:]) for r in rows} == expected
    if dataset == "sf0.01":
        assert {v[3] for v in expected.values()} == {"new", "skip", "download"} and any(v[4] for v in expected.values())
