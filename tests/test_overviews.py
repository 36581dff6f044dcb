"""Overview tables against plain Python over jobs that have tests of their own."""

from __future__ import annotations

import re

import pytest

from tests.mirror_replay import tables
from tidemark.plans import catalog, inputs, overviews, quality, revisions

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_analysis_table(spark, dataset):
    path = tables(dataset)
    labels: dict[tuple, str] = {}
    for r in quality.clean_lookups(spark, path).collect():
        if r["label"] is not None and r["code"] is not None:
            key = r["lookup"], r["code"]
            labels[key] = min(labels.get(key, r["label"]), r["label"])
    series = {r["series_id"]: r for r in catalog.merge_series_catalog(spark, path).collect()}
    expected = set()
    for r in revisions.latest_revision(spark, path).collect():
        if r["source_file"] == "px.data.0.Current":
            s = series.get(r["series_id"])
            found = [labels.get((f"px_{k}", s[f"{k}_code"])) if s else None for k in ("sector", "measure", "class", "duration", "seasonal")]
            footnote = labels.get(("px_footnote", r["footnote_codes"]))
            expected.add((r["series_id"], r["year"], r["period"], r["value"], s and s["series_title"], *found[:4], found[4] or "Unknown", footnote or "Unknown"))
    rows = overviews.analysis_table(spark, path).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_population_coverage(spark, dataset):
    path = tables(dataset)
    years: dict[tuple, set] = {}
    for r in inputs.population(spark, path).collect():
        years.setdefault((r["doc_id"], r["source_url"], r["fetched_at"], r["nation_id"]), set()).add(r["year"])
    expected = {k: (min(y), max(y), sorted(y), max(y) - min(y) + 1 - len(y)) for k, y in years.items()}
    rows = overviews.population_nation_coverage(spark, path).collect()
    assert len(rows) == len(expected) and {tuple(r[:4]): tuple(r[4:]) for r in rows} == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_catalog_spans(spark, dataset):
    path = tables(dataset)

    def number(year, period) -> int | None:
        if year is None or not re.fullmatch("Q0[1-5]", period or "") or not re.fullmatch(r"[+-]?[0-9]+", str(year).strip(" "), re.ASCII):
            return None
        return int(year) * 4 + min(int(period[-1]), 4) - 1

    name = lambda q: None if q is None else f"{q // 4} Q0{q % 4 + 1}"
    seen: dict[str, list] = {}
    for r in quality.clean_observations(spark, path).collect():
        if (q := number(r["year"], r["period"])) is not None:
            seen.setdefault(r["series_id"], []).append(q)
    expected = set()
    for r in catalog.merge_series_catalog(spark, path).collect():
        begins, ends = number(r["begin_year"], r["begin_period"]), number(r["end_year"], r["end_period"])
        first, last = (f(seen[r["series_id"]]) if r["series_id"] in seen else None for f in (min, max))
        gaps = [None if a is None or b is None else a - b for a, b in ((first, begins), (ends, last))]
        expected.add((r["series_id"], *map(name, (begins, ends, first, last)), *gaps))
    rows = overviews.catalog_span_check(spark, path).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
