"""Approximate and model-based jobs against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from tests.conftest import data_root
from tests.oracle import duckdb_rows
from tidemark.plans import sketches

EXACT_VALUES = """
WITH o AS (
  SELECT trim(series_id, ' ') AS series_id,
         CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value
  FROM observations WHERE source_file = 'px.data.0.Current'
),
s AS (
  SELECT series_id, measure_code FROM (
    SELECT trim(series_id, ' ') AS series_id, trim(measure_code, ' ') AS measure_code,
           row_number() OVER (PARTITION BY trim(series_id, ' ') ORDER BY ingested_at DESC) AS rn
    FROM series WHERE series_id IS NOT NULL AND trim(series_id, ' ') <> '') t WHERE rn = 1
)
SELECT s.measure_code, list(o.value ORDER BY o.value) AS vals
FROM o LEFT JOIN s ON s.series_id = o.series_id
WHERE o.series_id IS NOT NULL AND o.year IS NOT NULL AND o.value IS NOT NULL AND NOT isnan(o.value)
GROUP BY s.measure_code
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    _, rows = duckdb_rows(tables, EXACT_VALUES)
    exact = {m: v for m, v in rows}
    got = {r.measure_code: r for r in sketches.approx_value_quantiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for measure, vals in exact.items():
        n = len(vals)
        for q, est in zip(sketches.QUANTILES, (got[measure].p50, got[measure].p90, got[measure].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (measure, q, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (measure, q)


def test_profile_clusters_cover_every_series_with_sums(spark, sf001):
    feats = sketches.profile_features(spark, sf001)
    clusters = sketches.series_profile_clusters(spark, sf001)
    assert clusters.count() == feats.count()
    assert clusters.select("series_id").distinct().count() == clusters.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(sketches.PROFILE_CLUSTERS))
