"""Physical plans of the main jobs: filters reach the Parquet scan, only the
needed columns are read, the cleaning and answer jobs run no Python, and
the top-with-ties filter is planned as a group limit."""

from __future__ import annotations

import pytest

from tidemark.plans import answers, quality, revisions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


def test_best_year_plan(spark, sf001):
    plan = plan_of(answers.best_year(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "EqualTo(source_file,px.data.0.Current)" in plan
    assert "ReadSchema: struct<series_id:string,year:string,value:string,source_file:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        quality.clean_observations, quality.clean_series, quality.clean_lookups, quality.flatten_population,
        answers.population_stats, answers.series_with_population, revisions.latest_revision,
        revisions.sector_year_rollup,
    ],
)
def test_no_python_in_cleaning_and_answers(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_series_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(answers.series_with_population(spark, sf001))
    scan = [line for line in plan.splitlines() if "observations.parquet" in line][0]
    assert "StringCont" in scan.split("PushedFilters")[1]
