"""A hand-sized golden case, from raw rows to the three answers.

Every row here is made up for the test. Padding, a bad year, a '-' value,
an annual Q05 figure, a series with only NULL values, an orphan series, a
tie, a NULL catalog id and population records with a quoted year, a NULL
population and a missing year exercise the cleaning and answer rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tidemark.plans import answers, quality

T = dt.datetime(2024, 1, 1, 6, 0)
CUR = "px.data.0.Current"

OBSERVATIONS = [
    ("PRS30006032  ", "2012", "Q01", "  1.5", None),
    ("PRS30006032  ", "2013", "Q01", "  2.0", None),
    ("PRS30006032  ", "2013", "Q05", "  1.0", "R"),
    ("PRS30006032  ", "2014", "Q01", "  2.5", None),
    ("PRS30006032  ", "2019", "Q01", "-", None),
    ("TIE", "2013", "Q01", "4.0", None),
    ("TIE", "2014", "Q01", "1.5", None),
    ("TIE", "2014", "Q02", "2.5", None),
    ("ORPHAN", "2013", "Q01", "-3.0", None),
    ("ORPHAN", "2014", "Q01", "-1.0", None),
    ("NULLS", "2013", "Q01", None, None),
    ("NULLS", "2014", "Q01", None, None),
    (None, "2013", "Q01", "9.0", None),
    ("TIE", "n/a", "Q01", "99.0", None),
]

SERIES = [
    ("PRS30006032  ", "3000", "03", "6", "2", None, "S"),
    ("TIE", "8500", "99", "6", "2", "R", "U"),
    (None, "3000", "03", "6", "2", None, "S"),
]

LOOKUPS = {
    "px_sector": ("sector_code", "sector_name", [("3000", "Manufacturing"), ("8500", "Nonfarm")]),
    "px_measure": ("measure_code", "measure_text", [("03", "Hours")]),
    "px_class": ("class_code", "class_text", [("6", "Workers")]),
    "px_duration": ("duration_code", "duration_text", [("2", "Change")]),
    "px_footnote": ("footnote_code", "footnote_text", [("R", "Revised")]),
    "px_seasonal": ("Seasonal_code", "Seasonal_text", [("S", "Adjusted"), ("U", "Unadjusted")]),
}

POPULATION = {
    "page": {"total": 7},
    "data": [
        {"Nation ID": "N1", "Nation": "Testland", "Year": 2013, "Population": 310000000.0},
        {"Nation ID": "N1", "Nation": "Testland", "Year": 2014, "Population": 320000000.0},
        {"Nation ID": "N1", "Nation": "Testland", "Year": 2018, "Population": 330000000.0},
        {"Nation ID": "N1", "Nation": "Testland", "Year": 2019, "Population": 340000000.9},
        {"Nation ID": "N1", "Nation": "Testland", "Year": 2015, "Population": None},
        {"Nation ID": "N1", "Nation": "Testland", "Year": "2016", "Population": 1.0},
        {"Nation ID": "N1", "Nation": "Testland", "Population": 2.0},
    ],
}


@pytest.fixture(scope="module")
def golden_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))

    write(
        "observations",
        [(*r, CUR, T) for r in OBSERVATIONS],
        "series_id string, year string, period string, value string, footnote_codes string, "
        "source_file string, ingested_at timestamp",
    )
    write(
        "series",
        [(*r, None, None, None, None, None, "px.series", T) for r in SERIES],
        "series_id string, sector_code string, measure_code string, class_code string, duration_code string, "
        "footnote_codes string, seasonal_code string, series_title string, begin_year string, "
        "begin_period string, end_year string, end_period string, source_file string, ingested_at timestamp",
    )
    for table, (code, label, rows) in LOOKUPS.items():
        write(
            table,
            [(c, t, str(i), table.replace("_", "."), T) for i, (c, t) in enumerate(rows)],
            f"{code} string, {label} string, sort_sequence string, source_file string, ingested_at timestamp",
        )
    write(
        "population_docs",
        [(1, T, "https://api.example/population", json.dumps(POPULATION))],
        "doc_id bigint, fetched_at timestamp, source_url string, body string",
    )
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_keeps_the_expected_rows(spark, golden_tables):
    assert quality.clean_observations(spark, golden_tables).count() == 12
    assert quality.clean_series(spark, golden_tables).count() == 2
    assert quality.flatten_population(spark, golden_tables).count() == 4


def test_population_stats(spark, golden_tables):
    r = answers.population_stats(spark, golden_tables).collect()
    assert len(r) == 1
    assert r[0].mean_population == pytest.approx(320000000.0)
    assert r[0].stddev_population == pytest.approx(10000000.0)


def test_best_year(spark, golden_tables):
    assert rows(answers.best_year(spark, golden_tables)) == [
        ("NULLS", 2013, None, None, None, "Unknown", None, None, "Unknown"),
        ("NULLS", 2014, None, None, None, "Unknown", None, None, "Unknown"),
        ("ORPHAN", 2014, -1.0, None, None, "Unknown", None, None, "Unknown"),
        ("PRS30006032", 2013, 3.0, "Manufacturing", "Hours", "Unknown", "Workers", "Change", "Unknown"),
        ("TIE", 2013, 4.0, "Nonfarm", None, "Revised", "Workers", "Change", "Unknown"),
        ("TIE", 2014, 4.0, "Nonfarm", None, "Revised", "Workers", "Change", "Unknown"),
    ]


def test_best_year_with_the_series_seasonal_code(spark, golden_tables):
    seasonal = {(r.series_id, r.best_year): r.seasonal for r in answers.best_year_seasonal_fixed(spark, golden_tables).collect()}
    assert seasonal[("PRS30006032", 2013)] == "Adjusted"
    assert seasonal[("TIE", 2013)] == seasonal[("TIE", 2014)] == "Unadjusted"
    assert seasonal[("ORPHAN", 2014)] == "Unknown"


def test_series_with_population(spark, golden_tables):
    got = [tuple(r) for r in answers.series_with_population(spark, golden_tables, "PRS30006032", "Q01").collect()]
    assert got == [
        (2012, 1.5, "not available"),
        (2013, 2.0, "310000000"),
        (2014, 2.5, "320000000"),
        (2019, None, "340000000"),
    ]
