"""Lookup and text files of any layout against plain Python."""

from __future__ import annotations

import os

import pytest

from tests.mirror_replay import replayed, tables
from tidemark.plans import lookup_files


def plain_cells(url: str, name: str, content: bytes) -> set[tuple]:
    lines = content.decode(errors="replace").split("\n")
    lines = lines[:-1] if lines[-1] == "" else lines
    found = set()
    for number, line in enumerate(lines[1:], 2):
        fields = line.split("\t")
        for pos, column in enumerate(lines[0].split("\t") if line.strip() else ()):
            field = fields[pos] if pos < len(fields) else ""
            found.add((url, name, number, pos, column.strip(), field.strip(" ") if field else None))
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landed_lookups(spark, dataset):
    path = tables(dataset)
    expected = set()
    for url, runs in replayed(path).items():
        for name, f in runs[-1].after.items():
            if name in lookup_files.LOOKUP_FILES:
                expected |= plain_cells(url, name, f["content"])
    rows = lookup_files.clean_landed_lookups(spark, path).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_tables_keep_their_columns(spark, scratch_dir):
    files = {
        ("u", "px.period"): "period \tname \tname\nQ01\t First\t1\textra\n  \nQ02\t  \n",
        ("v", "px.period"): "Name\tperiod\nThird\tQ03",
        ("u", "px.txt"): "\nAbout these data\n",
        ("u", "px.sector"): "",
    }
    rows = [(u, n, text.encode()) for (u, n), text in files.items()]
    cells = lookup_files.clean_lookup_files(spark, spark.createDataFrame(rows, "source_url string, name string, content binary"), scratch_dir)
    assert {tuple(r) for r in cells.collect()} == set().union(*(plain_cells(*k, text.encode()) for k, text in files.items()))
    assert sorted(os.listdir(f"{scratch_dir}/clean")) == ["px_period", "px_txt"]
    period = spark.read.parquet(f"{scratch_dir}/clean/px_period")
    got = {(r["period"], r["Name"], r["name_2"]) for r in period.collect()}
    assert got == {("Q01", "First", "1"), ("Q02", "", None), ("Q03", "Third", None)}
