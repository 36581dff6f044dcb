"""Raw tables from a landing folder of made-up files: one table per file,
header names stripped, lineage added, a rerun appends nothing and a new
file is loaded once; colliding names fail."""

from __future__ import annotations

import json
import os

import pytest

from tidemark.plans.landed_folder import current_tables, load_landed_folder, raw_table_names, read_raw_table


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landed_folder_loads_each_file_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    # made-up landed files
    write(folder, "px.data.0.Current", "series_id   \tyear\tperiod\t value\tfootnote_codes\nS1  \t2020\tQ01\t1.5\t\nS2\t2021\n")
    write(folder, "px.sector", "sector_code\tsector_name\n3000\tGoods\n")
    write(folder, "population.json", json.dumps({"data": [{"Nation ID": "N1", "Year": 2020, "Population": 5}], "source": {"a": 1}}, indent=2))
    root = os.path.join(scratch_dir, "tables")
    paths = load_landed_folder(spark, folder, root)
    assert set(paths) == {"px_data_0_current", "px_sector", "population_json"}
    data = read_raw_table(spark, paths["px_data_0_current"])
    assert data.columns == ["series_id", "year", "period", "value", "footnote_codes", "_rescued_data", "source_file", "ingested_at"]
    rows = {r.series_id: r for r in data.collect()}
    assert rows["S1  "].value == "1.5" and rows["S1  "].source_file == "px.data.0.Current"
    assert rows["S2"]._rescued_data == "S2\t2021"
    doc = read_raw_table(spark, paths["population_json"]).collect()
    assert len(doc) == 1 and json.loads(doc[0].data)[0]["Nation ID"] == "N1" and json.loads(doc[0].source) == {"a": 1}

    load_landed_folder(spark, folder, root)
    assert read_raw_table(spark, paths["px_data_0_current"]).count() == 2
    write(folder, "px.class", "class_code\tclass_text\n6\tWorkers\n")
    paths = load_landed_folder(spark, folder, root)
    assert read_raw_table(spark, paths["px_class"]).count() == 1
    assert read_raw_table(spark, paths["px_sector"]).count() == 1

    # the source edits the data file and drops the sector file, which this
    # test created itself above
    before = dict(paths)
    write(folder, "px.data.0.Current", "series_id\tyear\tperiod\tvalue\tfootnote_codes\nS9\t2022\tQ01\t2\t\n")
    os.utime(os.path.join(folder, "px.data.0.Current"), (1_800_000_000, 1_800_000_000))
    os.remove(os.path.join(folder, "px.sector"))
    paths = load_landed_folder(spark, folder, root)
    assert paths["px_data_0_current"] != before["px_data_0_current"]
    assert [r.series_id for r in read_raw_table(spark, paths["px_data_0_current"]).collect()] == ["S9"]
    assert paths["px_class"] == before["px_class"]
    assert "px_sector" not in current_tables(spark, root)


def test_colliding_file_names_fail():
    with pytest.raises(ValueError, match="both give table"):
        raw_table_names(["a.b", "A_b"])
