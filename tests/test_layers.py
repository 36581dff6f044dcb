"""Raw tables follow changed and removed landed files: a table whose files
did not change keeps its generation, a changed one is rebuilt with fresh
stream progress, and a rerun writes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.plans.acquisition import FetchReplay
from tidemark.plans.layers import clean_raw_facts, run_all_layers, write_raw_tables


def test_generations_follow_changes(spark, sf0001, scratch_dir):
    fetches = spark.read.parquet(f"{sf0001}/fetches.parquet")
    runs = FetchReplay(fetches).runs.orderBy("started").collect()
    cutoff = runs[len(runs) // 2].started
    early = fetches.filter(F.col("fetched_at") < cutoff)

    first = dict(write_raw_tables(spark, early, scratch_dir))
    manifest_rows = spark.read.parquet(f"{scratch_dir}/raw/_manifest").count()
    again = dict(write_raw_tables(spark, early, scratch_dir))
    assert again == first
    assert spark.read.parquet(f"{scratch_dir}/raw/_manifest").count() == manifest_rows

    later = dict(write_raw_tables(spark, fetches, scratch_dir))
    early_state = {(r.source_url, r.name): r.sha256 for r in FetchReplay(early).final().collect()}
    late_state = {(r.source_url, r.name): r.sha256 for r in FetchReplay(fetches).final().collect()}

    def files_of(state, table):
        return {k: v for k, v in state.items() if k[1].lower().replace(".", "_") == table}

    for table, path in later.items():
        same = table in first and files_of(early_state, table) == files_of(late_state, table)
        assert (path == first.get(table)) == same, table

    for table, path in later.items():
        if table.startswith("px_data_"):
            out = clean_raw_facts(spark, path)
            n = spark.read.parquet(out).count()
            assert clean_raw_facts(spark, path) == out
            assert spark.read.parquet(out).count() == n
            assert os.path.isdir(f"{path}/_clean_progress")
            break


def test_a_second_run_adds_nothing(spark, sf0001, scratch_dir):
    first = {(r["layer"], r["table_name"]): r["rows"] for r in run_all_layers(spark, sf0001, root=scratch_dir).collect()}
    again = {(r["layer"], r["table_name"]): r["rows"] for r in run_all_layers(spark, sf0001, root=scratch_dir).collect()}
    assert again == first and first["answers", "data_files_answers"] > 0
    assert first["clean", "data_files_clean"] <= first["raw", "data_files_raw"]
