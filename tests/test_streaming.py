"""Streaming jobs on small made-up observation lines landed as several
files: growth between triggered runs, an interrupted run, late rows and
repeats. Each result is compared with the batch job over the same rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.oracle import _close, _norm, _sort_key
from tidemark.operators.cleaning import clean_observation_rows
from tidemark.operators.ranking import yearly_sums
from tidemark.plans.revisions import current_values
from tidemark.streaming import stateful
from tidemark.streaming.changelog import ChangeLog
from tidemark.streaming.incremental import FACT_SCHEMA, FactTables, read_clean_facts, run_clean_facts, start_clean_facts

SCHEMA = (
    "series_id string, year string, period string, value string, footnote_codes string, "
    "source_file string, ingested_at timestamp"
)
CUR, ALL = "px.data.0.Current", "px.data.1.AllData"


def t(day, minute=0):
    return dt.datetime(2024, 1, day, 6, minute)


# Made-up landed lines: padding, bad years and values, repeats, a late row
# (older landing time arriving in a later file) and a revision.
BATCHES = [
    [
        ("S1  ", "2020", "Q01", " 1.5", None, CUR, t(1)),
        ("S1", "2020", "Q02", "2.5", "R", CUR, t(1, 5)),
        ("S1", "2020", "Q02", "2.5", "R", CUR, t(1, 5)),
        ("S2", " 2021", "Q05", "-", None, CUR, t(1, 7)),
        (None, "2020", "Q01", "9", None, CUR, t(1, 8)),
        ("S3", "n/a", "Q01", "9", None, ALL, t(1, 9)),
    ],
    [
        ("S1", "2020", "Q01", "1.75", "P", CUR, t(2)),
        ("S2", "2021", "Q05", "4", None, ALL, t(2, 1)),
        ("S4 ", "2019", "Q03", "1e2", None, ALL, t(2, 2)),
    ],
    [
        ("S1", "2020", "Q01", "0.5", None, CUR, t(1, 30)),
        ("S2", "2021", "Q05", "", None, CUR, t(3)),
        ("", "2022", "Q01", "3", None, CUR, t(3, 1)),
    ],
]


def assert_frames_equal(a, b):
    assert a.columns == b.columns
    ra = sorted((tuple(_norm(v) for v in r) for r in a.collect()), key=_sort_key)
    rb = sorted((tuple(_norm(v) for v in r) for r in b.collect()), key=_sort_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert _close(x, y), (x, y)


def land(spark, scratch_dir, batch_numbers):
    """Land the given batches as one Parquet file each in a flat folder."""
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat, exist_ok=True)
    for i in batch_numbers:
        stage = f"{scratch_dir}/stage{i}"
        spark.createDataFrame(BATCHES[i], SCHEMA).coalesce(1).write.mode("overwrite").parquet(stage)
        for f in os.listdir(stage):
            if f.endswith(".parquet"):
                os.replace(f"{stage}/{f}", f"{flat}/b{i:03d}-{f}")
    return flat


def batch_clean(spark, flat):
    return clean_observation_rows(spark.read.parquet(flat)).select(
        "series_id", "year", "period", "value", "footnote_codes", "source_file"
    )


def test_triggered_runs_process_each_row_once(spark, scratch_dir):
    out = FactTables(os.path.join(scratch_dir, "facts"))
    flat = land(spark, scratch_dir, [0])
    run_clean_facts(spark, flat, out)
    first = read_clean_facts(spark, out).count()
    run_clean_facts(spark, flat, out)
    assert read_clean_facts(spark, out).count() == first == 4
    land(spark, scratch_dir, [1, 2])
    run_clean_facts(spark, flat, out)
    assert_frames_equal(read_clean_facts(spark, out), batch_clean(spark, flat))


def test_interrupted_run_resumes_to_the_same_tables(spark, scratch_dir):
    flat = land(spark, scratch_dir, [0, 1, 2])
    out = FactTables(os.path.join(scratch_dir, "facts"))
    queries = start_clean_facts(spark, flat, out, max_files_per_trigger=1, available_now=False)
    for q in queries:
        while q.lastProgress is None:
            q.awaitTermination(0.2)
        q.stop()
    run_clean_facts(spark, flat, out, max_files_per_trigger=1)
    run_clean_facts(spark, flat, out, max_files_per_trigger=1)
    assert_frames_equal(read_clean_facts(spark, out), batch_clean(spark, flat))


def test_streaming_keyed_results_equal_batch(spark, scratch_dir):
    flat = land(spark, scratch_dir, [0, 1, 2])
    raw = spark.read.parquet(flat)

    def src():
        return stateful.raw_stream(spark, flat, max_files_per_trigger=1)

    sums = ChangeLog(f"{scratch_dir}/sums", ["series_id", "year"])
    stateful._run(stateful.start_yearly_sums(src(), sums, f"{scratch_dir}/p1"))
    stateful._run(stateful.start_yearly_sums(src(), sums, f"{scratch_dir}/p1"))
    expected = yearly_sums(clean_observation_rows(raw.filter(F.col("source_file") == CUR), keep=()))
    assert_frames_equal(sums.read(spark).select(*expected.columns), expected)

    key = ["source_file", "series_id", "year", "period"]
    latest = ChangeLog(f"{scratch_dir}/latest", key)
    stateful._run(stateful.start_latest_revision(src(), latest, f"{scratch_dir}/p2"))
    expected = current_values(clean_observation_rows(raw, keep=("source_file", "ingested_at")))
    got = latest.read(spark).select(*expected.columns)
    assert_frames_equal(got, expected)
    late = got.filter((F.col("series_id") == "S1") & (F.col("period") == "Q01")).first()
    assert late.value == 1.75 and late.revisions == 3

    parts = ChangeLog(f"{scratch_dir}/daily", ["source_file", "window_start", "series"])
    stateful._run(stateful.start_daily_landing_parts(src(), parts, f"{scratch_dir}/p3"))
    daily = {
        (r.source_file, r.window_start.day): (r.lines, r.series)
        for r in stateful.daily_counts_of(parts.read(spark)).collect()
    }
    assert daily[(CUR, 1)] == (6, 2)
    assert daily[(CUR, 3)] == (2, 2)

    table = f"{scratch_dir}/distinct"
    stateful._run(stateful.start_dedupe(src(), table, f"{scratch_dir}/p4"))
    stateful._run(stateful.start_dedupe(src(), table, f"{scratch_dir}/p4"))
    assert_frames_equal(spark.read.parquet(table).select(*raw.columns), raw.distinct())


def test_replayed_batch_is_recorded_once(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/log", ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    log.write_batch(first, 0)
    log.write_batch(first.withColumn("v", F.col("v") * 100), 0)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    got = {r.k: r.v for r in log.read(spark).collect()}
    assert got == {"a": 5, "b": 2}


def test_dedupe_keeps_lines_differing_in_microseconds(spark, scratch_dir):
    base = dt.datetime(2024, 1, 1, 6, 0, 0, 1)
    rows = [("S", "2020", "Q01", "1", None, CUR, base), ("S", "2020", "Q01", "1", None, CUR, base + dt.timedelta(microseconds=1)),
            ("S", "2020", "Q01", "1", None, CUR, base), (None, None, None, None, None, CUR, base)]
    src = f"{scratch_dir}/src"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(src)
    table = f"{scratch_dir}/distinct"
    stateful._run(stateful.start_dedupe(stateful.raw_stream(spark, src), table, f"{scratch_dir}/p"))
    assert spark.read.parquet(table).count() == 3


def test_population_records_append_once(spark, scratch_dir):
    import json

    from tidemark.operators.cleaning import flat_population
    from tidemark.streaming.incremental import POPULATION_SCHEMA, run_population

    schema = "doc_id bigint, fetched_at timestamp, source_url string, body string"
    # made-up API documents: a good one, one with a quoted year, broken JSON
    docs = [
        [(1, t(1), "u", json.dumps({"data": [{"Nation ID": "N1", "Nation": "A", "Year": 2020, "Population": 5.9}]}))],
        [(2, t(2), "u", json.dumps({"data": {"Nation ID": "N2", "Nation": "B", "Year": "2021", "Population": 7}})),
         (3, t(2), "u", '{"data": [')],
    ]
    src = f"{scratch_dir}/docs"
    table, progress = f"{scratch_dir}/population", f"{scratch_dir}/p"
    spark.createDataFrame(docs[0], schema).coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame(docs[1], schema).coalesce(1).write.mode("append").parquet(f"{src}/a")
    run_population(spark, f"{src}/a", table, progress, max_files_per_trigger=1)
    run_population(spark, f"{src}/a", table, progress, max_files_per_trigger=1)
    got = spark.read.schema(POPULATION_SCHEMA).parquet(table)
    expected = flat_population(spark.read.parquet(f"{src}/a")).select("nation_id", "year", "nation", "population")
    assert_frames_equal(got, expected)
    assert [tuple(r) for r in got.collect()] == [("N1", 2020, "A", 5)]


def test_uncommitted_part_files_are_never_read(spark, scratch_dir):
    flat = land(spark, scratch_dir, [0, 1])
    out = FactTables(os.path.join(scratch_dir, "facts"))
    run_clean_facts(spark, flat, out)
    # a part file left behind by a made-up writer that stopped mid-batch
    stray = os.path.join(scratch_dir, "stray")
    spark.createDataFrame([("GHOST", 1999, "Q01", 1.0, None, CUR)], FACT_SCHEMA).coalesce(1).write.parquet(stray)
    part = [f for f in os.listdir(stray) if f.endswith(".parquet")][0]
    os.replace(os.path.join(stray, part), os.path.join(out.table("pr_data_current"), "part-99999-stray.parquet"))
    land(spark, scratch_dir, [2])
    run_clean_facts(spark, flat, out)
    got = read_clean_facts(spark, out)
    assert got.filter(F.col("series_id") == "GHOST").count() == 0
    assert_frames_equal(got, batch_clean(spark, flat))


def test_snapshot_replaces_the_batches_before_it(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/snapshots", ["k"])

    def write(batch_id, rows):
        log.write_batch(spark.createDataFrame(rows, "k string, v int"), batch_id)

    def table():
        return sorted((r.k, r.v) for r in log.read(spark).collect())

    write(0, [("a", 1), ("b", 1)])
    write(1, [("a", 2)])
    write(2, [("c", 5)])
    log.compact(spark)
    assert table() == [("a", 2), ("b", 1), ("c", 5)]
    assert list(log.current_folders(spark)) == [2]
    write(1, [("a", 9)])  # replayed after a restart
    write(2, [("c", 9)])
    write(3, [("b", 7)])
    assert table() == [("a", 2), ("b", 7), ("c", 5)]
    assert sorted(log.current_folders(spark)) == [2, 3]
    log.compact(spark)
    log.compact(spark)
    assert table() == [("a", 2), ("b", 7), ("c", 5)]
    assert list(log.current_folders(spark)) == [3]
