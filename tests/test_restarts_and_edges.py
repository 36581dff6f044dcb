"""Restarts, late files and odd values, with results written by hand. All
input rows are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.functions.json_text import canonical, is_json
from tidemark.functions.text import strict_double, strict_int
from tidemark.operators.cleaning import flat_population
from tidemark.plans import layers, revisions, sketches
from tidemark.sources.json_documents import document_fields
from tidemark.sources.tables import read_output, read_table, replace_table
from tidemark.streaming.incremental import raw_stream

OBSERVATION = "series_id string, year string, period string, value string, footnote_codes string, source_file string, ingested_at timestamp"


def test_files_dated_1970_are_streamed(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"

    def run() -> int:
        query = raw_stream(spark, source).writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/c")
        query.option("path", out).trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(out).count()

    spark.range(2).coalesce(1).write.parquet(source)
    assert run() == 2
    spark.range(1).coalesce(1).write.mode("append").parquet(source)
    newest = max((f.path for f in os.scandir(source) if f.name.startswith("part")), key=os.path.getmtime)
    os.utime(newest, (0, 0))
    assert run() == 3


def test_empty_result_replaces_a_table(spark, scratch_dir):
    replace_table(spark.range(3), f"{scratch_dir}/t")
    assert read_output(spark, f"{scratch_dir}/t").count() == 3
    replace_table(spark.range(0), f"{scratch_dir}/t")
    assert read_output(spark, f"{scratch_dir}/t").count() == 0


def test_interrupted_raw_load_restarts(spark, sf0001, scratch_dir, monkeypatch):
    fetches = read_table(spark, sf0001, "fetches")
    run = layers.run_concurrently

    def stopped(jobs, workers=1):
        run(jobs[:2])
        raise InterruptedError

    monkeypatch.setattr(layers, "run_concurrently", stopped)
    try:
        layers.write_raw_tables(spark, fetches, scratch_dir)
    except InterruptedError:
        pass
    monkeypatch.setattr(layers, "run_concurrently", run)
    written = layers.write_raw_tables(spark, fetches, scratch_dir)
    assert len(written) > 2 and all(spark.read.parquet(p).columns for _, p in written)
    assert layers.write_raw_tables(spark, fetches, scratch_dir) == written


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("2013",), ("2013\n",), ("2013\r",), (" 7 ",)], "t string")
    got = df.select(strict_int("t"), strict_double("t")).collect()
    assert [tuple(r) for r in got] == [(2013, 2013.0), (None, None), (None, None), (7, 7.0)]


def test_json_is_one_whole_value(spark):
    assert canonical('{"b": 100, "a": [1.50]}') == canonical(' {"a":[1.5],"b":1e2}') is not None
    assert canonical('{"a": 1, "a": 2}') == canonical('{"a": 2}')
    assert [canonical(t) for t in ("{} trailing", "", None, "{'a': 1}", '{"a": NaN}', "[" * 100_000)] == [None] * 6
    assert canonical("[1, -0, 1.00]") == canonical("[1.0, 0, 1]") == canonical("[10e-1, 0.0, 1]")
    assert canonical("1" * 40) != canonical("1" * 39 + "2")
    record = '{"data": [{"Nation ID": "N1", "Nation": "One", "Year": 2020, "Population": 5}]}'
    docs = spark.createDataFrame([(1, record), (2, record + " x"), (3, "5")], "doc_id long, body string")
    fields = document_fields(docs, ["data"]).orderBy("doc_id").collect()
    assert [r["corrupt_record"] is None for r in fields] == [True, False, False]
    docs = docs.withColumn("fetched_at", F.current_timestamp()).withColumn("source_url", F.lit("u"))
    assert [r["doc_id"] for r in flat_population(docs).collect()] == [1]


def test_json_check_agrees_with_python(spark):
    texts = [
        '{"a": [1, {"b": "x"}]}', "5", '"s"', "null", "[]", " {} ", "{} x", "", " ", "{'a': 1}", '{"a": NaN}', '{"a": 1', "1, 2", '1], "value": [2',
        '1, "value": 2', '{"a": true,}', '{"a": "\t"}', "1}", '{"a": 01}', '{"a": .5}', '{"a": 1, "a": 2}',
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "body string")
    found = {r["body"]: r["valid"] for r in docs.select("body", is_json(F.col("body")).alias("valid")).collect()}
    assert found == {t: canonical(t) is not None for t in texts}


def test_repeated_keys_keep_their_document(spark):
    bodies = ['{"data": {"a": 1, "a": 2}, "x": 1, "x": 2}', '{"data": "5", "data": "6"}', '{"data": null}', '{"x": 1}']
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    found = document_fields(docs, ["data"]).orderBy("doc_id").collect()
    assert [r["data"] for r in found] == ['{"a":1,"a":2}', '"6"', "null", None]
    assert {r["corrupt_record"] for r in found} == {None}


def test_extreme_years(spark, scratch_dir):
    rows = [("S1", y, "Q01", "1", None, f, None) for y in ("-5", "0", "2147483647") for f in ("px.data.1.AllData", "px.data.0.Current")]
    rows = spark.createDataFrame(rows, OBSERVATION).withColumn("ingested_at", F.current_timestamp())
    rows.write.parquet(f"{scratch_dir}/observations.parquet")
    row = revisions.series_coverage(spark, scratch_dir).first()
    assert (row["first_year"], row["missing_years"]) == (-5, 2147483647 + 6 - 3)
    assert sketches.trend_forecast(spark, scratch_dir).first()["next_year"] is None
    gaps = revisions.series_period_gaps(spark, scratch_dir).first()
    assert (gaps["first_year"], gaps["first_quarter"], gaps["last_quarter"]) == (-5, 1, 1)
