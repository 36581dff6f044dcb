"""Reusable operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.expectations import expect_or_drop, quarantine, rule_counts
from tidemark.operators.latest import latest_by_key
from tidemark.operators.lookups import attach_label, broadcast_if_small
from tidemark.operators.mirror import order_runs

RULES = {"a_not_null": "a IS NOT NULL", "b_positive": "b > 0"}


def test_rules_drop_quarantine_and_count(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (2, -1), (None, None)], "a int, b int")
    assert [tuple(r) for r in expect_or_drop(df, RULES).collect()] == [(1, 5)]
    q = {(r.a, r.b): r.failed_rules for r in quarantine(df, RULES).collect()}
    assert q == {(None, 5): ["a_not_null"], (2, -1): ["b_positive"], (None, None): ["a_not_null", "b_positive"]}
    counts = {r.rule: (r.checked_rows, r.failed_rows) for r in rule_counts(df, "t", RULES).collect()}
    assert counts == {"a_not_null": (4, 2), "b_positive": (4, 2)}
    empty = {r.rule: (r.checked_rows, r.failed_rows) for r in rule_counts(df.limit(0), "t", RULES).collect()}
    assert empty == {"a_not_null": (0, 0), "b_positive": (0, 0)}


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(3)
    assert "broadcast" in broadcast_if_small(small, 3)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, 2)._jdf.queryExecution().analyzed().toString().lower()
    facts = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    pairs = spark.createDataFrame([("x", "X1"), ("x", "X2")], "code string, label string")
    got = sorted((r.k or "", r.lab or "") for r in attach_label(facts, pairs, "k", "lab", max_rows=0).collect())
    assert got == [("", ""), ("x", "X1"), ("x", "X2"), ("y", "")]


def test_latest_by_key_orders_nulls_lowest(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("k", t0, None, "a"), ("k", t0, 2.0, None), ("k", t0, 2.0, "b"), ("j", None, 1.0, None), ("j", t0, None, None)],
        "key string, at timestamp, value double, note string",
    )
    got = {r.key: (r.value, r.note, r.n) for r in latest_by_key(df, ["key"], ["at", "value", "note"], count_as="n").collect()}
    assert got == {"k": (2.0, "b", 3), "j": (None, None, 2)}


def test_previous_successful_run(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    runs = spark.createDataFrame(
        [("d", 1, t[0], True), ("d", 2, t[1], False), ("d", 3, t[2], True), ("d", 4, t[3], True), ("e", 9, t[0], False)],
        "source_url string, run_id bigint, started timestamp, ok boolean",
    )
    got = {r.run_id: r.prev_ok for r in order_runs(runs).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 3, 9: None}


def test_merge_latest_is_order_and_repeat_independent(spark, scratch_dir):
    from tidemark.operators.latest import merge_latest
    from tidemark.sources.tables import read_output

    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    schema = "k string, at timestamp, v double"
    a = spark.createDataFrame([("x", t[0], 1.0), ("y", t[1], 2.0)], schema)
    b = spark.createDataFrame([("x", t[2], 3.0), ("y", t[0], 9.0), ("z", t[3], None)], schema)
    one, two = f"{scratch_dir}/one", f"{scratch_dir}/two"
    merge_latest(spark, a, one, ["k"], ["at"], ["v"])
    merge_latest(spark, b, one, ["k"], ["at"], ["v"])
    merge_latest(spark, b, one, ["k"], ["at"], ["v"])
    merge_latest(spark, a.unionByName(b), two, ["k"], ["at"], ["v"])
    got = sorted(tuple(r) for r in read_output(spark, one).collect())
    assert got == sorted(tuple(r) for r in read_output(spark, two).collect())
    assert [(k, v) for k, _, v in got] == [("x", 3.0), ("y", 2.0), ("z", None)]
