"""Table sinks: replacements are new versions that readers pick up, and
earlier versions stay in place."""

from __future__ import annotations

import os

from tidemark.sources.tables import read_output, replace_table


def test_replace_table_versions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "answers")
    first = replace_table(spark.createDataFrame([(1,)], "x int"), path)
    second = replace_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert first != second and os.path.isdir(first)
    assert sorted(r.x for r in read_output(spark, path).collect()) == [2, 3]
