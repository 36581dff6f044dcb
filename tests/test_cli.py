"""The command line runs a job and writes its result as a table version."""

from __future__ import annotations

import os

from tidemark.__main__ import find_job, main
from tidemark.plans import answers
from tidemark.sources.tables import read_output


def test_job_writes_a_table_version(spark, sf0001, scratch_dir, capsys):
    assert find_job("best_year") is answers.best_year
    out = os.path.join(scratch_dir, "stats")
    main(["--checkpoint-dir", os.path.join(scratch_dir, "ckpt"), "job", "population_stats", sf0001, "--out", out])
    printed = capsys.readouterr().out.strip().splitlines()[-1]
    assert printed.startswith(out) and os.path.isdir(printed)
    assert read_output(spark, out).columns == ["mean_population", "stddev_population"]
