"""Sources on files: tab-separated files in a folder read as all-string
rows, in batch and as a stream, with bad lines rescued."""

from __future__ import annotations

import os

from tidemark.sources.delimited import header_of, read_delimited_dir
from tidemark.streaming.stateful import _run


def test_delimited_folder_batch_and_stream(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pr")
    os.makedirs(folder)
    # made-up landed file: padded header, a short line, a long line, a quote
    text = (
        "series_id   \tyear\tperiod\t   value\tfootnote_codes\n"
        "S1  \t2020\tQ01\t  1.5\t\n"
        "S2\t2021\tQ02\n"
        'S3\t2022\t"Q03\t2.0\tR\n'
        "S4\t2023\tQ04\t3.0\tR\textra\n"
    )
    with open(os.path.join(folder, "px.data.0.Current"), "w") as fh:
        fh.write(text)
    with open(os.path.join(folder, "px.series"), "w") as fh:
        fh.write("series_id\tsector_code\nS1\t3000\n")
    header = header_of(spark, os.path.join(folder, "px.data.0.Current"))
    assert header == ["series_id", "year", "period", "value", "footnote_codes"]
    batch = read_delimited_dir(spark, folder, "px.data.0.Current", header)
    rows = {r.series_id: r for r in batch.collect()}
    assert set(rows) == {"S1  ", "S2", "S3", "S4"}
    assert rows["S1  "].value == "  1.5" and rows["S1  "]._rescued_data is None
    assert rows["S3"].period == '"Q03' and rows["S3"].footnote_codes == "R"
    assert rows["S2"]._rescued_data == "S2\t2021\tQ02"
    assert rows["S4"]._rescued_data is not None

    out = os.path.join(scratch_dir, "raw")
    stream = read_delimited_dir(spark, folder, "px.data.0.Current", header, streaming=True)
    q = (
        stream.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", os.path.join(scratch_dir, "progress")).trigger(availableNow=True).start()
    )
    _run(q)
    assert spark.read.schema(batch.schema).parquet(out).count() == 4
