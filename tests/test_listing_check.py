"""Listed sizes and dates against the standard library's HTML parser."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

import pytest

from tests.mirror_replay import rows_of, tables
from tidemark.plans import acquisition


class Anchors(HTMLParser):
    """The first non-empty href of each anchor, and the text before it."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=False)
        self.page, self.lines, self.found = page, [0, *(m.end() for m in re.finditer("\n", page))], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        href = next((v for k, v in attrs if k == "href"), None)
        if tag == "a" and href:
            line, column = self.getpos()
            start = self.lines[line - 1] + column
            self.found.append((href, self.page[self.page.rfind(">", 0, start) + 1 : start]))


def listed(text: str) -> tuple:
    m = re.fullmatch(r"\s*(\d\d/\d\d/\d{4})\s+(\d{1,2}:\d\d)\s+([APap][Mm])\s+(\d+)\s*", text, re.ASCII)
    try:
        return (dt.datetime.strptime(" ".join(m.group(1, 2, 3)), "%m/%d/%Y %I:%M %p"), int(m[4])) if m else (None, None)
    except ValueError:
        return None, None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sizes(spark, dataset):
    path = tables(dataset)
    sizes = {}
    for f in sorted(rows_of(path, "fetches"), key=lambda f: f["fetch_id"]):
        if f["status"] == 200:
            sizes[f["run_id"], f["name"]] = len(f["content"] or b"")
    expected = {}
    for page in rows_of(path, "listings"):
        prefix = re.sub(r"^[^:]+://[^/]*", "", page["listing_url"])
        for pos, (href, before) in enumerate(Anchors(page["html"] or "").found if page["status"] == 200 else ()):
            if prefix and href.startswith(prefix) and not href.endswith("/"):
                at, size = listed(before)
                got = sizes.get((page["run_id"], href[len(prefix) :]))
                outcome = "missing" if got is None else "unlisted" if size is None else "equal" if size == got else "different"
                expected[page["page_id"], pos] = page["run_id"], href[len(prefix) :], at, size, got, outcome
    rows = acquisition.listing_size_check(spark, path).collect()
    assert len(rows) == len(expected) and {tuple(r[:2]): tuple(r[2:]) for r in rows} == expected


def test_texts_that_are_not_a_date_and_a_size(spark, scratch_dir):
    before = [
        "01/02/2024 06:00 AM 5 ", "\n01/02/2024  6:00 pm\t05\n", "13/02/2024 06:00 AM 5", "01/02/2024 13:00 PM 5", "01/02/2024 06:00 AM 5 x",
        "01/02/2024 06:00 AM 99999999999999999999", "<!-- a > b --> 01/02/2024 06:00 AM 5 ", "01/02/2024 06:00 AM 5 <!-- x -->", "02/30/2024 06:00 AM 5", "",
    ]
    html = "".join(f'<br>{text}<A class=">" HREF=/d/f{i}>f</a>' for i, text in enumerate(before))
    spark.createDataFrame([(1, 1, "https://x/d/", 200, html)], "page_id long, run_id long, listing_url string, status int, html string") \
        .write.parquet(f"{scratch_dir}/listings.parquet")
    spark.createDataFrame([(1, 1, "f0", 200, b"12345"), (2, 1, "f1", 200, None)], "fetch_id long, run_id long, name string, status int, content binary") \
        .write.parquet(f"{scratch_dir}/fetches.parquet")
    rows = acquisition.listing_size_check(spark, scratch_dir).orderBy("pos").collect()
    assert [r["listed_bytes"] for r in rows] == [5, 5, None, None, None, None, 5, None, None, None]
    assert [r["outcome"] for r in rows[:3]] == ["equal", "different", "missing"]
    assert rows[1]["listed_at"].hour == 18
