"""Property tests: the typing expressions agree with plain Python rules on
arbitrary text, and the best-year selection agrees with a brute force and
does not depend on how the input is partitioned."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.text import strict_double, strict_int, trim_spaces
from tidemark.operators.ranking import top_with_ties, yearly_sums

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

pieces = st.sampled_from([" ", "\t", "\u00a0", "+", "-", ".", "e", "E", "1", "0", "9", "x", "n/a", "(NA)", "2013", "4.25"])
texts = st.lists(st.lists(pieces, max_size=6).map("".join), min_size=1, max_size=40)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_int(s):
    t = s.strip(" ")
    if INT_RE.fullmatch(t):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


def py_double(s):
    t = s.strip(" ")
    return float(t) if DEC_RE.fullmatch(t) else None


@SLOW
@given(texts)
def test_typing_matches_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", trim_spaces("s").alias("t"), strict_int("s").alias("i"), strict_double("s").alias("d")).collect()
    for r in got:
        assert r.t == r.s.strip(" ")
        assert r.i == py_int(r.s)
        expected = py_double(r.s)
        assert (r.d is None and expected is None) or math.isclose(r.d, expected)


observations = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(2000, 2004),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 1.5, 2.0, -1.0])),
    ),
    min_size=1,
    max_size=40,
)


def brute_best(rows):
    sums = {}
    for s, y, v in rows:
        cur = sums.setdefault((s, y), None)
        if v is not None:
            sums[(s, y)] = v if cur is None else cur + v
    best = []
    for s in {k[0] for k in sums}:
        years = {y: v for (ss, y), v in sums.items() if ss == s}
        values = [v for v in years.values() if v is not None]
        top = max(values) if values else None
        best += [(s, y, v) for y, v in years.items() if (v is None and top is None) or (v is not None and top is not None and round(v, 6) == round(top, 6))]
    return sorted(best, key=lambda t: (t[0], t[1]))


@SLOW
@given(observations, st.integers(1, 7))
def test_best_years_match_brute_force_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "series_id string, year int, value double").repartition(parts)
    got = top_with_ties(yearly_sums(df)).select("series_id", "year", "value_sum").orderBy("series_id", "year")
    assert [tuple(r) for r in got.collect()] == brute_best(rows)
    assert top_with_ties(yearly_sums(df.coalesce(1))).count() == len(brute_best(rows))


# Made-up markup fragments for link extraction.
fragments = st.sampled_from([
    '<a href="/p/a.txt">a</a>',
    "<A HREF='/p/B.TXT'>b</A>",
    "<a href=/p/c>c</a>",
    '<a title="x > y" href="/p/d">d</a>',
    '<a href="">empty</a>',
    '<a name="n">named</a>',
    '<a data-href="/no" href="/p/e">e</a>',
    '<a href="/p/f &amp; g">f</a>',
    '<link href="/p/style.css">',
    '<abbr href="/no">x</abbr>',
    "<!-- <a href='/hidden'> -->",
    "<script>var a = '<a href=\"/in-script\">';</script>",
    '<a\n href = "/p/h" >h</a>',
    "<br>text & more<br/>",
    '<a href="/p/dir/">dir</a>',
])


@SLOW
@given(st.lists(fragments, max_size=12))
def test_links_agree_with_stdlib_parser(spark, parts):
    import html as html_lib
    from html.parser import HTMLParser

    from tidemark.functions.html import hrefs

    page = "<html><body>" + "\n".join(parts) + "</body></html>"

    class Anchors(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.found = []

        def handle_starttag(self, tag, attrs):
            if tag == "a":
                for name, value in attrs:
                    if name == "href":
                        if value:
                            self.found.append(value)
                        break

    parser = Anchors()
    parser.feed(page)
    parser.close()
    got = spark.createDataFrame([(page,)], "html string").select(hrefs("html").alias("h")).first().h
    assert [html_lib.unescape(h) for h in got] == parser.found
