"""Acquisition jobs against independent plain-Python versions: the standard
library's HTML parser for links, a run-by-run replay for the directory
mirror, line splitting for the delimited scan and ``json`` for documents."""

from __future__ import annotations

import hashlib
import html
import json
from html.parser import HTMLParser

import pytest

from tidemark.functions.html import hrefs
from tidemark.plans import acquisition


class _Anchors(HTMLParser):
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


def _stdlib_hrefs(page: str) -> list[str]:
    p = _Anchors()
    p.feed(page)
    p.close()
    return p.found


# Made-up listing markup for the test: quoting, case, comments, scripts and
# tags that must not count.
ODD_PAGE = """<html><!-- <a href="/hidden"> --><script>var s = '<a href="/in-script">';</script>
<A HREF='/pub/x/a.txt'>a</A> <a href=/pub/x/b.txt>b</a> <a name="n"></a> <a href="">e</a>
<link href="/pub/x/style.css"> <abbr href="/no"></abbr> <a title="1 > 0" href="/pub/x/c &amp; d">c</a>
<a data-href="/wrong" href="/pub/x/d.txt">d</a><a
 href = "/pub/x/e.txt" >e</a><SCRIPT type="x">"<a href='/no2'>"</SCRIPT><a href="/pub/x/">dir</a>
"""


def test_hrefs_on_made_up_page(spark):
    got = spark.createDataFrame([(ODD_PAGE,)], "html string").select(hrefs("html").alias("h")).first().h
    assert got == ["/pub/x/a.txt", "/pub/x/b.txt", "/pub/x/c &amp; d", "/pub/x/d.txt", "/pub/x/e.txt", "/pub/x/"]
    assert [html.unescape(h) for h in got] == _stdlib_hrefs(ODD_PAGE)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_extract_links_agrees_with_stdlib_parser(spark, dataset):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), dataset)
    got = {}
    for r in acquisition.extract_links(spark, tables).collect():
        got.setdefault(r.page_id, []).append((r.pos, r.href))
    pages = spark.read.parquet(f"{tables}/listings.parquet").select("page_id", "html").collect()
    for page in pages:
        expected = _stdlib_hrefs(page.html) if page.html is not None else []
        mine = [h for _, h in sorted(got.get(page.page_id, []))]
        assert [pos for pos, _ in sorted(got.get(page.page_id, []))] == list(range(len(mine)))
        assert [html.unescape(h) for h in mine] == expected, page.page_id


def _listed(listing_url, page_hrefs):
    path = "/" + listing_url.split("://", 1)[1].split("/", 1)[1] if "/" in listing_url.split("://", 1)[1] else ""
    out = []
    for pos, h in enumerate(page_hrefs):
        if path and h.startswith(path) and not h.endswith("/"):
            out.append((pos, h[len(path):]))
    return out


def test_listing_files_and_mirror_directory_by_replay(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet").collect()
    fetches = spark.read.parquet(f"{sf001}/fetches.parquet").collect()
    links = {}
    for r in acquisition.extract_links(spark, sf001).collect():
        links.setdefault(r.page_id, []).append((r.pos, r.href))
    expected_files = []
    runs = []
    for page in listings:
        page_links = [h for _, h in sorted(links.get(page.page_id, []))]
        names = _listed(page.listing_url, page_links) if page.status == 200 else []
        for pos, name in names:
            expected_files.append((page.page_id, page.run_id, pos, name, page.listing_url + name))
        runs.append((page.listing_url, page.fetched_at, page.page_id, page.run_id, page.status, [n for _, n in names]))
    got_files = sorted(tuple(r) for r in acquisition.listing_files(spark, sf001).collect())
    assert got_files == sorted(expected_files)

    by_run = {}
    for f in sorted(fetches, key=lambda f: (f.fetched_at, f.fetch_id)):
        if f.status == 200:
            by_run.setdefault(f.run_id, {})[f.name] = bytes(f.content)
    expected = []
    landed: dict[str, dict[str, bytes]] = {}
    for url, _, _, run_id, status, names in sorted(runs):
        files = {n: by_run.get(run_id, {}).get(n) for n in dict.fromkeys(names)}
        if status != 200 or not files or any(v is None for v in files.values()):
            expected.append((run_id, url, None, "failed", None))
            continue
        before = landed.get(url, {})
        for n, content in files.items():
            action = "new" if n not in before else ("unchanged" if before[n] == content else "changed")
            if "/" in n or n in (".", ".."):
                action = "rejected"
            expected.append((run_id, url, n, action, len(content)))
        for n in before:
            if n not in files:
                expected.append((run_id, url, n, "removed", None))
        landed[url] = files
    got = [tuple(r) for r in acquisition.mirror_directory(spark, sf001).collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_scan_delimited_by_line_splitting(spark, sf001):
    state = {(r.source_url, r.name): r.sha256 for r in acquisition.mirror_state(spark, sf001).collect()}
    fetches = spark.read.parquet(f"{sf001}/fetches.parquet").filter("status = 200").collect()
    contents = {}
    for f in fetches:
        if (f.source_url, f.name) in state and f.name.startswith("px.data."):
            if hashlib.sha256(bytes(f.content)).hexdigest() == state[(f.source_url, f.name)]:
                contents[(f.source_url, f.name)] = bytes(f.content).decode("utf-8")
    assert set(contents) == {k for k in state if k[1].startswith("px.data.")}
    cols = ["series_id", "year", "period", "value", "footnote_codes"]
    expected = []
    for (url, name), text in contents.items():
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        header = [h.strip(" ") for h in lines[0].split("\t")]
        for i, line in enumerate(lines[1:], start=2):
            fields = line.split("\t")
            row = []
            for c in cols:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                row.append(v if v != "" else None)
            expected.append((url, name, i, *row, line if len(fields) != len(header) else None))
    got = [tuple(r) for r in acquisition.scan_delimited(spark, sf001).collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)
    bad = [(t[0], t[1], t[2]) for t in expected if t[-1] is not None]
    rescued = [(r.source_url, r.name, r.line) for r in acquisition.rescue_malformed(spark, sf001).collect()]
    assert sorted(rescued) == sorted(bad)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_json_documents_by_python_json(spark, dataset):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), dataset)
    docs = spark.read.parquet(f"{tables}/population_docs.parquet").collect()

    def parsed(body):
        if body is None:
            return None, False
        try:
            return json.loads(body), True
        except ValueError:
            return None, False

    scanned = {r.doc_id: r for r in acquisition.scan_json_document(spark, tables).collect()}
    for d in docs:
        value, ok = parsed(d.body)
        row = scanned[d.doc_id]
        if ok and isinstance(value, dict):
            assert row.corrupt_record is None
            for key, col in (("data", row.data), ("source", row.source)):
                if key in value:
                    assert json.loads(col) == value[key]
                else:
                    assert col is None
        else:
            assert row.corrupt_record == d.body and row.data is None and row.source is None

    actions = {r.doc_id: r.action for r in acquisition.snapshot_api_document(spark, tables).collect()}
    last: dict[str, object] = {}
    for d in sorted(docs, key=lambda d: (d.source_url, d.fetched_at, d.doc_id)):
        value, ok = parsed(d.body)
        if not ok:
            expected = "invalid"
        elif d.source_url not in last:
            expected = "new"
        else:
            expected = "unchanged" if last[d.source_url] == value else "changed"
        if ok:
            last[d.source_url] = value
        assert actions[d.doc_id] == expected, d.doc_id


def test_landing_writes_the_final_state_once(spark, sf0001, scratch_dir):
    import os

    report = acquisition.land_final_state(spark, sf0001, scratch_dir).collect()
    state = {(r.source_url, r.name): r for r in acquisition.mirror_state(spark, sf0001).collect()}
    targets = {
        r.source_url: r.target_path.strip(" ").lstrip("/")
        for r in spark.read.parquet(f"{sf0001}/sources.parquet").collect()
        if r.source_type == "website" and r.target_path is not None
    }
    expected = {(url, name) for url, name in state if url in targets}
    assert {r.action for r in report} <= {"new", "rejected"}
    assert len(report) == len(expected)
    for (url, name), r in state.items():
        if url in targets and "/" not in name and name not in (".", ".."):
            path = os.path.join(scratch_dir, targets[url], name)
            with open(path, "rb") as fh:
                data = fh.read()
            assert hashlib.sha256(data).hexdigest() == r.sha256 or (r.sha256 is None and data == b"")
    again = acquisition.land_final_state(spark, sf0001, scratch_dir).collect()
    assert {r.action for r in again} <= {"unchanged", "rejected"}


def test_file_sink_rejects_unsafe_names(spark, scratch_dir):
    from tidemark.sources.landing import write_files

    # made-up file rows for the test, two with names that must never be written
    rows = [(scratch_dir, "ok.txt", b"abc"), (scratch_dir, "../escape", b"x"), (scratch_dir, "..", b"y")]
    got = {r.name: r.action for r in write_files(spark.createDataFrame(rows, "target_dir string, name string, content binary")).collect()}
    assert got == {"ok.txt": "new", "../escape": "rejected", "..": "rejected"}
    assert open(f"{scratch_dir}/ok.txt", "rb").read() == b"abc"


def test_ingestion_lands_files_and_fails_on_unknown_types(spark, sf0001, scratch_dir):
    import os

    with pytest.raises(ValueError, match="unknown type"):
        acquisition.run_ingestion(spark, sf0001, scratch_dir)
    report = spark.read.parquet(f"{scratch_dir}/_reports/sources").collect()
    assert any(r.route == "error" for r in report)
    landed = spark.read.parquet(f"{scratch_dir}/_reports/landing").collect()
    assert landed and {r.action for r in landed} <= {"new", "rejected"}
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/population_docs.parquet").collect()}
    actions = {r.doc_id: r.action for r in acquisition.snapshot_api_document(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/sources.parquet").collect():
        if r.source_type == "api" and r.target_path:
            path = os.path.join(scratch_dir, r.target_path.strip(" ").lstrip("/"))
            mine = [d for d in docs.values() if d.source_url == r.source_url and actions[d.doc_id] in ("new", "changed")]
            if mine:
                last = max(mine, key=lambda d: (d.fetched_at, d.doc_id))
                assert open(path, encoding="utf-8").read() == last.body


def test_register_table_keeps_comment_and_properties(spark, scratch_dir):
    from tidemark.sources.tables import register_table

    path = f"{scratch_dir}/t"
    spark.createDataFrame([(1, "a")], "`odd name,(x)=` int, b string").write.parquet(path)
    name = register_table(spark, "answers", "odd_table", path, "made-up table for the test", {"layer": "answers"})
    assert spark.table(name).count() == 1
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert info.get("Comment") == "made-up table for the test"
    assert "layer" in info.get("Table Properties", "")


def test_downloads_are_stored_once_and_checked(spark, scratch_dir):
    from tidemark.sources.http import fetch_to_table, require_ok

    # made-up local files standing in for a web directory
    with open(f"{scratch_dir}/one.txt", "wb") as fh:
        fh.write(b"one")
    urls = spark.createDataFrame([(f"file://{scratch_dir}/one.txt",), (f"file://{scratch_dir}/none.txt",)], "url string")
    got = {r.url.rsplit("/", 1)[1]: (r.status, r.content) for r in fetch_to_table(urls, "ops@example.org", f"{scratch_dir}/resp").collect()}
    assert got == {"one.txt": (200, b"one"), "none.txt": (0, None)}
    stored = spark.read.parquet(f"{scratch_dir}/resp")
    with pytest.raises(Exception, match="fetch failed"):
        require_ok(stored).collect()
    assert require_ok(stored.filter("status = 200")).count() == 1


def test_landing_takes_mounted_folders_only():
    from tidemark.sources.landing import mounted_folder

    assert mounted_folder("/data/landing") == "/data/landing"
    assert mounted_folder("file:///data/landed%20files") == "/data/landed files"
    assert mounted_folder("file:/data/landing") == "/data/landing"
    for address in ("s3a://bucket/landing", "hdfs://host/landing", "file://host/landing"):
        with pytest.raises(ValueError, match="mounted file system"):
            mounted_folder(address)
