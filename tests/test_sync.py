"""The source list synchronised with a landing folder."""

from __future__ import annotations

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.mirror_replay import rows_of, tables
from tests.oracle import assert_same_rows
from tidemark.functions.json_text import canonical
from tidemark.plans import acquisition, sync
from tidemark.sources.http import fetch_to_table
from tidemark.sources.published import published_files


def plain_sync(spark, path: str) -> set[tuple]:
    """The landing folder by plain Python, from the names on each listing."""
    listed: dict[int, set] = {}
    for r in acquisition.listing_files(spark, path).collect():
        listed.setdefault(r["run_id"], set()).add(r["name"])
    got: dict[int, dict] = {}
    for f in sorted(rows_of(path, "fetches"), key=lambda f: f["fetch_id"]):
        if f["status"] == 200:
            got.setdefault(f["run_id"], {})[f["name"]] = f["content"] or b""
    landed: dict[tuple, dict[str, bytes]] = {}
    for page in sorted(rows_of(path, "listings"), key=lambda p: (p["fetched_at"], p["page_id"])):
        names, files = listed.get(page["run_id"], set()), got.get(page["run_id"], {})
        if page["status"] == 200 and names and names <= files.keys():
            safe = {n: files[n] for n in names if "/" not in n and n not in (".", "..")}
            landed["website", page["listing_url"]] = safe
    values: dict[str, str] = {}
    for d in sorted(rows_of(path, "population_docs"), key=lambda d: (d["fetched_at"], d["doc_id"])):
        value = canonical(d["body"])
        if value is not None and values.get(d["source_url"]) != value:
            values[d["source_url"]] = value
            landed["api", d["source_url"]] = {"": d["body"].encode()}
    found = set()
    for s in rows_of(path, "sources"):
        target = (s["target_path"] or "").strip(" ")
        for name, data in landed.get((s["source_type"], s["source_url"]), {}).items() if target else ():
            slash = "/" if name and not target.endswith("/") else ""
            found.add((s["source_type"], s["source_url"], f"{target}{slash}{name}", len(data), hashlib.sha256(data).hexdigest()))
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sync_of_recorded_answers(spark, dataset):
    path = tables(dataset)
    rows = sync.sync_sources(spark, path).collect()
    expected = plain_sync(spark, path)
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


class Site:
    """Made-up sources, served from files."""

    listing, api = "https://files.example/pub/d/", "https://api.example/p"

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.runs, self.answers = spark, folder, 0, {}

    def serve(self, files: dict[str, bytes | None], body: str) -> None:
        links = "".join(f'<a href="/pub/d/{name}">{name}</a>' for name in files)
        self.answers = {self.listing: links.encode(), self.api: body.encode()} | {self.listing + n: data for n, data in files.items()}

    def download(self, urls):
        self.runs += 1
        os.makedirs(f"{self.folder}/{self.runs}")
        for url, data in self.answers.items():
            if data is not None:
                with open(f"{self.folder}/{self.runs}/{hashlib.sha256(url.encode()).hexdigest()}", "wb") as f:
                    f.write(data)
        local = urls.distinct().select("url", F.concat(F.lit(f"file://{self.folder}/{self.runs}/"), F.sha2("url", 256)).alias("local"))
        got = fetch_to_table(local.select(F.col("local").alias("url")), "data-team@example.org", f"{self.folder}/{self.runs}/answers")
        return local.join(got.withColumnRenamed("url", "local"), "local").drop("local")


def test_runs_against_a_site(spark, scratch_dir):
    site, root = Site(spark, f"{scratch_dir}/site"), f"{scratch_dir}/landing"
    schema = "source_type string, source_url string, target_path string"
    sources = spark.createDataFrame([("website", site.listing, "in/d "), ("api", site.api, "in/p.json")], schema)

    def run(listed=sources) -> dict[str, bytes]:
        sync.sync_now(spark, listed, root, "data-team@example.org", site.download)
        return landed()

    def landed() -> dict[str, bytes]:
        return {r["path"]: open(r["location"], "rb").read() for r in published_files(spark, root).collect()}

    def lists() -> int:
        return len(os.listdir(f"{root}/lists"))

    site.serve({"a": b"1\n", "b": b""}, '{"x": 1}')
    first = {"in/d/a": b"1\n", "in/d/b": b"", "in/p.json": b'{"x": 1}'}
    assert run() == first
    # Nothing new: no new list. JSON of equal value is no change.
    before = lists()
    site.serve({"a": b"1\n", "b": b""}, '{"x":1.0}')
    assert run() == first and lists() == before
    # One failed download leaves all files of that source, not those of others.
    site.serve({"a": b"2\n", "c": None}, '{"x": 2}')
    with pytest.raises(RuntimeError, match="failed"):
        run()
    assert landed() == first | {"in/p.json": b'{"x": 2}'}
    # A removed file leaves the list; invalid JSON lands nothing; unknown types fail the run after it.
    site.serve({"a": b"2\n"}, "not JSON")
    with pytest.raises(RuntimeError, match="2 sources.*error"):
        run(sources.union(spark.createDataFrame([("ftp", "ftp://files.example/", "in/ftp")], schema)))
    assert landed() == {"in/d/a": b"2\n", "in/p.json": b'{"x": 2}'}
    assert json.loads(landed()["in/p.json"]) == {"x": 2}
