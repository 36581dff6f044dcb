"""SimHash components against all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tidemark.llm import simhash

DOCS = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(prints):
        if start in found:
            continue
        found[start], todo = start, [start]
        while todo:
            x = todo.pop()
            for y in prints:
                if y not in found and (prints[x] ^ prints[y]).bit_count() <= 4:
                    found[y] = start
                    todo.append(y)
    return found


def test_documents(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("On", "é", "x y", "İ", "ta") for b in ("", "er", "ß", ".")]
    texts = [None, "", " \t\n", "one", "One", "two words", "ONE two\x0bthree four", "one two three\r\nfour", "long " * 100_000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 400))
        texts.append(" ".join(base))
        for _ in range(3):
            base = [*base]
            base[rng.randrange(len(base))] = "changed"
            texts.append("  ".join(base))
    rows = [(i, t, "own column", "") for i, t in enumerate(texts)]
    got = simhash.linked_documents(spark.createDataFrame([*rows, rows[5], (None, "one", "", ""), (None, "alone here", "", "")], DOCS)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    expected = plain_components(prints)
    assert len(got) == len(rows) + 3
    for r in got:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", expected[r["doc_id"]])
    assert {r["component_id"] for r in got if r["doc_id"] is None} == {3, None}
    assert len(set(expected.values())) < len(rows) - 12
    assert simhash.linked_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_large_buckets_are_cut_again(spark):
    """Chains of fingerprints that differ in one to five bits, so that some are
    connected only through others."""
    rng = random.Random(6)
    prints = {0, 2**64 - 1}
    for _ in range(20):
        x = rng.getrandbits(64)
        for _ in range(20):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << bit
            prints.add(x)
    ids = dict(enumerate(sorted(prints)))
    signed = {x - (x >> 63 << 64): i for i, x in ids.items()}
    rows = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    expected = plain_components(ids)
    for most in (3, 10_000):
        links = [(signed[r["a"]], signed[r["b"]]) for r in simhash.close_pairs(rows, most).collect()]
        assert all((ids[a] ^ ids[b]).bit_count() <= 4 for a, b in links)
        groups = {i: {i} for i in ids}
        for a, b in links:
            if groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for i in groups[b]:
                    groups[i] = groups[a]
        assert {i: min(groups[i]) for i in ids} == expected


def test_many_near_copies_give_few_links():
    near = np.array([(1 << a) ^ (1 << b) for a in range(30) for b in range(a)], np.int64)
    a, b = simhash.spanning_links(near)
    assert len(a) == len(near) - 1 and set(a) | set(b) == set(near)
