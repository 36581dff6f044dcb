"""Duplicate removal against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

from tests.oracle import duckdb_rows
from tidemark.llm import exact_dedup, line_dedup, near_dedup, suffix_dedup
from tidemark.llm.groups import components

DOCS = "doc_id long, text string, lang string, keep_id string, n string"
SYLLABLES = ["the ", "on", "er ", "an", "th", "ing ", "é "]


def made_up_docs(seed: int, n: int = 60) -> list[tuple]:
    """Texts that share passages, with nulls, empty texts and copies."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices(SYLLABLES, k=rng.randint(10, 70))) for _ in range(6)]
    texts = [
        "".join(rng.choice(passages)[rng.randint(0, 20) :] if rng.random() < 0.5 else "".join(rng.choices(SYLLABLES, k=15)) for _ in range(rng.randint(1, 6)))
        for _ in range(n - 6)
    ] + [None, "", " \t\n", "x" * 70_000, "x" * 60, None]
    texts[5], texts[9] = texts[3], texts[3] and texts[3].replace(" ", " \n")
    return [(i * 3 - 20, t, None, "own column", "n") for i, t in enumerate(texts)]


def test_exact_groups(spark):
    rows = made_up_docs(1)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(spark.createDataFrame(rows, DOCS), salts=3).collect()}
    assert len(got) == len(rows)
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_stage_keeps_one_row_and_all_columns(spark):
    rows = [*made_up_docs(2), *made_up_docs(2)[:7], (None, "only here", "en", "", ""), (None, "only here", "en", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, *_ in rows})
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_exact_sql(spark, sf0001):
    _, expected = duckdb_rows(sf0001, exact_dedup.EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{sf0001}/documents.parquet'"))
    assert sorted(map(tuple, exact_dedup.exact_duplicates(spark, sf0001).collect())) == sorted(expected)


def test_repeated_strings_are_removed(spark):
    rows = made_up_docs(3)
    first: dict[bytes, int] = {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        for s in range(len(data) - 49):
            first.setdefault(data[s : s + 50], i)
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first[data[s : s + 50]] < i:
                gone[s : s + 50] = b"\x01" * 50
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), sum(gone), runs)


def test_repeated_strings_of_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert suffix_dedup.remove_repeats(spark.createDataFrame([(None, None, None, "", "")], DOCS)).count() == 1


def test_suffix_family_levels_halve():
    import numpy as np

    family = suffix_dedup.SuffixFamily()
    for batch in range(20):
        strings = np.arange(batch * 100, batch * 100 + 150, dtype=np.uint64)
        found = family.add(strings, np.full(150, batch))
        assert found.sum() == (50 if batch else 0)
    sizes = [len(x) for x in family.levels]
    assert sum(sizes) == 2050 and all(a > b for a, b in zip(sizes, sizes[1:]))


def test_repeated_lines(spark):
    rows = [
        (1, "a\nb\nc\nd", None, "", ""), (2, "x\nb\nc\ny", None, "", ""), (3, "c\nb\na", None, "", ""),
        (4, "q\na\nb\nc\nd\nq\na", None, "", ""), (5, "e\nf\ne\nf", None, "", ""), (6, None, None, "", ""),
        (7, "\n\n", None, "", ""), (8, "\n\n", None, "", ""), (9, "b", None, "", ""),
    ]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {
        1: ("a\nb\nc\nd", 0), 2: ("x\ny", 2), 3: ("c\nb\na", 0), 4: ("q", 6), 5: ("e\nf", 2),
        6: ("", 0), 7: ("\n\n", 0), 8: ("\n\n", 0), 9: ("b", 0),
    }


def test_repeated_lines_by_brute_force(spark):
    rng = random.Random(12)
    lines = ["a", "b ", "\tb", "c\r", "", " ", "d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    texts += ["\n".join(f"{i % 50_000} x" for i in range(start, start + 200_000)) for start in (0, 100)]
    seen, expected = set(), []
    for text in texts:
        found = [x.strip(" \t\r\x0b\x0c") for x in text.split("\n")]
        gone = set()
        for i, pair in enumerate(zip(found, found[1:])):
            if pair in seen and any(pair):
                gone |= {i, i + 1}
            seen.add(pair)
        expected.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    docs = spark.createDataFrame([(i, t, None, "", "") for i, t in enumerate(texts)], DOCS)
    assert [r["text"] for r in line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()] == expected


def test_a_long_line_is_a_run_of_its_own(spark):
    long = "This line is long enough to be a passage of its own in any text."
    rows = [(i, t, None, "", "") for i, t in enumerate([f"a\n{long}\nb", f"c\n {long}\nd", long, f"{long}\ne\n{long}", "short", "short"])]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: (f"a\n{long}\nb", 0), 1: ("c\nd", 1), 2: ("", 1), 3: ("e", 2), 4: ("short", 0), 5: ("short", 0)}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_near_duplicate_classes(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        base = [rng.choice(["on", "the", "er"]) + str(rng.randrange(400)) for _ in range(rng.randint(60, 300))]
        texts += [" ".join(edited(rng, base, k)) for k in (0, 0, 1, 2, 3, len(base) // 25, len(base) // 8)]
    texts += [None, "", "two words", "Two  words!", "the " * 3000, "the " * 2950, "the " * 100]
    rows = [(i, t, None, "", "") for i, t in enumerate(texts)]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(texts):
        for j in range(i):
            if near_dedup.similarity(a or "", texts[j] or "") >= near_dedup.SIMILARITY:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_copies_of_one_text_that_differ_among_themselves(spark):
    rng = random.Random(8)
    base = [str(rng.randrange(10**6)) for _ in range(240)]
    texts = [" ".join(base)] + [" ".join(edited(rng, base, 5)) for _ in range(600)]
    assert near_dedup.similarity(texts[1], texts[2]) < near_dedup.SIMILARITY
    assert all(near_dedup.similarity(texts[0], t) >= near_dedup.SIMILARITY for t in texts)
    # In the first class that text has the smallest id, in the second one in the middle.
    other = [t.replace("1", "one") for t in texts]
    rows = [(i, t, None, "", "") for i, t in enumerate(texts)] + [(1000 + (i + 300) % 601, t, None, "", "") for i, t in enumerate(other)]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 1202 and all(r["class_id"] == r["doc_id"] // 1000 * 1000 for r in got)


def test_bitmaps_leave_out_no_link():
    import numpy as np

    rng = random.Random(9)
    texts = []
    for size in (1, 5, 20, 36, 37, 68, 69, 132, 260):
        base = [str(rng.randrange(10**6)) for _ in range(size)]
        texts += [" ".join(edited(rng, base, k // 3)[: max(1, size - k)]) for k in range(6)]
    hashes = [near_dedup.labelled_shingles([t])[0] for t in texts]
    found = {
        frozenset((int(i), int(j)))
        for i, others in near_dedup.possible_links(np.array([len(h) for h in hashes]), [near_dedup.bitmap(h) for h in hashes]) for j in others
    }
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if near_dedup.similarity(texts[i], texts[j]) >= near_dedup.SIMILARITY]
    assert len(pairs) > 40 and all(frozenset(p) in found for p in pairs)


def test_similarity_heeds_order():
    rng = random.Random(6)
    words = [str(rng.randrange(10**6)) for _ in range(200)]
    swapped = words[100:] + words[:100]
    assert near_dedup.similarity(" ".join(words), " ".join(swapped)) < near_dedup.SIMILARITY
    assert near_dedup.similarity(" ".join(words), " ".join(edited(rng, words, 2))) >= near_dedup.SIMILARITY


def test_near_duplicates_of_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_dedup.near_duplicate_classes(empty).count() == 0
    odd = spark.createDataFrame([(None, "some text", None, "", ""), (None, "some text", None, "", "")], DOCS)
    assert near_dedup.drop_near_duplicates(odd).count() == 2


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 7000), (7000, 50), (3, 3)], "a long, b long")
    got = {r["id"]: r["class_id"] for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 50, 7000: 50, 50: 50}
