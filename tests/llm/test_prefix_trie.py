"""The tree of shared beginnings against one built in plain Python. The
conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidemark.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, share string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *totals[n],
            hashlib.sha256(",".join(str(c) for c in members[n] if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n in members
    )


def collected(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


def test_random_conversations(spark):
    rng = random.Random(3)
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é ü"), ("user", "hi:hi")]
    conversations: dict[int, list] = {}
    for c in range(2, 90):
        start = rng.choice(list(conversations.values()))[: rng.randint(0, 30)] if conversations else []
        conversations[c] = start + rng.choices(said, k=rng.choice([0, 1, 1, 2, 5, 8, 19]))
    rows = [(c, t, role or None, text or None, "own column", "") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert collected(prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "", ""), (1, 0, None, None, "", ""), (None, 0, "user", "nobody's", "", ""), (2, 5, "user", "first", "", ""),
            (3, 1, "user", "b", "", ""), (3, 1, "user", "a", "", ""), (4, 1, "user", "a", "", ""), (4, 1, "user", "b", "", "")]
    got = collected(prefix_trie(spark.createDataFrame(rows, TURNS)))
    both = [("user", "a"), ("user", "b")]
    options = [plain_trie({1: [("user", "first"), ("", "")], 2: [("user", "first")], 3: x, 4: x}) for x in (both, both[::-1])]
    assert got in options
    empty = spark.createDataFrame([], TURNS)
    assert collected(prefix_trie(empty)) == []
    assert collected(prefix_trie(empty, spark.createDataFrame([(7,), (None,)], "conv_id long"))) == plain_trie({7: []})
