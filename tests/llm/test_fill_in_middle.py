"""Fill-in-the-middle texts against a plain version, on made-up documents."""

from __future__ import annotations

import hashlib
import re

from tidemark.llm import fill_in_middle as fim

DOCS = "doc_id long, text string, output string, n string"
TEXTS = [
    None, "", "\n", "one line", "a\nb\n\nc", "\r\n\r\n", "é\n𝄞 ü\n" * 40, "holds <S> itself\nand more\n",
    "x" * 200_000 + "\n" + "y\n" * 90_000, "<P", ">\n<\n", "a\nb\n\nc",
]


def plain(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_and_what_they_restore(spark):
    rows = [(i, t, "own column", None) for i, t in enumerate(TEXTS * 3)] + [(None, "no\nid\n", "", ""), (3, "id\nagain", "", ""), (3, "id\nagain", "", "")]
    got = fim.fill_in_middle(spark.createDataFrame(rows, DOCS)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        *facts, output = plain(doc_id, text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text or "")]
        expected.append((doc_id, *facts, *digests, output))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}


def test_rate_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n", "", "") for i in range(200)], DOCS)
    forms = [r["form"] for r in fim.fill_in_middle(docs, rate=30, suffix_first=0, with_text=False).collect()]
    assert set(forms) == {"plain", "psm"} and 30 < forms.count("psm") < 90
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_pieces_are_whole_lines():
    text = "word " * 30_000 + "\n" + "line\n" * 40_000
    found = list(fim.pieces(text))
    assert "".join(found) == text and max(map(len, found)) <= fim.PIECE_CHARS
    assert all(piece.endswith("\n") for piece in found[20:])
