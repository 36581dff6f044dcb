"""Score texts for abuse with a misspelling-tolerant lexicon.

The lexicon is learned from labelled documents: a term is a word, or a stem
that many words begin with, which occurs almost only in texts marked as toxic.
Terms form a trie, and a Levenshtein automaton that walks it with a word finds
terms up to one edit away. How much such a near match counts is learned for each
term: less where ordinary words are spelled almost like it.

Each occurrence is weighed by the words around it: between two quotation marks of
one line, or next to words that report speech, it counts less. The score is the chance that
at least one occurrence is abuse. Null and empty texts score as texts without
any term, just above 0."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.steps import broadcast_if_small, settled
from tidemark.shipping import ship_package

#: Texts with at least this score are toxic.
THRESHOLD = 0.7
#: Labelled rows that the lexicon is learned from, about; taken by a hash of the id.
FIT_ROWS = 20_000
#: Shortest and longest stem, and the toxic texts that must have a term.
STEMS, SUPPORT = (4, 8), 8
#: Share of a term's texts that must be toxic.
PURITY = 0.9
#: Terms shorter than this must be spelled right.
FUZZY_LENGTH = 5
#: Weight of a near match that no labelled text shows, and the texts it counts for.
NEAR, NEAR_TEXTS = 0.75, 2
#: Weight of an occurrence that is quoted or reported.
QUOTED = 0.4
#: Words about speech that mark a report instead of an attack.
REPORTING = frozenset(
    "said says called calling wrote word term quote quoted sagte nannte wort zitat dit disait appelle mot dijo llamó palabra".split()
)
END = "$"
NO_TERM = 0.01
_WORD = re.compile(r"\w+")
_WORD_OR_MARK = re.compile(r'\w+|["\n]')
_QUOTES = str.maketrans("“”„«»‟", '""""""')


def trie_of(terms: Iterable[str]) -> dict:
    """Nested dicts by letter; a node that ends a term holds it under ''."""
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return root


def parts_of(terms: Iterable[str]) -> tuple[set[str], set[str]]:
    """Letters 1 and 2 of all terms, and letters 4 to 6 of those that may be
    misspelled, end marks included. One edit leaves one of the two whole."""
    return {t[:2] for t in terms}, {t[3:6] for t in terms if len(t.rstrip(END)) >= FUZZY_LENGTH}


def may_match(parts: tuple[set[str], set[str]], word: str) -> bool:
    """False for most words that are more than one edit from all terms."""
    starts, middles = parts
    word += END
    # Stems of five letters have only two in the middle.
    return (
        word[:2] in starts or word[3:6] in middles or word[2:5] in middles or word[4:7] in middles
        or word[3:5] in middles or word[2:4] in middles or word[4:6] in middles
    )


def nearest_term(trie: dict, word: str) -> tuple[str, int] | None:
    """The term that ``word`` spells with the fewest edits, at most one, and
    that number. Two neighbouring letters that changed places are one edit.
    Terms without an end mark match the start of a word."""
    word += END
    best: tuple[str, int] | None = None
    # A state is a trie node, the letters of the word read so far and the edits spent.
    states = [(trie, 0, 0)]
    seen = set()
    while states:
        node, at, edits = states.pop()
        if (id(node), at, edits) in seen or best and edits > best[1]:
            continue
        seen.add((id(node), at, edits))
        term = node.get("")
        if term is not None and (not edits or len(term.rstrip(END)) >= FUZZY_LENGTH):
            # Of several terms as near, the first by letters counts.
            best = min(best, (term, edits), key=lambda b: (b[1], b[0])) if best else (term, edits)
            if not edits:
                return best
        letter = word[at] if at < len(word) else ""
        if letter and letter in node:
            states.append((node[letter], at + 1, edits))
        if not edits:
            if letter and letter != END:
                states.append((node, at + 1, 1))
                after = word[at + 1]
                if after != END and letter in node.get(after, ()):
                    states.append((node[after][letter], at + 2, 1))
            for other, below in node.items():
                if other and other != END:
                    states.append((below, at, 1))
                    if letter and letter != END:
                        states.append((below, at + 1, 1))
    return best


def words_and_quotes(text: str) -> tuple[list[str], set[int]]:
    """The words of ``text``, and which of them stand between quotation marks."""
    words: list[str] = []
    quoted: set[int] = set()
    opened = None
    for token in _WORD_OR_MARK.findall(text.translate(_QUOTES)):
        if token == "\n":
            opened = None
        elif token != '"':
            words.append(token)
        elif opened is None:
            opened = len(words)
        else:
            quoted.update(range(opened, len(words)))
            opened = None
    return words, quoted


@dataclass
class ToxicityModel:
    """``terms`` with their share of toxic texts; ``near``, that share for words
    one edit away from a term, where it was learned."""

    terms: dict[str, float]
    near: dict[str, float] = field(default_factory=dict)
    _trie: dict | None = None
    _parts: tuple | None = None
    _known: dict = field(default_factory=dict)

    def __getstate__(self):
        return {"terms": self.terms, "near": self.near, "_trie": None, "_parts": None, "_known": {}}

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that a word spells, and the edits."""
        if word in self._known:
            return self._known[word]
        if self._trie is None:
            self._trie, self._parts = trie_of(self.terms), parts_of(self.terms)
        if len(self._known) > 500_000:
            self._known.clear()
        self._known[word] = found = nearest_term(self._trie, word) if may_match(self._parts, word) else None
        return found

    def weight(self, term: str, edits: int) -> float:
        return self.terms[term] * (self.near.get(term, NEAR) if edits else 1.0)

    def near_terms(self, text: str | None) -> list[str]:
        """The terms that a text only has misspelled; none if it has others too."""
        found = {m for w in set(_WORD.findall((text or "").lower())) if (m := self.match(w))}
        return sorted({term for term, _ in found}) if all(edits for _, edits in found) else []

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        hits = {w: self.weight(*m) for w in set(_WORD.findall(text)) if (m := self.match(w))}
        if not hits:
            return NO_TERM
        words, quoted = words_and_quotes(text)
        innocent = 1 - NO_TERM
        for i, word in enumerate(words):
            if (weight := hits.get(word)) is not None:
                reported = i in quoted or not REPORTING.isdisjoint(words[max(0, i - 4) : i + 3])
                innocent *= 1 - weight * (QUOTED if reported else 1.0)
        return 1 - innocent


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def choose_terms(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Terms from ``counts`` of texts and toxic texts by stem. A stem that one
    longer stem accounts for gives way to it, down to the whole word."""
    pure = {s: c for s, c in counts.items() if c[1] >= SUPPORT and c[1] / c[0] >= PURITY}
    longer: dict[str, int] = {}
    for stem, (_, toxic) in pure.items():
        for n in range(STEMS[0], len(stem)):
            longer[stem[:n]] = max(longer.get(stem[:n], 0), toxic)
    own = {s: c for s, c in pure.items() if longer.get(s, 0) < PURITY * c[1]}
    first = {s for s in own if not any(s[:n] in own for n in range(1, len(s)))}
    return {s: (own[s][1] + 0.5) / (own[s][0] + 1) for s in sorted(first)}


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) outside the held-out third."""
    labelled = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, rows / max(1, labelled.count()))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = settled(docs.select("doc_id", "text").join(broadcast_if_small(drawn), "doc_id").select("text", "toxic"))
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}_]+"))
    stems = F.flatten(
        F.transform(
            "words",
            lambda w: F.when(
                F.length(w) >= STEMS[0],
                F.array_append(
                    F.transform(
                        F.sequence(F.lit(STEMS[0]), F.least(F.length(w), F.lit(STEMS[1]))), lambda n: F.substring(w, F.lit(1), n)
                    ),
                    F.concat(w, F.lit(END)),
                ),
            ).otherwise(F.array(F.concat(w, F.lit(END)))),
        )
    )
    counts = (
        texts.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.array_distinct(stems)).alias("stem"))
        .groupBy("stem")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= SUPPORT) & (F.col("toxic") >= F.col("n") * PURITY) & (F.col("stem") != END))
    )
    model = ToxicityModel(choose_terms({r["stem"]: (r["n"], r["toxic"]) for r in counts.collect()}))

    @F.pandas_udf("array<string>")
    def near_terms(text: pd.Series) -> pd.Series:
        return text.map(model.near_terms)

    near = texts.select("toxic", F.explode(near_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    shares = {r["term"]: (r["toxic"] + NEAR * NEAR_TEXTS) / (r["n"] + NEAR_TEXTS) for r in near.collect()}
    return ToxicityModel(model.terms, shares)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted."""
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    return docs.filter(toxicity_score(model) < THRESHOLD)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones."""
    ship_package(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
