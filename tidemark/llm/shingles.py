"""Word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Every word, with the shingle it starts.
_SHINGLE = rf"(?=([^ ]++(?: [^ ]++){{{SHINGLE_WORDS - 1}}}))[^ ]++"


def word_line(text: Column) -> Column:
    """Lower-case runs of letters and digits with one space between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]++", " "))


def shingles(line: str) -> Column:
    """The shingles of a column that holds :func:`word_line`, in text order.
    A text of one to four words has one, all its words; an empty text none."""
    found = F.regexp_extract_all(line, F.lit(_SHINGLE), F.lit(1))
    short = F.when(F.col(line) == "", F.array().cast("array<string>")).otherwise(F.array(line))
    return F.when(F.regexp_like(line, F.lit(rf"^(?:[^ ]++ ){{{SHINGLE_WORDS - 1}}}")), found).otherwise(short)
