"""Text cleaning and typing expressions.

Landed files are tab-separated text padded with spaces. Cleaning strips
plain spaces (U+0020) only: tabs and no-break spaces are data, and a blank
field becomes the empty string rather than NULL. Numbers are typed only when
the whole trimmed text is a number; anything else (``-``, ``(NA)``, ``n/a``,
blanks) becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for the two numeric types of the cleaned tables.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; other blanks stay."""
    return F.trim(_col(c))


def strict_int(c: Column | str) -> Column:
    """Trimmed text as int when it is an optional sign and digits in int range."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """Trimmed text as double when it is a decimal or scientific number."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def table_name_of(c: Column | str) -> Column:
    """Raw table name of a landed file: lower-cased, every '.' as '_'."""
    return F.replace(F.lower(_col(c)), F.lit("."), F.lit("_"))
