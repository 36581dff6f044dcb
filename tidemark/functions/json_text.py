"""One strict reading of JSON text for every job that takes documents.

Whether a text is JSON is decided by Spark's own parser. Only comparing documents
by the value of their numbers takes Python."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.shipping import ship_package


def canonical(text: str | None) -> str | None:
    """JSON with sorted keys, no spare white space and numbers by value, or
    None if ``text`` is not exactly one JSON value. The last of equal keys
    counts."""

    def number(digits: str) -> dict:
        sign, parts, exponent = Decimal(digits).as_tuple()
        whole = "".join(map(str, parts)).lstrip("0")
        shown = whole.rstrip("0")
        return {"\0number": f"{'-' * sign}{shown}e{exponent + len(whole) - len(shown)}" if shown else "0"}

    def refuse(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(text or "", parse_int=number, parse_float=number, parse_constant=refuse)
        return json.dumps(value, sort_keys=True, separators=(",", ":"))
    except (ValueError, ArithmeticError, RecursionError):
        return None


def canonical_json(spark: SparkSession, text: Column) -> Column:
    """:func:`canonical` of a text column."""
    ship_package(spark)

    @F.pandas_udf("string")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(canonical)

    return read(text)


#: Options of ``from_json`` that accept what the JSON standard does and no more.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "rest"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; false if NULL.

    The parser ignores what follows a value. So the text is put where anything
    after it breaks the whole: as the value of a key, and alone in an array."""
    alone = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "struct<value:string,rest:string>", STRICT)
    listed = F.from_json(F.concat(F.lit('{"value":['), text, F.lit("]}")), "struct<value:array<string>,rest:string>", STRICT)
    one = alone["rest"].isNull() & listed["rest"].isNull() & (F.size(listed["value"]) == 1)
    return F.coalesce(one, F.lit(False))


def is_json_object(text: Column) -> Column:
    return is_json(text) & text.rlike(r"^[ \t\r\n]*+\{")


def value_of(text: Column, key: str) -> Column:
    """The JSON text of a top-level ``key``, NULL if it is missing. The last of
    equal keys counts."""
    name = key.replace("`", "``")
    plain = F.from_json(text, f"struct<`{name}`:string>", STRICT)[key]
    # Strings come without their quotes and null as NULL, unless read as a variant.
    value = F.from_json(text, f"struct<`{name}`:variant>", STRICT)[key]
    return F.when(F.schema_of_variant(value).isin("STRING", "VOID"), F.to_json(value)).otherwise(plain)
