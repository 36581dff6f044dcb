"""Whole-document JSON sources: one raw row per document, the top-level
values kept as JSON text, documents that are not JSON objects kept aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_text import is_json_object, value_of


def document_fields(docs: DataFrame, keys: Sequence[str], body: str = "body") -> DataFrame:
    """Add one column per top-level key holding its value as JSON text
    (NULL when the key is missing) and ``corrupt_record`` holding the body
    when it is not a JSON object."""
    text = F.col(body)
    is_object = is_json_object(text)
    cols = [F.when(is_object, value_of(text, k)).alias(k) for k in keys]
    return docs.select(*docs.columns, *cols, F.when(~is_object, text).alias("corrupt_record"))
