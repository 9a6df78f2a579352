"""Strict JSON parsing with explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "_corrupt"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON using ``from_json`` with Spark's non-standard syntax extensions disabled.

    If the schema has a string field named by ``CORRUPT_RECORD_COLUMN``, it captures input that is
    malformed or does not match the schema.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)
