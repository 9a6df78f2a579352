"""Shared helpers for landed feeds: HTTP status checks, JSON parsing and delivery ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.json import CORRUPT_RECORD_COLUMN, parse_json

MIN_ERROR_STATUS = 400
TOO_MANY_REQUESTS = 429

# Sentinel key chosen not to collide with any feed field.
_END_SENTINEL = "_end_7c1f0b9e"
_LONG_NUMBER_PATTERN = r"[0-9][0-9.]{16}"


def is_successful() -> Column:
    """Return whether the request succeeded, or null if no response was received."""
    return F.col("http_status") < MIN_ERROR_STATUS


def with_document(responses: DataFrame, fields: str) -> DataFrame:
    """Parse the JSON body into a ``document`` struct column with the given fields.

    The column is null if the request failed or the body is not a well-formed object. Truncated
    bodies never yield partial results.
    """
    schema = f"{_END_SENTINEL} array<struct<{fields}, {_END_SENTINEL} boolean>>, {CORRUPT_RECORD_COLUMN} string"
    parsed = evaluate_once(
        parse_json(
            F.concat(
                F.lit(f'{{"{_END_SENTINEL}":'), _wrap_body_with_sentinel(), F.lit("}")
            ),
            schema,
        )
    )
    is_well_formed = F.expr(
        f"get(_parsed.{_END_SENTINEL}, 1).{_END_SENTINEL} AND _parsed.{CORRUPT_RECORD_COLUMN} IS NULL"
    )
    document = F.when(is_well_formed, F.get(f"_parsed.{_END_SENTINEL}", 0))
    return responses.select("*", parsed.alias("_parsed")).select(
        *responses.columns, document.alias("document")
    )


def with_variant_document(responses: DataFrame) -> DataFrame:
    """Parse the body into a ``document`` variant, which distinguishes JSON nulls from missing fields.

    Duplicate JSON keys resolve to the last value. Variants only allow them via a session config, set here.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = evaluate_once(F.try_parse_json(_wrap_body_with_sentinel()))
    document = F.try_variant_get("_parsed", "$[0]", "variant")
    has_sentinel = F.try_variant_get("_parsed", f"$[1].{_END_SENTINEL}", "boolean")
    return responses.select("*", parsed.alias("_parsed")).select(
        *responses.columns, F.when(has_sentinel, document).alias("document")
    )


def extract_json_items(field: str) -> Column:
    """Return the objects in a ``document`` array as JSON strings, preserving decimals of up to 38 digits.

    Parsing an object as a string rounds its decimals to doubles, so the rare body containing a
    higher-precision number is parsed again as a variant.
    """
    items = F.col("document")[field]
    variant_items = F.try_variant_get(
        F.try_parse_json("body"), f"$.{field}", "array<variant>"
    )
    reserialized = F.zip_with(
        items,
        variant_items,
        lambda item, value: F.when(item.like("{%"), F.to_json(value)).otherwise(item),
    )
    return F.coalesce(
        F.when(F.col("body").rlike(_LONG_NUMBER_PATTERN), reserialized), items
    )


def _wrap_body_with_sentinel() -> Column:
    """Wrap the body in an array with a sentinel to detect trailing text, which Spark would otherwise ignore."""
    return F.when(
        is_successful(),
        F.concat(F.lit("["), "body", F.lit(f',{{"{_END_SENTINEL}":true}}]')),
    )


def get_failure_reason() -> Column:
    """Return the reason a response has no ``document``, or null if it has one."""
    return (
        F.when(F.isnull("http_status"), "no_answer")
        .when(~is_successful(), "http_error")
        .when(F.isnull("document"), "malformed")
    )


def extract_json_field(payload: Column | str, name: str) -> Column:
    """Extract a JSON field as a string, so that the ids 7 and "7" compare equal."""
    return parse_json(payload, f"`{name}` string")[name]


def delivery(source_id_col: str, item_index: Column | None = None) -> Column:
    """Build the ``delivery`` struct, used to sort records with the same key in fetch order."""
    position = (
        F.col("item_index") if item_index is None else item_index.alias("item_index")
    )
    return F.struct(
        "fetched_at", F.col(source_id_col).alias("source_id"), position
    ).alias("delivery")
