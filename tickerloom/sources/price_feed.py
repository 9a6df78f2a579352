"""Price feed parsing: ``range`` responses contain daily bars, ``prev`` responses a single closing quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import date_of_millis
from tickerloom.functions.text import normalize_symbol
from tickerloom.sources.responses import (
    delivery,
    is_successful,
    with_document,
    with_variant_document,
)

# Maps each measure column to its feed field. The bar timestamp is ``t``, in epoch milliseconds.
MEASURE_FIELDS = {
    "open_price": "o",
    "high_price": "h",
    "low_price": "l",
    "close_price": "c",
    "volume": "v",
    "vwap": "vw",
}

# Fields that may contain a quote's price, in order of precedence.
PRICE_FIELDS = ("c", "p", "price", "last_price", "vw")

_BAR_FIELDS = ", ".join(
    ["t: bigint", *(f"{field}: double" for field in MEASURE_FIELDS.values())]
)


def _get_endpoint_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    return endpoint_responses.withColumn("ticker", normalize_symbol("ticker"))


def parse_range_responses(responses: DataFrame) -> DataFrame:
    """Return ``range`` responses with the ticker normalized and the body parsed into ``document``."""
    return with_document(
        _get_endpoint_responses(responses, "range"),
        f"results array<struct<{_BAR_FIELDS}>>",
    )


def normalize_bar(bar: Column) -> list[Column]:
    """Map a raw bar to the price table's ``trade_date`` and measure columns."""
    measures = [bar[field].alias(name) for name, field in MEASURE_FIELDS.items()]
    return [date_of_millis(bar["t"]).alias("trade_date"), *measures]


def scan_bar_feed(responses: DataFrame) -> DataFrame:
    """Return one row per bar that has a timestamp, including bars from retried requests."""
    request_cols = ["attempt", "fetched_at", "ticker"]
    bar_cols = normalize_bar(F.col("bar"))
    return (
        parse_range_responses(responses)
        .select(
            "response_id",
            *request_cols,
            F.posexplode("document.results").alias("item_index", "bar"),
        )
        .select(
            "response_id",
            "item_index",
            *request_cols,
            *bar_cols,
            delivery("response_id"),
        )
        .filter("trade_date IS NOT NULL")
    )


def scan_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per ``prev`` response, including failures, with its parsed bar and price.

    ``bar`` is the first element of ``results`` if that is a non-empty array. ``latest_price`` is
    taken from ``results`` or the top level of the body, provided the body reports no error.
    """
    body = F.col("document")
    first_result = _get_variant_field(body, "$.results[0]")
    measures = [
        F.try_variant_get(first_result, f"$.{field}", "double").alias(name)
        for name, field in MEASURE_FIELDS.items()
    ]
    bar_millis = F.try_variant_get(first_result, "$.t", "bigint").alias("bar_millis")
    return with_variant_document(_get_endpoint_responses(responses, "prev")).select(
        "response_id",
        "ticker",
        "fetched_at",
        F.coalesce(is_successful(), F.lit(False)).alias("answered"),
        _extract_latest_price(body).alias("latest_price"),
        F.when(first_result.isNotNull(), F.struct(*measures, bar_millis)).alias("bar"),
    )


def _get_variant_field(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def _extract_latest_price(body: Column) -> Column:
    """Extract the first price field present in the quote, even if its value is null."""
    status = F.coalesce(F.try_variant_get(body, "$.status", "string"), F.lit("OK"))
    has_no_results = F.try_variant_get(body, "$.resultsCount", "double").eqNullSafe(0)
    quote = F.coalesce(
        _get_variant_field(body, "$.results[0]"),
        _get_variant_field(body, "$.results"),
        body,
    )
    price = F.coalesce(
        *(_get_variant_field(quote, f"$.{field}") for field in PRICE_FIELDS)
    )
    return F.when((status == "OK") & ~has_no_results, price.try_cast("double"))
