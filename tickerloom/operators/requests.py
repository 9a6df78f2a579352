"""Helpers for reading the user request log, and reports on the requested symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.functions.text import is_ticker, normalize_symbol, strip

REQUEST_ORDER = ("requested_at", "request_id")

# 2^12 registers give a standard error of about 1.6 percent; small counts are exact.
_SKETCH_PRECISION = 12


def deduplicate_requests(
    requests: DataFrame, operations: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return distinct rows of ``request_id`` and ``columns`` for the given operations."""
    matching_requests = requests.filter(F.col("operation").isin(*operations))
    return matching_requests.select("request_id", *columns).distinct()


def requested_ticker() -> Column:
    return normalize_symbol("symbol").alias("ticker")


def rejected_requests(
    validated_requests: DataFrame, operation: str, symbol_col: str, reason: Column
) -> DataFrame:
    """Return requests with a non-null ``reason``, in the schema of the rejected requests table."""
    return validated_requests.filter(reason.isNotNull()).select(
        "request_id",
        F.lit(operation).alias("operation"),
        F.col(symbol_col).alias("symbol"),
        reason.alias("reason"),
    )


def validate_symbols(requests: DataFrame) -> DataFrame:
    """Return each normalized requested symbol with a ticker validity flag and its request count.

    Only news sync requests can contain multiple symbols, as a comma-separated list.
    """
    is_list = F.col("operation") == "news_sync"
    symbols = F.when(is_list, F.split("symbol", ",")).otherwise(F.array("symbol"))
    return (
        requests.select("request_id", F.explode(symbols).alias("symbol"))
        .groupBy(normalize_symbol("symbol").alias("symbol"))
        .agg(F.count_distinct("request_id").alias("request_count"))
        .filter("symbol != ''")
        .select("symbol", is_ticker("symbol").alias("is_valid"), "request_count")
    )


def estimate_users_per_ticker(requests: DataFrame) -> DataFrame:
    """Estimate the distinct users requesting each ticker, per UTC day and overall (period 'all').

    Each day has a HyperLogLog sketch of bounded size, and the overall estimate comes from their
    union, so raw user values are never shuffled and the log is scanned once.
    """
    ticker_requests = (
        requests.filter("operation != 'news_sync'")
        .select(requested_ticker(), strip("email").alias("user"), "requested_at")
        .filter("ticker != '' AND `user` != ''")
    )
    daily_sketches = ticker_requests.groupBy(
        "ticker", utc_date("requested_at").alias("day")
    ).agg(F.hll_sketch_agg("user", _SKETCH_PRECISION).alias("sketch"))
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        daily_sketches.select("ticker", periods.alias("period"), "sketch")
        .groupBy("ticker", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("user_estimate"))
    )
