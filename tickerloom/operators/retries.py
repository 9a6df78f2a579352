"""Identify price feed calls that need to be retried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import salted_join, repartition_small_input
from tickerloom.operators.watchlists import normalize_watchlist_entries
from tickerloom.runtime import materialize
from tickerloom.sources.price_feed import parse_range_responses
from tickerloom.sources.responses import TOO_MANY_REQUESTS, get_failure_reason


def price_retry_list(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Return watchlist tickers that were never fetched or whose latest call failed, with the reason.

    ``failed_calls`` counts the failures since the last successful call.
    """
    failure_reason = F.when(
        F.col("http_status") == TOO_MANY_REQUESTS, "rate_limited"
    ).otherwise(get_failure_reason())
    calls = materialize(
        parse_range_responses(repartition_small_input(responses))
        .select(
            "ticker",
            F.struct("fetched_at", "response_id").alias("turn"),
            failure_reason.alias("fault"),
        )
        .distinct()
    )
    last_success = (
        calls.filter("fault IS NULL")
        .groupBy("ticker")
        .agg(F.max("turn").alias("last_good"))
    )
    failures = calls.filter("fault IS NOT NULL")
    failing_tickers = (
        salted_join(failures, last_success, ["ticker"], "left", salt_by=["turn"])
        .filter("last_good IS NULL OR turn > last_good")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("failed_calls"),
            F.max_by("fault", "turn").alias("reason"),
        )
    )
    return (
        normalize_watchlist_entries(watchlist)
        .select("ticker")
        .distinct()
        .join(last_success, "ticker", "left")
        .join(failing_tickers, "ticker", "left")
        .filter("reason IS NOT NULL OR last_good IS NULL")
        .selectExpr(
            "ticker",
            "coalesce(reason, 'never_fetched') AS reason",
            "coalesce(failed_calls, 0) AS failed_calls",
            "last_good.fetched_at AS last_good_at",
        )
    )
