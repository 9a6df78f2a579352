"""Jobs that process a log of price requests and record the rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import price_requests
from tickerloom.operators.requests import rejected_requests
from tickerloom.runtime import materialize
from tickerloom.schemas import REJECTED_REQUESTS
from tickerloom.sources.lake import Lake


def answer_summary_requests(
    lake: Lake, requests: DataFrame, prices: DataFrame
) -> DataFrame:
    """Store and return each request's price summary, with its ``bars`` in date order."""
    periods = _save_rejections(
        lake, price_requests.resolve_trailing_periods(requests), "price_summary"
    )
    summaries = price_requests.price_summary(periods, prices)
    return lake.table_for(summaries, "price_summaries", key=["request_id"]).replace(
        summaries
    )


def answer_range_requests(
    lake: Lake, requests: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the price bars in each valid request's date range."""
    periods = _save_rejections(
        lake, price_requests.resolve_explicit_periods(requests), "price_range"
    )
    return price_requests.explode_period_bars(periods, prices)


def _save_rejections(lake: Lake, periods: DataFrame, operation: str) -> DataFrame:
    periods = materialize(periods)
    rejections = rejected_requests(periods, operation, "ticker", F.col("reason"))
    lake.table(REJECTED_REQUESTS).merge(rejections)
    return periods
