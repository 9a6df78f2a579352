"""Streaming jobs for price responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.keyed import get_rows_to_upsert
from tickerloom.operators.watchlists import filter_watched_tickers
from tickerloom.schemas import DELIVERY_TYPE, TableSpec
from tickerloom.sources.lake import Table
from tickerloom.sources.price_feed import scan_bar_feed, scan_quotes
from tickerloom.streaming.runner import StreamRun

LATEST_PRICES = TableSpec(
    "latest_prices",
    {
        "ticker": "string",
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "latest_price": "double",
    },
    key=("ticker",),
    required=("latest_price",),
)


def stream_bars(
    responses: DataFrame, watchlist: Table, prices: Table, config: StreamRun
) -> StreamingQuery:
    """Upsert the bars of watched tickers.

    Each row records its source ``delivery``, so a late response cannot overwrite a newer correction.
    """
    prices = prices.with_columns(delivery=DELIVERY_TYPE)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bars = scan_bar_feed(filter_watched_tickers(batch_df, watchlist.read()))
        latest = get_rows_to_upsert(
            bars, prices.read(), prices.spec.key, ["delivery"], "last"
        )
        prices.merge(latest.withColumnRenamed("fetched_at", "updated_at"))

    return config.start(responses, process_batch, prices)


def stream_quotes(
    responses: DataFrame, latest_prices: Table, config: StreamRun
) -> StreamingQuery:
    """Upsert the latest price for each ticker. Spark's state store holds one row per ticker."""
    latest = (
        scan_quotes(responses)
        .filter("latest_price IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.max(F.struct("fetched_at", "response_id", "latest_price")).alias("quote")
        )
        .select("ticker", "quote.*")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_prices.merge(batch_df)

    return config.start(latest, process_batch, latest_prices, mode="update")
