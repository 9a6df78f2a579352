"""Jobs that process user requests end to end, fetching feed data for the requested tickers.

Each ticker is fetched once per run, regardless of how often it is requested or whether it is on a watchlist.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import timestamp_literal
from tickerloom.functions.text import is_ticker, normalize_symbol
from tickerloom.operators import watchlist_edits as edits
from tickerloom.operators.keyed import dedupe_by_key, filter_new_rows
from tickerloom.operators.news import NEWS_PER_TICKER
from tickerloom.operators.partitioning import filter_by_keys, lookup_join
from tickerloom.operators.requests import REQUEST_ORDER, deduplicate_requests
from tickerloom.operators.watchlists import with_display_price
from tickerloom.plans.fetching import build_feed_requests, fetch_feeds
from tickerloom.runtime import materialize
from tickerloom.schemas import NEWS, WATCHLIST
from tickerloom.sources.http import FEED_POLICY, Clock, Fetcher
from tickerloom.sources.lake import Lake
from tickerloom.sources.news_feed import scan_articles_with_id, to_news_rows
from tickerloom.sources.price_feed import scan_quotes
from tickerloom.sources.responses import with_document

# Tickers to use when a news sync request specifies none.
DEFAULT_TICKERS = ("AAPL", "MSFT", "GOOGL", "AMZN", "TSLA")


@dataclass(frozen=True)
class FeedClient:
    """Client for the market data API.

    Attributes:
        fetcher_inputs: Additional columns required by the fetcher, with at most one row per ``ticker``.
    """

    base_url: str
    fetcher: Fetcher
    calls_per_minute: float = FEED_POLICY.calls_per_minute
    clock: Clock = time
    fetcher_inputs: DataFrame | None = None

    def call_once(self, lake: Lake, requests: DataFrame) -> DataFrame:
        """Send the requests and store the responses, without retries because users are waiting."""
        if self.fetcher_inputs is not None:
            requests = requests.join(self.fetcher_inputs, "ticker", "left")
        policy = replace(FEED_POLICY, tries=1, calls_per_minute=self.calls_per_minute)
        return fetch_feeds(lake, requests, self.fetcher, policy, self.clock)


def quote_and_add_symbols(
    lake: Lake, requests: DataFrame, client: FeedClient, now: datetime
) -> DataFrame:
    """Fetch quotes for symbols added on the web and upsert the priced entries as if applied sequentially.

    Returns each request with the quote's ``http_status`` and a ``status`` of 'invalid', 'unknown',
    'no_price', 'added' or 'refreshed'. The last two include the final state of the watchlist entry.
    """
    watchlist = lake.table(WATCHLIST)
    additions = materialize(edits.normalize_web_additions(requests))
    quote_requests = build_feed_requests(
        additions.filter("is_valid"), client.base_url, now.date(), endpoints=["prev"]
    )
    responses = client.call_once(lake, quote_requests)
    prices = scan_quotes(responses).select("ticker", "answered", "latest_price")
    quotes = materialize(
        responses.select("ticker", "http_status").join(prices, "ticker")
    )
    keyed_additions = additions.drop("latest_price").withColumn(
        "ticker", F.expr("IF(is_valid, symbol, NULL)")
    )
    resolved_additions = materialize(
        lookup_join(keyed_additions, quotes, ["ticker"], "left", salt_by=["request_id"])
        .withColumn("quote", F.struct("answered", "latest_price"))
        .withColumn("status", edits.status_from_quote())
    )

    accepted = edits.build_web_addition_edits(resolved_additions)
    earliest, latest = (
        dedupe_by_key(accepted, edits.PAIR_KEY, REQUEST_ORDER, keep)
        for keep in ("first", "last")
    )
    inserts = filter_new_rows(earliest, watchlist.read(), edits.PAIR_KEY).selectExpr(
        "request_id", "true AS is_new"
    )
    upserted = with_display_price(
        watchlist.merge(latest.withColumnRenamed("requested_at", "updated_at"))
    )
    outcomes = resolved_additions.drop("latest_price").join(
        inserts, "request_id", "left"
    )
    entries = upserted.withColumn("status", F.lit("success"))
    return lookup_join(
        outcomes, entries, [*edits.PAIR_KEY, "status"], "left", salt_by=["request_id"]
    ).selectExpr(
        "request_id",
        *edits.PAIR_KEY,
        "http_status",
        "CASE WHEN is_new THEN 'added' WHEN status = 'success' THEN 'refreshed' ELSE status END AS status",
        "latest_price",
        "updated_at",
    )


def sync_requested_news(
    lake: Lake,
    requests: DataFrame,
    client: FeedClient,
    now: datetime,
    *,
    default_tickers: Sequence[str] = DEFAULT_TICKERS,
    articles_per_call: int = NEWS_PER_TICKER,
) -> DataFrame:
    """Fetch news for the requested tickers and upsert it as if the sync requests ran sequentially.

    An article returned for several tickers is stored under the one requested last. Returns each request
    with its ``tickers`` and their counts of delivered articles, failed API calls and stored articles.
    """
    raw_symbols = F.split(
        F.coalesce(F.nullif("symbol", F.lit("")), F.lit(",".join(default_tickers))), ","
    )
    tickers = F.array_remove(F.transform(raw_symbols, normalize_symbol), "").alias(
        "tickers"
    )
    sync_requests = materialize(
        deduplicate_requests(requests, ["news_sync"], "requested_at", tickers)
    )
    mentions = sync_requests.select(
        *REQUEST_ORDER, F.posexplode("tickers").alias("place", "ticker")
    ).filter(is_ticker("ticker"))
    last_mentions = materialize(
        mentions.groupBy("ticker").agg(
            F.max(F.struct(*REQUEST_ORDER, "place")).alias("last_mention")
        )
    )

    symbols = last_mentions.selectExpr("ticker AS symbol")
    options = {"articles_per_call": articles_per_call}
    responses = client.call_once(
        lake,
        build_feed_requests(
            symbols, client.base_url, now.date(), endpoints=["news"], **options
        ),
    )
    articles = scan_articles_with_id(responses).join(last_mentions, "ticker")
    news = lake.table(NEWS)
    news.merge(
        to_news_rows(
            dedupe_by_key(articles, ["id"], ["last_mention", "item_index"], "last"),
            timestamp_literal(now),
        )
    )

    fetch_counts = with_document(
        responses, "results array<struct<id: string>>"
    ).selectExpr(
        "ticker",
        "array_size(array_compact(document.results.id)) AS synced",
        "int(document IS NULL) AS failed",
    )
    stored_counts = (
        filter_by_keys(news.read(), last_mentions, ["ticker"])
        .groupBy("ticker")
        .agg(F.count("*").alias("stored"))
    )
    ticker_counts = materialize(fetch_counts.join(stored_counts, "ticker", "left"))
    request_totals = (
        lookup_join(
            mentions.groupBy("request_id", "ticker").count(),
            ticker_counts,
            ["ticker"],
            salt_by=["request_id"],
        )
        .selectExpr(
            "request_id",
            "synced * count AS synced",
            "failed * count AS failed",
            "stored",
        )
        .groupBy("request_id")
        .agg(
            *(
                F.sum(metric).alias(f"{metric}_count")
                for metric in ("synced", "failed", "stored")
            )
        )
    )
    return (
        sync_requests.drop("requested_at")
        .join(request_totals, "request_id", "left")
        .fillna(0)
    )
