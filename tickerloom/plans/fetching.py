"""Jobs that fetch from external sources and store the raw responses for ingestion."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.operators.corpus import filter_fetchable_articles
from tickerloom.operators.news import NEWS_PER_TICKER
from tickerloom.operators.price_requests import (
    DEFAULT_HISTORY_DAYS,
    MAX_BARS_PER_REQUEST,
)
from tickerloom.operators.watchlists import normalize_watchlist_entries
from tickerloom.runtime import materialize, new_work_dir
from tickerloom.schemas import ARTICLE_PAGES, NEWS_RESPONSES, PRICE_RESPONSES
from tickerloom.sources.http import (
    FEED_POLICY,
    PAGE_POLICY,
    Clock,
    Fetcher,
    FetchPolicy,
    fetch_urls,
)
from tickerloom.sources.lake import Lake

# URL path template for each market data API endpoint; %s is the ticker placeholder.
ENDPOINT_PATHS = {
    "news": "/v2/reference/news?ticker=%s&limit={articles}&order=desc&sort=published_utc{since}",
    "range": "/v2/aggs/ticker/%s/range/1/day/{start}/{end}?adjusted=true&sort=asc&limit={bars}",
    "prev": "/v2/aggs/ticker/%s/prev",
}


def build_page_requests(news: DataFrame) -> DataFrame:
    """Build one request per distinct article ``url``, with its ``article_count``."""
    by_url = filter_fetchable_articles(news).groupBy(F.col("article_url").alias("url"))
    return by_url.agg(F.count("*").alias("article_count"))


def build_feed_requests(
    watchlist: DataFrame,
    base_url: str,
    today: date,
    *,
    endpoints: Sequence[str] = ("news", "range"),
    history_days: int = DEFAULT_HISTORY_DAYS,
    articles_per_call: int = NEWS_PER_TICKER,
    published_since: date | None = None,
) -> DataFrame:
    """Build one request per watchlist ticker and endpoint."""
    start_date = today - timedelta(days=history_days)
    url_params = {
        "articles": articles_per_call,
        "since": f"&published_utc.gte={published_since}" if published_since else "",
        "bars": MAX_BARS_PER_REQUEST,
        "start": start_date,
        "end": today,
    }
    # url_encode uses form encoding, but "+" does not represent a space in a URL path.
    encoded_ticker = F.replace(F.url_encode("ticker"), F.lit("+"), F.lit("%20"))

    def build_request(endpoint: str) -> Column:
        path = F.format_string(
            ENDPOINT_PATHS[endpoint].format(**url_params), encoded_ticker
        )
        date_range = (
            (str(start_date), str(today)) if endpoint == "range" else (None, None)
        )
        return F.struct(
            F.lit(endpoint).alias("endpoint"),
            F.lit(date_range[0]).cast("date").alias("from_date"),
            F.lit(date_range[1]).cast("date").alias("to_date"),
            F.concat(F.lit(base_url.rstrip("/")), path).alias("url"),
        )

    tickers = normalize_watchlist_entries(watchlist).select("ticker").distinct()
    return tickers.select("ticker", F.inline(F.array(*map(build_request, endpoints))))


def fetch_pages(
    lake: Lake,
    requests: DataFrame,
    fetcher: Fetcher,
    policy: FetchPolicy = PAGE_POLICY,
    clock: Clock = time,
) -> DataFrame:
    """Fetch pages, append every attempt to the page table, and return each request's final attempt."""
    attempts = fetch_urls(requests, fetcher, policy, clock)
    spec = ARTICLE_PAGES.with_columns(
        article_count="bigint", tries="int", error="string", is_last_try="boolean"
    )
    stored_attempts = lake.table(spec).append(
        attempts.withColumns({"fetch_id": _call_id(), "html": F.col("body")})
    )
    return stored_attempts.filter("is_last_try")


def fetch_feeds(
    lake: Lake,
    requests: DataFrame,
    fetcher: Fetcher,
    policy: FetchPolicy = FEED_POLICY,
    clock: Clock = time,
) -> DataFrame:
    """Fetch feeds under a shared rate limit and append every attempt to the news or price response table.

    Returns each request's final attempt. With the real clock, a throttled request makes all tasks back off.
    """
    if clock is time and not policy.pause_folder:
        policy = replace(
            policy,
            pause_folder=files.qualify_path(
                lake.spark, new_work_dir(lake.spark, "pauses")
            ),
        )
    responses = fetch_urls(requests, fetcher, policy, clock)
    audit_columns = {"response_id": _call_id(), "attempt": F.col("tries") - 1}
    attempts = materialize(responses.withColumns(audit_columns))
    lake.table(NEWS_RESPONSES).append(attempts.filter("endpoint = 'news'"))
    lake.table(PRICE_RESPONSES).append(attempts.filter("endpoint != 'news'"))
    return attempts.filter("is_last_try")


def _call_id() -> Column:
    return F.xxhash64("url", "fetched_at", "tries")
