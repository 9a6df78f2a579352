"""Queries over watchlists and the symbols that users request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.text import strip
from tickerloom.operators import requests, watchlists
from tickerloom.plans.models import evaluate_suggestions
from tickerloom.queries import NOW
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import NEWS, PRICES, USER_REQUESTS, WATCHLIST
from tickerloom.sources.lake import Snapshot


def tracked_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers on any watchlist, which both ingestion jobs must fetch."""
    return watchlists.tracked_tickers(Snapshot(spark, data_dir)[WATCHLIST])


TRACKED_TICKERS_SQL = f"""
SELECT ticker, count(*) AS watcher_count, {sql.to_utc("max(updated_at)")} AS last_updated
FROM {sql.WATCHLIST_ENTRIES} GROUP BY ticker
"""


def watched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored articles for tickers on any watchlist."""
    snapshot = Snapshot(spark, data_dir)
    articles = snapshot[NEWS].select("ticker", "id", "title", "published_utc")
    return watchlists.filter_watched_tickers(articles, snapshot[WATCHLIST])


WATCHED_ONLY_SQL = f"""
SELECT * FROM (
    SELECT {sql.normalize_symbol("ticker")} AS ticker, id, title,
           {sql.to_utc("published_utc")} AS published_utc
    FROM news_articles)
WHERE {sql.IS_WATCHED}
"""


def user_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's watchlist, ranked by symbol and with its entry count."""
    snapshot = Snapshot(spark, data_dir)
    list_requests = snapshot[USER_REQUESTS].filter("operation = 'watch_list'")
    requesters = list_requests.select(strip("email").alias("email")).filter(
        "email != ''"
    )
    return watchlists.user_watchlists(snapshot[WATCHLIST], requesters)


USER_WATCHLISTS_SQL = f"""
SELECT email,
       CAST(count(symbol) OVER (PARTITION BY email ORDER BY symbol) AS INTEGER) AS entry_rank,
       symbol, CAST(latest_price AS DOUBLE) AS latest_price, {sql.to_utc("updated_at")} AS updated_at,
       count(symbol) OVER (PARTITION BY email) AS entry_count
FROM (SELECT DISTINCT asker AS email FROM {sql.select_requests("watch_list")} WHERE asker <> '')
LEFT JOIN watchlist USING (email)
"""


def watchlist_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last close, 30-day price change and news summary per user and watched ticker."""
    snapshot = Snapshot(spark, data_dir)
    return watchlists.watchlist_dashboard(
        snapshot[WATCHLIST], snapshot[PRICES], snapshot[NEWS], NOW.date()
    )


WATCHLIST_DASHBOARD_SQL = f"""
WITH closes AS (
    SELECT ticker, max(trade_date) AS last_date, arg_min(close_price, trade_date) AS first_close,
           arg_max(close_price, trade_date) AS last_close
    FROM daily_prices
    WHERE close_price IS NOT NULL AND DATE '{NOW.date()}' - trade_date BETWEEN 0 AND 30
    GROUP BY ticker),
articles AS (
    SELECT ticker, count(*) OVER (PARTITION BY ticker) AS articles, id, title
    FROM news_articles WHERE DATE '{NOW.date()}' - {sql.to_utc_date("published_utc")} BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY published_utc DESC, id) = 1)
SELECT email, ticker, last_date, last_close,
       {sql.percent("first_close", "last_close")} AS change_percent,
       coalesce(articles, 0) AS article_count, id AS latest_article_id, title AS latest_title
FROM {sql.WATCHLIST_ENTRIES} LEFT JOIN closes USING (ticker) LEFT JOIN articles USING (ticker)
"""


def watchlist_news_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent articles per user across their watched tickers."""
    snapshot = Snapshot(spark, data_dir)
    return watchlists.watchlist_news_digest(snapshot[WATCHLIST], snapshot[NEWS])


WATCHLIST_NEWS_DIGEST_SQL = f"""
SELECT email,
       CAST(row_number() OVER (PARTITION BY email ORDER BY n.published_utc DESC, id) AS INTEGER)
           AS news_rank,
       id AS article_id, ticker, title, sentiment, {sql.to_utc("published_utc")} AS published_utc
FROM {sql.WATCHLIST_ENTRIES} JOIN news_articles n USING (ticker)
WHERE n.published_utc IS NOT NULL
QUALIFY news_rank <= 10
"""


def watchlist_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional tickers per user with a model trained on all watchlists."""
    snapshot = Snapshot(spark, data_dir)
    return evaluate_suggestions(snapshot.branch(), snapshot[WATCHLIST])


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each requested symbol and flag whether it has a valid ticker format."""
    return requests.validate_symbols(Snapshot(spark, data_dir)[USER_REQUESTS])


VALIDATE_SYMBOLS_SQL = f"""
WITH pieces AS (
    SELECT request_id,
           unnest(CASE operation WHEN 'news_sync' THEN string_split(symbol, ',') ELSE [symbol] END)
               AS piece
    FROM user_requests)
SELECT symbol, {sql.is_valid_symbol("symbol")} AS is_valid, count(*) AS request_count
FROM (SELECT DISTINCT request_id, {sql.normalize_symbol("piece")} AS symbol FROM pieces)
WHERE symbol <> '' GROUP BY symbol
"""


def symbol_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users requesting each ticker, per day and overall."""
    return requests.estimate_users_per_ticker(Snapshot(spark, data_dir)[USER_REQUESTS])
