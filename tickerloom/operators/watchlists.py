"""Watchlist views for selecting tickers to fetch and for per-user display.

Metrics are computed once per ticker and then joined to users, with salting to handle ticker skew.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import timestamp_literal, utc_date
from tickerloom.functions.text import normalize_symbol
from tickerloom.operators.keyed import filter_new_rows
from tickerloom.operators.news import (
    latest_article_agg,
    newest_first_order,
    recent_news,
)
from tickerloom.operators.partitioning import fits_broadcast, salted_join
from tickerloom.operators.prices import close_change_aggs
from tickerloom.operators.ranking import number_rows, top_k
from tickerloom.schemas import WATCHLIST


def normalize_watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Add the normalised symbol as ``ticker`` and drop entries where it is blank."""
    return watchlist.withColumn("ticker", normalize_symbol("symbol")).filter(
        "ticker != ''"
    )


def with_display_price(entries: DataFrame) -> DataFrame:
    """Cast ``latest_price`` from its stored decimal type to double."""
    return entries.withColumn("latest_price", F.col("latest_price").cast("double"))


def with_stored_price(entries: DataFrame) -> DataFrame:
    """Cast ``latest_price`` to the table's decimal type. Values that overflow become null."""
    stored_price = F.col("latest_price").try_cast(WATCHLIST.columns["latest_price"])
    return entries.withColumn("latest_price", stored_price)


def user_tickers(watchlist: DataFrame) -> DataFrame:
    """Return each user's tickers, deduplicated after normalisation."""
    return normalize_watchlist_entries(watchlist).select("email", "ticker").distinct()


def tracked_tickers(watchlist: DataFrame) -> DataFrame:
    """Return each watched ticker with its watcher count and last update time."""
    return (
        normalize_watchlist_entries(watchlist)
        .groupBy("ticker")
        .agg(
            F.count_distinct("email").alias("watcher_count"),
            F.max("updated_at").alias("last_updated"),
        )
    )


def filter_watched_tickers(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Normalise ``ticker`` and keep only rows whose ticker is on a watchlist."""
    watched_tickers = normalize_watchlist_entries(watchlist).select("ticker").distinct()
    df = df.withColumn("ticker", normalize_symbol("ticker"))
    if fits_broadcast(watched_tickers):
        return df.join(F.broadcast(watched_tickers), "ticker", "left_semi")
    return salted_join(df, watched_tickers, ["ticker"], "left_semi", salt_by=df.columns)


def user_watchlists(watchlist: DataFrame, users: DataFrame) -> DataFrame:
    """Return the entries for each ``email`` in ``users``, ranked by symbol, with the entry count.

    A user without entries gets one row with rank 0.
    """
    users = users.select("email").distinct()
    entries = with_display_price(
        watchlist.select("email", "symbol", "latest_price", "updated_at")
    )
    user_entries = salted_join(
        entries, users, ["email"], "left_semi", salt_by=["symbol"]
    )
    ranked_entries = number_rows(
        user_entries, ["email"], ["symbol"], "entry_rank", "entry_count"
    )
    users_without_entries = filter_new_rows(
        users, ranked_entries.filter("entry_rank = 1"), ["email"]
    )
    return ranked_entries.unionByName(
        users_without_entries, allowMissingColumns=True
    ).selectExpr(
        "email",
        "CAST(coalesce(entry_rank, 0) AS int) AS entry_rank",
        "symbol",
        "latest_price",
        "updated_at",
        "coalesce(entry_count, 0) AS entry_count",
    )


def watchlist_dashboard(
    watchlist: DataFrame,
    prices: DataFrame,
    news: DataFrame,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Summarise last close, price change and news per user and ticker, looking back ``days`` from ``as_of``."""
    as_of_midnight = datetime.combine(as_of, time(), UTC)
    start = timestamp_literal(as_of_midnight - timedelta(days=days))
    end = timestamp_literal(as_of_midnight + timedelta(days=1))
    trade_date = F.col("trade_date")
    published = F.col("published_utc")
    price_metrics = (
        prices.filter((trade_date >= utc_date(start)) & (trade_date < utc_date(end)))
        .filter("close_price IS NOT NULL")
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("last_date"), *close_change_aggs())
    )
    news_metrics = (
        news.filter((published >= start) & (published < end))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("article_count"),
            latest_article_agg("title").alias("newest"),
        )
    )
    ticker_metrics = price_metrics.join(news_metrics, "ticker", "full")
    dashboard = salted_join(
        user_tickers(watchlist), ticker_metrics, ["ticker"], "left", salt_by=["email"]
    )
    return dashboard.selectExpr(
        "email",
        "ticker",
        "last_date",
        "last_close",
        "change_percent",
        "coalesce(article_count, 0) AS article_count",
        "newest.id AS latest_article_id",
        "newest.title AS latest_title",
    )


def watchlist_news_digest(
    watchlist: DataFrame, news: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` articles across each user's tickers.

    Only the latest ``limit`` articles per ticker can qualify, so the rest are dropped before the join.
    """
    output_columns = ["article_id", "ticker", "title", "sentiment", "published_utc"]
    candidates = (
        recent_news(news, limit)
        .withColumnRenamed("id", "article_id")
        .select(*output_columns)
    )
    user_candidates = salted_join(
        user_tickers(watchlist), candidates, ["ticker"], salt_by=["email"]
    )
    digest = top_k(
        user_candidates, ["email"], newest_first_order("article_id"), limit, "news_rank"
    )
    return digest.select("email", "news_rank", *output_columns)


def refresh_entry_prices(
    watchlist: DataFrame, prices: DataFrame, now: datetime
) -> DataFrame:
    """Return entries whose ticker has a closing price, with ``latest_price`` set to ``last_close``.

    The stored price is retained if the close overflows the table's decimal type.
    """
    latest_closes = (
        prices.filter("close_price IS NOT NULL")
        .groupBy("ticker")
        .agg(F.max_by("close_price", "trade_date").alias("last_close"))
    )
    entries = watchlist.withColumn("ticker", normalize_symbol("symbol"))
    price = F.coalesce(
        F.col("last_close").try_cast(WATCHLIST.columns["latest_price"]), "latest_price"
    )
    return salted_join(entries, latest_closes, ["ticker"], salt_by=["email"]).select(
        "symbol",
        "email",
        price.alias("latest_price"),
        timestamp_literal(now).alias("updated_at"),
        "last_close",
    )
