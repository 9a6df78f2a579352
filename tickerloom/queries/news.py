"""News feed ingestion queries and reports on stored articles."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import news, peers
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.operators.watchlists import filter_watched_tickers
from tickerloom.plans import daily_runs, news_ingest
from tickerloom.plans.models import fill_sentiment
from tickerloom.queries import NOW
from tickerloom.queries import sql_parts as sql
from tickerloom.runtime import materialize
from tickerloom.schemas import NEWS, NEWS_RESPONSES, WATCHLIST
from tickerloom.sources.lake import Snapshot
from tickerloom.sources.news_feed import flatten_news, scan_news_feed

RECENT_SINCE = datetime(2024, 1, 1, tzinfo=UTC)
TRAIN_BEFORE = datetime(2024, 1, 10, tzinfo=UTC)


def news_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per feed article, with the sentiment for the requested ticker."""
    responses = Snapshot(spark, data_dir)[NEWS_RESPONSES].dropDuplicates(
        ["response_id"]
    )
    columns = [name for name in NEWS.columns if name not in ("payload", "synced_at")]
    return flatten_news(scan_news_feed(responses)).select(
        "response_id", "item_index", *columns
    )


NEWS_FEED_ARTICLES_SQL = f"""
SELECT * EXCLUDE (fetched_at, payload) REPLACE (from_json(keywords, '["VARCHAR"]') AS keywords)
FROM {sql.DELIVERED_ARTICLES}
"""


def news_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new articles for watched tickers (first write wins) and return the inserted rows."""
    data = Snapshot(spark, data_dir)
    responses = filter_watched_tickers(
        repartition_small_input(data[NEWS_RESPONSES]), data[WATCHLIST]
    )
    return news_ingest.append_new_news(data.branch().table(NEWS), responses, NOW)


NEWS_APPEND_NEW_SQL = f"""
SELECT * EXCLUDE (response_id, item_index, fetched_at), {sql.SQL_NOW} AS synced_at
FROM {sql.NEW_ARTICLES}
"""


def news_sync_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles with well-formed tickers (last write wins) and return the full table."""
    data = Snapshot(spark, data_dir)
    table = data.branch().table(NEWS)
    news_ingest.sync_news(table, data[NEWS_RESPONSES], NOW)
    return table.read()


NEWS_SYNC_UPSERT_SQL = f"""
WITH synced AS (
    SELECT * EXCLUDE (response_id, item_index, fetched_at), {sql.SQL_NOW} AS synced_at
    FROM {sql.DELIVERED_ARTICLES}
    WHERE id IS NOT NULL AND {sql.is_valid_symbol("ticker")}
    QUALIFY row_number() OVER (PARTITION BY id {sql.ORDER_BY_DELIVERY_DESC}) = 1)
SELECT * FROM synced
UNION ALL BY NAME
SELECT * REPLACE ({sql.to_utc("published_utc")} AS published_utc, {sql.to_utc("synced_at")} AS synced_at)
FROM news_articles ANTI JOIN synced USING (id)
"""


def news_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses in daily batches, load each batch in order, and return per-run metrics."""
    data = Snapshot(spark, data_dir)
    lake = data.branch()
    landing_dir = f"{lake.root}/landing"
    symbols = materialize(data[WATCHLIST].select("symbol").distinct())
    daily_runs.land_responses(data[NEWS_RESPONSES], landing_dir)
    for run_at in daily_runs.list_landed_runs(spark, landing_dir):
        daily_runs.run_news_load(lake, symbols, landing_dir, run_at)
    return daily_runs.build_run_report(lake)


_RUN_AT = f"date_trunc('day', {sql.to_utc('fetched_at')} + INTERVAL 18 HOUR) + INTERVAL 6 HOUR"

NEWS_DAILY_RUNS_SQL = f"""
WITH calls AS (
    SELECT {_RUN_AT} AS run_at, count(*) AS response_count,
           count(*) - count(document) AS failed_count
    FROM {sql.parse_responses("news_responses")} WHERE {sql.IS_WATCHED} GROUP BY ALL),
delivered AS (
    SELECT {_RUN_AT} AS run_at, count(id) AS articles
    FROM {sql.DELIVERED_ARTICLES} WHERE {sql.IS_WATCHED} GROUP BY ALL),
added AS (SELECT {_RUN_AT} AS run_at, count(*) AS articles FROM {sql.NEW_ARTICLES} GROUP BY ALL)
SELECT calls.*,
       coalesce(delivered.articles, 0) AS delivered_count,
       coalesce(added.articles, 0) AS added_count,
       CAST((SELECT count(*) FROM news_articles)
            + sum(coalesce(added.articles, 0)) OVER (ORDER BY run_at) AS BIGINT) AS table_rows
FROM calls LEFT JOIN delivered USING (run_at) LEFT JOIN added USING (run_at)
"""


def recent_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 articles per ticker published since ``RECENT_SINCE``."""
    recent_articles = news.recent_news(
        Snapshot(spark, data_dir)[NEWS], since=RECENT_SINCE
    )
    return recent_articles.select(
        "ticker",
        "news_rank",
        "id",
        "title",
        "publisher_name",
        "sentiment",
        "published_utc",
    )


RECENT_NEWS_SQL = f"""
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY n.published_utc DESC, id) AS INTEGER)
           AS news_rank,
       id, title, publisher_name, sentiment, {sql.to_utc("published_utc")} AS published_utc
FROM news_articles n
WHERE n.published_utc >= TIMESTAMPTZ '{RECENT_SINCE}'
QUALIFY news_rank <= 50
"""


def article_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored article and mentioned ticker, with that ticker's sentiment."""
    articles = Snapshot(spark, data_dir)[NEWS]
    return news.article_ticker_mentions(repartition_small_input(articles))


ARTICLE_TICKER_MENTIONS_SQL = f"""
WITH mentions AS (
    SELECT id, ticker AS named FROM news_articles
    UNION
    SELECT id, unnest(json_extract_string(payload, '$.tickers[*]')) FROM news_articles)
SELECT id AS article_id, named AS ticker, named = ticker AS is_filed_under,
       insight ->> '$.sentiment' AS sentiment,
       insight ->> '$.sentiment_reasoning' AS sentiment_reasoning,
       {sql.to_utc("published_utc")} AS published_utc
FROM (SELECT *, {sql.extract_ticker_insight("payload", "named")} AS insight
      FROM mentions JOIN news_articles USING (id) WHERE named IS NOT NULL)
"""


def ticker_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent keywords per ticker and month."""
    return news.ticker_keywords(Snapshot(spark, data_dir)[NEWS])


TICKER_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT ticker, CAST(date_trunc('month', {sql.to_utc("published_utc")}) AS DATE) AS month_start,
           lower({sql.strip_whitespace("entry")}) AS keyword, count(DISTINCT id) AS article_count
    FROM (SELECT *, unnest(json_extract_string(TRY_CAST(keywords AS JSON), '$[*]')) AS entry
          FROM news_articles WHERE published_utc IS NOT NULL)
    GROUP BY ALL)
SELECT ticker, month_start,
       CAST(row_number() OVER (PARTITION BY ticker, month_start
                               ORDER BY article_count DESC, keyword) AS INTEGER) AS keyword_rank,
       keyword, article_count
FROM counts WHERE keyword <> '' QUALIFY keyword_rank <= 5
"""


def ticker_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tickers, linking pairs co-mentioned in at least two articles."""
    return peers.ticker_peer_groups(Snapshot(spark, data_dir)[NEWS])


TICKER_PEER_GROUPS_SQL = """
WITH RECURSIVE named AS (
    SELECT DISTINCT id, ticker
    FROM (SELECT id, unnest(json_extract_string(payload, '$.tickers[*]')) AS ticker
          FROM news_articles)
    WHERE ticker IS NOT NULL),
links AS (
    SELECT a.ticker, b.ticker AS partner
    FROM named a JOIN named b ON a.id = b.id AND a.ticker <> b.ticker
    GROUP BY ALL HAVING count(*) >= 2),
reached (ticker, peer) AS (
    SELECT ticker, ticker FROM named
    UNION
    SELECT reached.ticker, partner FROM reached JOIN links ON links.ticker = peer)
SELECT ticker, min(peer) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reached.ticker) AS link_count
FROM reached GROUP BY ticker
"""


def sentiment_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for all articles, training on those published before ``TRAIN_BEFORE``."""
    data = Snapshot(spark, data_dir)
    return fill_sentiment(data.branch(), data[NEWS], TRAIN_BEFORE)
