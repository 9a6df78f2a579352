"""Queries that save research notes and reports and relate news and notes to price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import impact
from tickerloom.operators.research import NOTE, REPORT
from tickerloom.plans.research_entries import save_entries
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import NEWS, PRICES, RESEARCH_ENTRIES, USER_REQUESTS
from tickerloom.sources.lake import Snapshot

_POSITIVE_CLOSE_BARS_SQL = "(SELECT * FROM daily_prices WHERE close_price > 0)"


def _saved_entries_sql(kind: str, body_column: str) -> str:
    return f"""
    WITH cleaned AS (
        SELECT request_id, requested_at, asker AS email,
               CASE WHEN symbol <> '' THEN ticker END AS symbol,
               coalesce({sql.strip_whitespace("title")}, '') AS title,
               coalesce({sql.strip_whitespace("body")}, '') AS body
        FROM {sql.select_requests(f"{kind}_save")}),
    checked AS (
        SELECT *, CASE WHEN title = '' THEN 'title' WHEN body = '' THEN '{body_column}'
                       WHEN email = '' THEN 'email' END AS "error"
        FROM cleaned)
    SELECT request_id,
           CASE WHEN "error" IS NULL
                THEN (SELECT greatest(max(entry_id), 0) FROM research_entries WHERE kind = '{kind}')
                     + row_number() OVER (PARTITION BY "error" ORDER BY requested_at, request_id)
           END AS entry_id,
           email, symbol, title, body AS {body_column},
           CASE WHEN "error" IS NULL THEN {sql.to_utc("requested_at")} END AS created_at, "error"
    FROM checked"""


def save_research_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and append user notes with sequential IDs, returning each request's result."""
    data = Snapshot(spark, data_dir)
    return save_entries(
        data.branch().table(RESEARCH_ENTRIES), data[USER_REQUESTS], NOTE
    )


SAVE_RESEARCH_NOTES_SQL = _saved_entries_sql("note", "note")


def save_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and append user reports with sequential IDs, returning each request's result."""
    data = Snapshot(spark, data_dir)
    return save_entries(
        data.branch().table(RESEARCH_ENTRIES), data[USER_REQUESTS], REPORT
    )


SAVE_ANALYSIS_REPORTS_SQL = _saved_entries_sql("report", "analysis")


def note_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's price change since a user saved a note or report about it."""
    data = Snapshot(spark, data_dir)
    return impact.note_performance(data[RESEARCH_ENTRIES], data[PRICES])


NOTE_PERFORMANCE_SQL = f"""
SELECT *, {sql.percent("base_close", "last_close")} AS change_percent
FROM (SELECT kind, entry_id, email, ticker,
             max(trade_date) FILTER (trade_date < day) AS base_date,
             arg_max(close_price, trade_date) FILTER (trade_date < day) AS base_close,
             arg_max(close_price, trade_date) FILTER (trade_date >= day) AS last_close,
             max(close_price) FILTER (trade_date >= day) AS peak_close
      FROM (SELECT *, {sql.normalize_symbol("symbol")} AS ticker, {sql.to_utc_date("created_at")} AS day
            FROM research_entries)
      LEFT JOIN {_POSITIVE_CLOSE_BARS_SQL} USING (ticker)
      WHERE ticker <> '' GROUP BY ALL)
"""


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between the closes before and after each article's publication date."""
    data = Snapshot(spark, data_dir)
    return impact.news_price_reaction(data[NEWS], data[PRICES])


NEWS_PRICE_REACTION_SQL = f"""
SELECT *, {sql.percent("before_close", "after_close")} AS reaction_percent
FROM (SELECT id, ticker, sentiment,
             max(trade_date) FILTER (trade_date < day) AS before_date,
             arg_max(close_price, trade_date) FILTER (trade_date < day) AS before_close,
             min(trade_date) FILTER (trade_date > day) AS after_date,
             arg_min(close_price, trade_date) FILTER (trade_date > day) AS after_close
      FROM (SELECT *, {sql.to_utc_date("published_utc")} AS day FROM news_articles)
      LEFT JOIN {_POSITIVE_CLOSE_BARS_SQL} USING (ticker)
      WHERE day IS NOT NULL GROUP BY ALL)
"""


def price_move_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price moves of at least 5%, with the news that may have driven them."""
    data = Snapshot(spark, data_dir)
    return impact.price_move_news(data[PRICES], data[NEWS])


PRICE_MOVE_NEWS_SQL = f"""
SELECT r.ticker, trade_date, previous_date, daily_return, count(id) AS article_count,
       count(id) FILTER (sentiment = 'positive') AS positive_count,
       count(id) FILTER (sentiment = 'negative') AS negative_count,
       first(id ORDER BY published_utc DESC, id) AS latest_article_id
FROM {sql.DAILY_RETURNS} r
LEFT JOIN (SELECT *, {sql.to_utc_date("published_utc")} AS day FROM news_articles) n
       ON n.ticker = r.ticker AND day > previous_date AND day <= trade_date
WHERE abs(daily_return) >= 0.05
GROUP BY ALL
"""


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily news sentiment and same-day returns per ticker."""
    data = Snapshot(spark, data_dir)
    return impact.sentiment_return_correlation(data[NEWS], data[PRICES])


SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH scores AS (
    SELECT ticker, {sql.to_utc_date("published_utc")} AS trade_date, count(*) AS articles,
           avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 ELSE -1 END) AS score
    FROM news_articles WHERE sentiment IN ('positive', 'neutral', 'negative') GROUP BY ALL)
SELECT ticker, count(*) AS day_count, CAST(sum(articles) AS BIGINT) AS article_count,
       CASE WHEN count(*) >= 3 AND count(DISTINCT score) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(score, daily_return) END AS correlation
FROM scores JOIN {sql.DAILY_RETURNS} USING (ticker, trade_date)
GROUP BY ticker
"""
