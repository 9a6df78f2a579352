"""Queries and reports on stored daily bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import price_requests, prices
from tickerloom.operators.requests import requested_ticker
from tickerloom.plans import price_answers
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import PRICES, USER_REQUESTS
from tickerloom.sources.lake import Snapshot

CLOSE_BEFORE = date(2024, 1, 22)

_TRAILING_DATE_RANGES_SQL = f"""(
    SELECT request_id, ticker, {sql.to_utc_date("requested_at")} AS to_date,
           to_date - least(greatest(coalesce(history_days, 30), 1), 365) AS from_date
    FROM {sql.select_requests("price_summary")} WHERE ticker <> '')"""

_EXPLICIT_DATE_RANGES_SQL = rf"""(
    SELECT request_id, ticker,
           TRY_CAST(from_text AS DATE) AS from_date, TRY_CAST(to_text AS DATE) AS to_date
    FROM {sql.select_requests("price_range")}
    WHERE {sql.is_valid_symbol("ticker")} AND year(from_date) > 0
      AND regexp_full_match(from_text, '\d{{4}}-\d\d-\d\d')
      AND regexp_full_match(to_text, '\d{{4}}-\d\d-\d\d'))"""


def _numbered_bars_sql(periods_sql: str) -> str:
    return f"""
    SELECT request_id, trade_date, ticker,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY trade_date) AS INTEGER)
               AS bar_number,
           least(count(*) OVER (PARTITION BY request_id), 5000) AS bar_count, {sql.MEASURE_COLUMNS_SQL}
    FROM {periods_sql} JOIN daily_prices USING (ticker)
    WHERE trade_date BETWEEN from_date AND to_date
    QUALIFY bar_number <= 5000"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last, highest and lowest close and the change for each summary request."""
    data = Snapshot(spark, data_dir)
    requests = data[USER_REQUESTS]
    return price_answers.answer_summary_requests(
        data.branch(), requests, data[PRICES]
    ).drop("bars")


_REQUESTED_BARS_SQL = f"""
    SELECT r.*, trade_date AS place, trade_date, close_price
    FROM {_TRAILING_DATE_RANGES_SQL} r
    LEFT JOIN daily_prices p ON p.ticker = r.ticker AND trade_date BETWEEN from_date AND to_date"""

PRICE_SUMMARY_SQL = sql.summarize_prices(_REQUESTED_BARS_SQL, "request_id")


def trailing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered row per daily bar in each summary request's trailing period."""
    data = Snapshot(spark, data_dir)
    periods = price_requests.resolve_trailing_periods(data[USER_REQUESTS])
    return price_requests.explode_period_bars(periods, data[PRICES])


TRAILING_BARS_SQL = _numbered_bars_sql(_TRAILING_DATE_RANGES_SQL)


def bars_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars in each valid request's explicit date range."""
    data = Snapshot(spark, data_dir)
    return price_answers.answer_range_requests(
        data.branch(), data[USER_REQUESTS], data[PRICES]
    )


BARS_BETWEEN_SQL = _numbered_bars_sql(_EXPLICIT_DATE_RANGES_SQL)


def stored_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored bars for each ticker with a price history request."""
    data = Snapshot(spark, data_dir)
    tickers = (
        data[USER_REQUESTS]
        .filter("operation = 'price_history'")
        .select(requested_ticker())
    )
    return prices.price_history(data[PRICES], tickers.filter("ticker != ''"))


STORED_PRICE_HISTORY_SQL = f"""
SELECT ticker, trade_date,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS INTEGER) AS bar_number,
       {sql.MEASURE_COLUMNS_SQL}
FROM daily_prices
WHERE ticker IN (SELECT ticker FROM {sql.select_requests("price_history")} WHERE ticker <> '')
"""


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last stored bar before ``CLOSE_BEFORE``."""
    return prices.previous_close(Snapshot(spark, data_dir)[PRICES], CLOSE_BEFORE)


PREVIOUS_CLOSE_SQL = f"""
SELECT ticker, trade_date, {sql.MEASURE_COLUMNS_SQL}
FROM daily_prices WHERE trade_date < DATE '{CLOSE_BEFORE}'
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and date range per ticker, with the total count across tickers."""
    return prices.price_coverage(Snapshot(spark, data_dir)[PRICES])


PRICE_COVERAGE_SQL = """
SELECT ticker, count(*) AS price_records, min(trade_date) AS first_date,
       max(trade_date) AS last_date, (SELECT count(*) FROM daily_prices) AS total_records
FROM daily_prices GROUP BY ticker
"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each ticker's price history as date ranges to backfill."""
    return prices.price_gaps(Snapshot(spark, data_dir)[PRICES])


PRICE_GAPS_SQL = """
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM (SELECT ticker, trade_date,
             lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_date
      FROM daily_prices)
JOIN (SELECT DISTINCT trade_date AS day FROM daily_prices)
  ON day > previous_date AND day < trade_date
GROUP BY ticker, trade_date
"""


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly bars for long-range charts."""
    return prices.weekly_bars(Snapshot(spark, data_dir)[PRICES])


WEEKLY_BARS_SQL = """
SELECT ticker, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, count(*) AS bar_count,
       arg_min(p.open_price, trade_date) AS open_price,
       max(p.high_price) AS high_price, min(p.low_price) AS low_price,
       arg_max(p.close_price, trade_date) AS close_price, sum(p.volume) AS volume,
       sum(p.vwap * p.volume) / nullif(sum(p.volume) FILTER (p.vwap IS NOT NULL), 0) AS vwap
FROM daily_prices p GROUP BY 1, 2
"""


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of returns across tickers per day."""
    return prices.return_quantiles(Snapshot(spark, data_dir)[PRICES])
