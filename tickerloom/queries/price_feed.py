"""Price feed ingestion and queries that read directly from feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import price_requests, prices, retries
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.plans.price_ingest import ingest_prices
from tickerloom.queries import NOW
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import PRICE_RESPONSES, PRICES, USER_REQUESTS, WATCHLIST
from tickerloom.sources.lake import Snapshot
from tickerloom.sources.price_feed import scan_bar_feed, scan_quotes


def bar_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per daily bar from initial calls and retries, including duplicates."""
    responses = Snapshot(spark, data_dir)[PRICE_RESPONSES]
    # Include endpoint in the deduplication keys so its filter is still pushed down to the scan.
    return scan_bar_feed(responses.dropDuplicates(["response_id", "endpoint"])).drop(
        "delivery"
    )


BAR_FEED_ROWS_SQL = f"SELECT * FROM {sql.DELIVERED_BARS}"


def price_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed bars for watched tickers and return the full price table."""
    data = Snapshot(spark, data_dir)
    lake = data.branch()
    ingest_prices(lake, data[PRICE_RESPONSES], NOW)
    return lake.table(PRICES).read()


PRICE_HISTORY_INGEST_SQL = f"SELECT * FROM {sql.upsert_prices(sql.SQL_NOW)}"


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored price values that the feed has since corrected."""
    data = Snapshot(spark, data_dir)
    return prices.price_revisions(
        data[PRICES], scan_bar_feed(repartition_small_input(data[PRICE_RESPONSES]))
    )


PRICE_REVISIONS_SQL = f"""
SELECT ticker, trade_date, measure, stored_value, feed_value, response_id
FROM (FROM daily_prices UNPIVOT INCLUDE NULLS (stored_value FOR measure IN ({sql.MEASURE_COLUMNS_SQL})))
JOIN (FROM {sql.LATEST_BARS} UNPIVOT INCLUDE NULLS (feed_value FOR measure IN ({sql.MEASURE_COLUMNS_SQL})))
USING (ticker, trade_date, measure)
WHERE stored_value IS DISTINCT FROM feed_value
"""


def price_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watched tickers whose bars must be refetched, with the retry reason."""
    data = Snapshot(spark, data_dir)
    return retries.price_retry_list(data[WATCHLIST], data[PRICE_RESPONSES])


PRICE_RETRY_LIST_SQL = f"""
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, response_id) AS turn
    FROM {sql.parse_responses("price_responses")} WHERE endpoint = 'range'),
histories AS (
    SELECT ticker, max(turn) AS turn,
           max(turn) - coalesce(max(turn) FILTER (document IS NOT NULL), 0) AS failures,
           max(fetched_at) FILTER (document IS NOT NULL) AS last_good_at
    FROM calls GROUP BY ticker)
SELECT ticker,
       CASE WHEN turn IS NULL THEN 'never_fetched' WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status = 429 THEN 'rate_limited' WHEN http_status >= 400 THEN 'http_error'
            ELSE 'malformed' END AS reason,
       coalesce(failures, 0) AS failed_calls, {sql.to_utc("last_good_at")} AS last_good_at
FROM (SELECT DISTINCT ticker FROM {sql.WATCHLIST_ENTRIES})
LEFT JOIN (FROM histories JOIN calls USING (ticker, turn)) USING (ticker)
WHERE document IS NULL
"""


def price_summary_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw price response without reading the stored price table."""
    return price_requests.summarize_responses(
        repartition_small_input(Snapshot(spark, data_dir)[PRICE_RESPONSES])
    )


_RESPONSE_BARS_SQL = f"""
    SELECT response_id, r.ticker, from_date, to_date, item_index AS place, trade_date, close_price
    FROM {sql.parse_responses("price_responses")} r LEFT JOIN {sql.DELIVERED_BARS} USING (response_id)
    WHERE endpoint = 'range' AND document IS NOT NULL"""

PRICE_SUMMARY_FROM_FEED_SQL = sql.summarize_prices(_RESPONSE_BARS_SQL, "response_id")


def extract_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price from each previous-close response, or null if none is usable."""
    quotes = scan_quotes(
        repartition_small_input(Snapshot(spark, data_dir)[PRICE_RESPONSES])
    )
    return quotes.select("response_id", "ticker", "latest_price").distinct()


EXTRACT_LATEST_PRICE_SQL = f"SELECT response_id, ticker, latest_price FROM {sql.QUOTES}"


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each latest-price request to the most recently fetched quote as of the request time."""
    data = Snapshot(spark, data_dir)
    quotes = scan_quotes(repartition_small_input(data[PRICE_RESPONSES]))
    return price_requests.latest_quote(data[USER_REQUESTS], quotes)


LATEST_QUOTE_SQL = f"""
SELECT request_id, r.ticker, response_id,
       CASE WHEN json_array_length(document, '$.results') > 0 THEN 'success' ELSE 'error' END
           AS status,
       {sql.extract_measures("json_extract(document, '$.results[0]')")},
       CAST(document ->> '$.results[0].t' AS BIGINT) AS bar_millis
FROM {sql.select_requests("price_latest")} r
ASOF LEFT JOIN {sql.DEDUPLICATED_QUOTES} q ON q.ticker = r.ticker AND requested_at >= fetched_at
WHERE r.ticker <> ''
"""
