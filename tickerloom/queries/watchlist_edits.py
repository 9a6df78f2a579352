"""Queries that apply user additions, removals and price refreshes to the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.operators.watchlist_edits import PAIR_KEY, resolve_web_additions
from tickerloom.operators.watchlists import with_display_price
from tickerloom.plans import watchlist_updates as updates
from tickerloom.queries import NOW
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import (
    PRICE_RESPONSES,
    PRICES,
    REJECTED_REQUESTS,
    USER_REQUESTS,
    WATCHLIST,
)
from tickerloom.sources.lake import Snapshot
from tickerloom.sources.price_feed import scan_quotes

_EDIT_REQUESTS_SQL = f"""(
    SELECT request_id, requested_at, channel, operation, latest_price,
           ticker AS symbol, asker AS email,
           ticker <> '' AND asker <> '' AND (channel <> 'web' OR {sql.is_valid_symbol("ticker")})
               AS is_valid,
           EXISTS (FROM watchlist w WHERE w.symbol = ticker AND w.email = asker) AS is_stored
    FROM {sql.select_requests("watch_add", "watch_remove")})"""

_IS_FIRST_REQUEST = """row_number() OVER (PARTITION BY symbol, email, is_valid
                                  ORDER BY requested_at, request_id) = 1"""

_WEB_ADDITIONS_SQL = f"""(
    SELECT request_id, symbol, email,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN http_status IS NULL OR http_status >= 400 THEN 'unknown'
                WHEN q.latest_price IS NULL THEN 'no_price' ELSE 'success' END AS status,
           CASE WHEN is_valid THEN q.latest_price END AS latest_price, requested_at
    FROM (FROM {_EDIT_REQUESTS_SQL} WHERE operation = 'watch_add' AND channel = 'web')
    ASOF LEFT JOIN {sql.DEDUPLICATED_QUOTES} q
      ON ticker = symbol AND requested_at >= fetched_at)"""


def price_watchlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web addition with its latest price or rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    quotes = scan_quotes(repartition_small_input(snapshot[PRICE_RESPONSES]))
    return resolve_web_additions(snapshot[USER_REQUESTS], quotes).drop("requested_at")


PRICE_WATCHLIST_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (requested_at) FROM {_WEB_ADDITIONS_SQL}"
)


def watchlist_priced_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert web additions and return the full watchlist."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch()
    table = lake.table(WATCHLIST)
    rejections = lake.table(REJECTED_REQUESTS)
    quotes = scan_quotes(repartition_small_input(snapshot[PRICE_RESPONSES]))
    updates.apply_web_additions(table, rejections, snapshot[USER_REQUESTS], quotes)
    return with_display_price(table.read())


_OVERWRITES_SQL = f"(SELECT *, 'overwrite' AS action FROM {_WEB_ADDITIONS_SQL} WHERE status = 'success')"

WATCHLIST_PRICED_UPSERT_SQL = (
    f"SELECT * FROM {sql.apply_watchlist_edits(_OVERWRITES_SQL)}"
)


def watchlist_add_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert agent additions that do not already exist and return each request's status."""
    snapshot = Snapshot(spark, data_dir)
    return updates.apply_agent_additions(
        snapshot.branch().table(WATCHLIST), snapshot[USER_REQUESTS]
    )


WATCHLIST_ADD_IF_ABSENT_SQL = f"""
SELECT request_id, symbol, email, status,
       CASE WHEN status = 'success' THEN latest_price END AS latest_price,
       CASE WHEN status = 'success' THEN {sql.to_utc("requested_at")} END AS updated_at
FROM (SELECT *, CASE WHEN NOT is_valid THEN 'error'
                     WHEN NOT is_stored AND {_IS_FIRST_REQUEST} THEN 'success' ELSE 'exists' END AS status
      FROM {_EDIT_REQUESTS_SQL} WHERE operation = 'watch_add' AND channel = 'agent')
"""


def watchlist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply removal requests to the watchlist and return each request's status."""
    snapshot = Snapshot(spark, data_dir)
    return updates.apply_removals(
        snapshot.branch().table(WATCHLIST), snapshot[USER_REQUESTS]
    )


WATCHLIST_REMOVE_SQL = f"""
SELECT request_id, symbol, email,
       CASE WHEN NOT is_valid THEN 'error'
            WHEN is_stored AND {_IS_FIRST_REQUEST} THEN 'success' ELSE 'not_found' END AS status
FROM {_EDIT_REQUESTS_SQL} WHERE operation = 'watch_remove'
"""


def watchlist_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay additions and removals from both channels in order and return the full watchlist."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.branch().table(WATCHLIST)
    updates.replay_requests(
        table,
        snapshot[USER_REQUESTS],
        scan_quotes(repartition_small_input(snapshot[PRICE_RESPONSES])),
    )
    return with_display_price(table.read())


_ALL_EDITS_SQL = f"""(
    SELECT * FROM {_OVERWRITES_SQL}
    UNION ALL BY NAME
    SELECT *, CASE operation WHEN 'watch_add' THEN 'insert' ELSE 'delete' END AS action
    FROM {_EDIT_REQUESTS_SQL} WHERE is_valid AND (operation = 'watch_remove' OR channel = 'agent'))"""

WATCHLIST_REPLAY_SQL = f"SELECT * FROM {sql.apply_watchlist_edits(_ALL_EDITS_SQL)}"


def watchlist_price_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each entry's price from the stored daily bars and return the full watchlist."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.branch().table(WATCHLIST)
    refreshed = updates.refresh_prices(table, snapshot[PRICES], NOW)
    entries = with_display_price(table.read()).join(
        refreshed.select(*PAIR_KEY, "last_close"), PAIR_KEY, "left"
    )
    return entries.selectExpr(
        *PAIR_KEY,
        "nvl(last_close, latest_price) AS latest_price",
        "updated_at",
        "last_close IS NOT NULL AS refreshed",
    )


WATCHLIST_PRICE_REFRESH_SQL = f"""
SELECT symbol, email, coalesce(last_close, CAST(latest_price AS DOUBLE)) AS latest_price,
       CASE WHEN last_close IS NULL THEN {sql.to_utc("updated_at")} ELSE {sql.SQL_NOW} END
           AS updated_at,
       last_close IS NOT NULL AS refreshed
FROM watchlist
LEFT JOIN (SELECT ticker, arg_max(close_price, trade_date) AS last_close
           FROM daily_prices WHERE close_price IS NOT NULL GROUP BY ticker)
       ON ticker = {sql.normalize_symbol("symbol")}
"""
