"""Jobs that apply a request log to the watchlist table. Each job updates it in a single write."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import watchlist_edits as edits
from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.requests import REQUEST_ORDER, rejected_requests
from tickerloom.operators.watchlists import refresh_entry_prices, with_stored_price
from tickerloom.runtime import materialize
from tickerloom.sources.lake import Table


def apply_web_additions(
    watchlist: Table, rejections: Table, requests: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Upsert entries added on the web at their quoted price and return each request's outcome."""
    outcomes = materialize(edits.resolve_web_additions(requests, quotes))
    reason = F.nullif("status", F.lit("success"))
    rejections.merge(rejected_requests(outcomes, edits.ADD, "symbol", reason))
    latest_edits = dedupe_by_key(
        edits.build_web_addition_edits(outcomes), edits.PAIR_KEY, REQUEST_ORDER, "last"
    )
    watchlist.merge(latest_edits.withColumnRenamed("requested_at", "updated_at"))
    return outcomes


def apply_agent_additions(watchlist: Table, requests: DataFrame) -> DataFrame:
    """Insert entries added by the agent, skipping existing ones, and return each request's outcome."""
    outcomes = materialize(edits.resolve_agent_additions(requests, watchlist.read()))
    watchlist.append(with_stored_price(outcomes.filter("status = 'success'")))
    return outcomes


def apply_removals(watchlist: Table, requests: DataFrame) -> DataFrame:
    """Delete entries removed by users and return each request's outcome."""
    outcomes = materialize(edits.resolve_removals(requests, watchlist.read()))
    watchlist.delete(outcomes.filter("status = 'success'"))
    return outcomes


def replay_requests(watchlist: Table, requests: DataFrame, quotes: DataFrame) -> None:
    """Apply additions and removals from the web and the agent as if they ran sequentially."""
    web_edits = edits.build_web_addition_edits(
        edits.resolve_web_additions(requests, quotes)
    )
    all_edits = materialize(
        web_edits.unionByName(edits.build_edits_without_quotes(requests))
    )
    watchlist.merge(edits.compute_replay_changes(all_edits, watchlist.read()))


def refresh_prices(watchlist: Table, prices: DataFrame, now: datetime) -> DataFrame:
    """Set each entry's price to its ticker's latest close, if any, and return the refreshed entries."""
    refreshed = materialize(refresh_entry_prices(watchlist.read(), prices, now))
    watchlist.merge(refreshed)
    return refreshed
