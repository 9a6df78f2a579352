"""Streaming job that applies the agent's watchlist edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.keyed import filter_new_rows
from tickerloom.operators.watchlist_edits import (
    PAIR_KEY,
    get_effective_edits,
    entries_to_edits,
    build_edits_without_quotes,
)
from tickerloom.runtime import materialize
from tickerloom.schemas import WATCHLIST, TableSpec
from tickerloom.sources.lake import Table
from tickerloom.streaming.runner import StreamRun

EDIT_HISTORY = TableSpec(
    "watchlist_edit_history",
    {
        "symbol": "string",
        "email": "string",
        "edit_id": "string",
        "requested_at": "timestamp",
        "request_id": "bigint",
        "action": "string",
        "latest_price": WATCHLIST.columns["latest_price"],
    },
    key=("symbol", "email", "edit_id"),
    required=("requested_at", "action"),
)


def stream_agent_edits(
    requests: DataFrame, history: Table, watchlist: Table, config: StreamRun
) -> StreamingQuery:
    """Apply the agent's edits to the watchlist in request order, regardless of arrival order.

    A late removal can fall between two additions and make the second take effect, so ``history``
    stores every edit per (symbol, email) pair, along with the pair's initial watchlist entry. Each
    batch recomputes the affected pairs from this history.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        edits = materialize(build_edits_without_quotes(batch_df))
        affected_keys = materialize(edits.select(*PAIR_KEY).distinct())
        existing_edits = materialize(
            history.read().join(affected_keys, PAIR_KEY, "left_semi")
        )
        new_keys = filter_new_rows(
            affected_keys, existing_edits.select(*PAIR_KEY).distinct(), PAIR_KEY
        )
        baseline_edits = entries_to_edits(
            watchlist.read().join(new_keys, PAIR_KEY, "left_semi")
        )

        edit_id = F.coalesce(F.col("request_id").cast("string"), F.lit("original"))
        incoming_edits = edits.unionByName(baseline_edits).withColumn(
            "edit_id", edit_id
        )
        appended_edits = history.append(
            filter_new_rows(incoming_edits, existing_edits, EDIT_HISTORY.key)
        )
        watchlist.merge(
            get_effective_edits(existing_edits.unionByName(appended_edits)).filter(
                "request_id IS NOT NULL"
            )
        )

    return config.start(
        requests.filter("channel = 'agent'"), process_batch, history, watchlist
    )
