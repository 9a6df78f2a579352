"""Resolve add and remove requests into watchlist changes.

Rules differ by channel. Web requests require a well-formed ticker, take the price from the latest
quote, and upsert the entry. Agent requests accept any symbol, may supply their own price, and
insert only if the entry is absent. Requests are normalised; stored keys never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import is_ticker, normalize_symbol, null_to_empty, strip
from tickerloom.operators.keyed import dedupe_by_key, filter_new_rows
from tickerloom.operators.partitioning import salted_join
from tickerloom.operators.price_requests import with_latest_quote
from tickerloom.operators.requests import REQUEST_ORDER, deduplicate_requests
from tickerloom.operators.watchlists import with_stored_price
from tickerloom.schemas import WATCHLIST
from tickerloom.sources.lake import DELETED_COLUMN

ADD, REMOVE = "watch_add", "watch_remove"

PAIR_KEY = list(WATCHLIST.key)

# An edit's action is 'insert' (if the pair is absent), 'overwrite' or 'delete'.
EDIT_COLUMNS = (*PAIR_KEY, *REQUEST_ORDER, "action", "latest_price")


def _normalize_edit_requests(requests: DataFrame, *operations: str) -> DataFrame:
    symbol = null_to_empty(normalize_symbol("symbol"))
    email = null_to_empty(strip("email"))
    is_valid_symbol = F.when(F.col("channel") == "web", is_ticker(symbol)).otherwise(
        symbol != ""
    )
    return deduplicate_requests(
        requests,
        operations,
        symbol.alias("symbol"),
        email.alias("email"),
        "requested_at",
        "operation",
        "latest_price",
        (is_valid_symbol & (email != "")).alias("is_valid"),
    )


def _with_status(
    requests: DataFrame, successes: DataFrame, default_status: str
) -> DataFrame:
    """Add ``status``, joining on ``request_id`` to avoid skew from frequently edited pairs."""
    outcomes = successes.select("request_id", F.lit("success").alias("outcome"))
    status = F.when(~F.col("is_valid"), "error").otherwise(
        F.coalesce("outcome", F.lit(default_status))
    )
    return requests.join(outcomes, "request_id", "left").withColumn("status", status)


def _get_first_valid_per_pair(requests: DataFrame) -> DataFrame:
    return dedupe_by_key(requests.filter("is_valid"), PAIR_KEY, REQUEST_ORDER, "first")


def _value_if_success(column_name: str) -> Column:
    return F.when(F.col("status") == "success", F.col(column_name))


def normalize_web_additions(requests: DataFrame) -> DataFrame:
    """Return normalised web additions with an ``is_valid`` flag."""
    return _normalize_edit_requests(requests.filter("channel = 'web'"), ADD)


def status_from_quote() -> Column:
    """Derive the status of a web addition from its ``quote``."""
    return (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.expr("quote.answered IS NOT TRUE"), "unknown")
        .when(F.isnull("quote.latest_price"), "no_price")
        .otherwise("success")
    )


def resolve_web_additions(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Resolve each web addition to 'success' with a price, or to 'invalid', 'unknown' or 'no_price'."""
    price = _value_if_success("quote.latest_price").alias("latest_price")
    return (
        with_latest_quote(
            normalize_web_additions(requests),
            quotes,
            "symbol",
            "answered",
            "latest_price",
        )
        .withColumn("status", status_from_quote())
        .select("request_id", *PAIR_KEY, "status", price, "requested_at")
    )


def resolve_agent_additions(requests: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Resolve each agent addition to 'success' with the values to insert, or to 'exists' or 'error'."""
    additions = _normalize_edit_requests(requests.filter("channel = 'agent'"), ADD)
    inserted = filter_new_rows(
        _get_first_valid_per_pair(additions), watchlist, PAIR_KEY
    )
    return _with_status(additions, inserted, "exists").select(
        "request_id",
        *PAIR_KEY,
        "status",
        _value_if_success("latest_price").alias("latest_price"),
        _value_if_success("requested_at").alias("updated_at"),
    )


def resolve_removals(requests: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Resolve each removal to 'success', 'not_found' or 'error'."""
    removals = _normalize_edit_requests(requests, REMOVE)
    deleted = _get_first_valid_per_pair(removals).join(watchlist, PAIR_KEY, "left_semi")
    return _with_status(removals, deleted, "not_found").select(
        "request_id", *PAIR_KEY, "status"
    )


def build_edits_without_quotes(requests: DataFrame) -> DataFrame:
    """Build edits from valid requests that need no quote: all removals and agent additions."""
    is_removal = F.col("operation") == REMOVE
    eligible_requests = requests.filter(is_removal | (F.col("channel") == "agent"))
    return (
        with_stored_price(_normalize_edit_requests(eligible_requests, ADD, REMOVE))
        .filter("is_valid")
        .withColumn("action", F.when(is_removal, "delete").otherwise("insert"))
        .select(*EDIT_COLUMNS)
    )


def build_web_addition_edits(resolved_additions: DataFrame) -> DataFrame:
    """Build 'overwrite' edits from successful web additions."""
    accepted = with_stored_price(resolved_additions.filter("status = 'success'"))
    return accepted.withColumn("action", F.lit("overwrite")).select(*EDIT_COLUMNS)


def entries_to_edits(watchlist: DataFrame) -> DataFrame:
    """Convert stored entries to edits with a null ``request_id``, which sort before all other edits."""
    return watchlist.selectExpr(
        *PAIR_KEY,
        "updated_at AS requested_at",
        "CAST(NULL AS bigint) AS request_id",
        "'overwrite' AS action",
        "latest_price",
    )


def get_effective_edits(edits: DataFrame) -> DataFrame:
    """Return the edit that determines each pair's final state when all edits are applied in order.

    An overwrite or delete resets the pair, superseding earlier edits. If the last reset is a delete,
    or there is no reset, the first subsequent insert (if any) takes effect. Otherwise the last reset
    does. This needs two aggregations and avoids replaying each pair's history sequentially.
    """
    sequenced_edits = edits.withColumn(
        "turn", F.struct(F.isnotnull("request_id"), *REQUEST_ORDER)
    )
    resets = dedupe_by_key(
        sequenced_edits.filter("action != 'insert'"), PAIR_KEY, ["turn"], "last"
    )
    last_reset = resets.select(*PAIR_KEY, F.col("turn").alias("reset_turn"))
    inserts = sequenced_edits.filter("action = 'insert'")
    later_inserts = (
        salted_join(inserts, last_reset, PAIR_KEY, "left", salt_by=["request_id"])
        .filter("reset_turn IS NULL OR turn > reset_turn")
        .drop("reset_turn")
    )
    candidates = resets.unionByName(later_inserts).withColumn(
        DELETED_COLUMN, F.col("action") == "delete"
    )
    effective_edits = dedupe_by_key(
        candidates, PAIR_KEY, [DELETED_COLUMN, "turn"], "first"
    )
    return effective_edits.withColumnRenamed("requested_at", "updated_at").drop(
        "turn", "action"
    )


def compute_replay_changes(edits: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows to merge into the watchlist to match applying all edits in order."""
    affected_entries = watchlist.join(
        edits.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
    )
    effective_edits = get_effective_edits(
        edits.unionByName(entries_to_edits(affected_entries))
    )
    return effective_edits.filter("request_id IS NOT NULL")
