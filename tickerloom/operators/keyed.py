"""Deduplication, upserts and conflict resolution for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import filter_by_keys, is_small_input
from tickerloom.operators.ranking import top_k
from tickerloom.runtime import materialize

Keep = Literal["first", "last"]

_SORT_DIRECTIONS = {"first": F.asc, "last": F.desc}


def dedupe_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], keep: Keep
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first or last row according to ``order_by``."""
    direction = _SORT_DIRECTIONS[keep]
    return top_k(df, key, [direction(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def filter_new_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target``. Only the target's key columns are read."""
    return source.join(target.select(*key), list(key), "left_anti")


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing whole rows. ``changes`` must be unique by key."""
    return filter_new_rows(target, changes, key).unionByName(changes)


def get_rows_to_upsert(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep: Keep,
) -> DataFrame:
    """Deduplicate ``source`` and return the rows that are new or supersede the target row.

    The target also stores the ``order_by`` columns, so loads are idempotent and can arrive out of
    order. A target row with nulls in those columns was written externally and is treated as oldest.
    A large target is filtered to the source keys at scan time, so a small load shuffles little data.
    """
    deduped = dedupe_by_key(source, key, order_by, keep)
    if not is_small_input(target):
        deduped = materialize(deduped)
        target = filter_by_keys(target, deduped, key)
    version = F.struct(*order_by)
    target_version = F.col("_held")
    supersedes = (
        version < target_version if keep == "first" else version > target_version
    )
    existing = target.select(*key, version.alias("_held"))
    return (
        deduped.join(existing, list(key), "left")
        .filter(target_version.isNull() | supersedes)
        .drop("_held")
    )
