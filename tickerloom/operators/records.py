"""Operators for generic records and the cursor-based pagination used to fetch them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.operators.ranking import top_n
from tickerloom.runtime import materialize
from tickerloom.sources.record_feed import RECORD_ORDER
from tickerloom.sources.responses import with_document
from tickerloom.workers import map_batches

MAX_PAGES_PER_TASK = 100_000

_TRAVERSAL_SCHEMA = (
    "sync_id bigint, pages_walked bigint, items_walked bigint, last_page_id bigint"
)


def recent_records(deliveries: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently synced records, deduplicated to the latest delivery of each."""
    records = dedupe_by_key(deliveries, ["id"], RECORD_ORDER, "last")
    return top_n(
        records.drop("item_index"), [F.desc("synced_at"), "id"], limit, "record_rank"
    )


def traverse_cursors(
    fetches: DataFrame, max_pages_per_task: int = MAX_PAGES_PER_TASK
) -> DataFrame:
    """Traverse each sync from its first page and classify it as 'complete', 'broken' or 'loop'.

    A broken sync can be resumed from ``resume_cursor``. Syncs of up to ``max_pages_per_task`` pages
    are traversed in a single task; longer ones use distributed pointer doubling, with the same result.
    """
    pages = materialize(_build_page_links(fetches))
    page_counts = pages.groupBy("sync_id").agg(F.count("*").alias("page_count"))
    long_syncs = page_counts.filter(F.col("page_count") > max_pages_per_task)
    if long_syncs.isEmpty():
        traversals = _traverse_in_tasks(pages)
    else:
        long_syncs = materialize(long_syncs)
        short_traversals = _traverse_in_tasks(
            pages.join(long_syncs, "sync_id", "left_anti")
        )
        long_traversals = _traverse_by_pointer_doubling(
            pages.join(long_syncs, "sync_id", "left_semi")
        )
        traversals = short_traversals.unionByName(long_traversals)

    last_pages = pages.selectExpr(
        "page_id AS last_page_id", "next_cursor", "next_page_id"
    )
    outcome = (
        F.when(F.isnotnull("next_page_id"), "loop")
        .when(F.isnotnull("last_page_id") & F.isnull("next_cursor"), "complete")
        .otherwise("broken")
    )
    return (
        fetches.select("sync_id")
        .distinct()
        .join(page_counts, "sync_id", "left")
        .join(traversals.join(last_pages, "last_page_id"), "sync_id", "left")
        .fillna(0, ["page_count", "pages_walked", "items_walked"])
        .select(
            "sync_id",
            outcome.alias("outcome"),
            "pages_walked",
            "items_walked",
            F.when(F.isnull("next_page_id"), F.col("next_cursor")).alias(
                "resume_cursor"
            ),
            F.expr("page_count - pages_walked AS unreached_pages"),
        )
    )


def _build_page_links(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch per sync and cursor, with the ID of its next page."""
    valid_fetches = (
        with_document(
            repartition_small_input(fetches),
            "items array<struct<id: string>>, next_cursor string",
        )
        .filter("document IS NOT NULL")
        .selectExpr(
            "sync_id",
            "page_cursor",
            "fetched_at",
            "page_id",
            "nullif(document.next_cursor, '') AS next_cursor",
            "CAST(coalesce(array_size(document.items), 0) AS bigint) AS item_count",
        )
    )
    cursor_keys = ["sync_id", "page_cursor"]
    pages = materialize(
        dedupe_by_key(valid_fetches, cursor_keys, ["fetched_at", "page_id"], "last")
    )
    next_pages = pages.selectExpr(
        "sync_id", "page_cursor AS next_cursor", "page_id AS next_page_id"
    )
    linked_pages = pages.join(next_pages, ["sync_id", "next_cursor"], "left")
    return linked_pages.withColumn("is_first", F.isnull("page_cursor")).drop(
        "page_cursor", "fetched_at"
    )


def _traverse_in_tasks(pages: DataFrame) -> DataFrame:
    syncs = pages.groupBy("sync_id").agg(
        F.max(F.when(F.col("is_first"), F.col("page_id"))).alias("first_page_id"),
        F.collect_list(F.array("page_id", "next_page_id", "item_count")).alias("pages"),
    )
    return map_batches(
        syncs.filter("first_page_id IS NOT NULL"), _traverse_batches, _TRAVERSAL_SCHEMA
    )


def _traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_traverse_sync(**sync) for sync in batch.to_pylist()]
        )


def _traverse_sync(
    sync_id: int, first_page_id: int, pages: list[list[int]]
) -> dict[str, int]:
    unvisited = {
        page_id: (next_page_id, item_count)
        for page_id, next_page_id, item_count in pages
    }
    page_id, total_items = first_page_id, 0
    while page_id in unvisited:
        last_page_id = page_id
        page_id, item_count = unvisited.pop(page_id)
        total_items += item_count
    return {
        "sync_id": sync_id,
        "pages_walked": len(pages) - len(unvisited),
        "items_walked": total_items,
        "last_page_id": last_page_id,
    }


def _traverse_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    """Traverse cursor chains across the cluster using pointer doubling.

    Loop invariant: ``pointers`` maps each page to the one ``stride`` pages ahead, and ``visited``
    holds the first ``stride`` pages of each sync.
    """
    pointers = pages.filter("next_page_id IS NOT NULL").select(
        "page_id", "next_page_id"
    )
    visited = pages.filter("is_first").selectExpr("page_id", "0L AS step")
    stride, visited_count = 1, visited.count()
    while True:
        reached = visited.join(pointers, "page_id").select(
            "next_page_id", F.col("step") + stride
        )
        first_visits = (
            visited.union(reached).groupBy("page_id").agg(F.min("step").alias("step"))
        )
        visited = materialize(first_visits)
        previous_count = visited_count
        visited_count = visited.count()
        if visited_count == previous_count:
            break
        doubled_pointers = pointers.toDF("page_id", "via").join(
            pointers.toDF("via", "next_page_id"), "via"
        )
        pointers = materialize(doubled_pointers.drop("via"))
        stride *= 2
    return (
        pages.join(visited, "page_id")
        .groupBy("sync_id")
        .agg(
            F.count("*").alias("pages_walked"),
            F.sum("item_count").alias("items_walked"),
            F.max_by("page_id", "step").alias("last_page_id"),
        )
    )
