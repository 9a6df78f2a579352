"""Queries on the paginated feed of generic records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import timestamp_literal
from tickerloom.operators import records
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.plans.record_sync import sync_records
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import RECORD_PAGES, RECORDS
from tickerloom.sources import record_feed
from tickerloom.sources.lake import Snapshot

FIRST_SYNC_AT = datetime(2024, 1, 28, tzinfo=UTC)


def scan_paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed item with a non-null ID, including duplicates."""
    pages = Snapshot(spark, data_dir)[RECORD_PAGES]
    return record_feed.scan_paged_records(pages.dropDuplicates(["page_id"]))


SCAN_PAGED_RECORDS_SQL = f"""
SELECT item ->> '$.id' AS id, page_id, item_index, {sql.to_spark_json("item")} AS payload,
       {sql.to_utc("fetched_at")} AS synced_at
FROM {sql.explode_items("record_pages", "items")}
WHERE id IS NOT NULL
"""


def record_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records in two batches split at ``FIRST_SYNC_AT`` and return the full table."""
    data = Snapshot(spark, data_dir)
    table = data.branch().table(RECORDS)
    pages = data[RECORD_PAGES]
    is_first_batch = F.col("fetched_at") < timestamp_literal(FIRST_SYNC_AT)
    sync_records(table, pages.filter(is_first_batch))
    sync_records(table, pages.filter(~is_first_batch))
    return table.read()


RECORD_SYNC_SQL = f"""
SELECT * FROM ({SCAN_PAGED_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY synced_at DESC, page_id DESC, item_index DESC) = 1
"""


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently synced records."""
    pages = repartition_small_input(Snapshot(spark, data_dir)[RECORD_PAGES])
    return records.recent_records(record_feed.scan_paged_records(pages))


RECENT_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY synced_at DESC, id) AS INTEGER) AS record_rank,
       id, page_id, payload, synced_at
FROM ({RECORD_SYNC_SQL}) QUALIFY record_rank <= 100
"""


def record_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion status and resume cursor for each paginated sync."""
    return records.traverse_cursors(Snapshot(spark, data_dir)[RECORD_PAGES])


RECORD_CURSOR_WALK_SQL = f"""
WITH RECURSIVE good AS (
    SELECT sync_id, page_cursor, nullif(document ->> '$.next_cursor', '') AS next_cursor,
           coalesce(json_array_length(document, '$.items'), 0) AS items
    FROM {sql.parse_responses("record_pages")} WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_id, page_cursor
                               ORDER BY fetched_at DESC, page_id DESC) = 1),
visited AS (
    SELECT * FROM good WHERE page_cursor IS NULL
    UNION
    SELECT good.* FROM visited
    JOIN good ON good.sync_id = visited.sync_id AND good.page_cursor = visited.next_cursor),
walks AS (
    SELECT v.sync_id, count(*) AS pages, CAST(sum(v.items) AS BIGINT) AS items,
           bool_or(v.next_cursor IS NULL) AS ends,
           max(v.next_cursor) FILTER (good.sync_id IS NULL) AS dead_end
    FROM visited v LEFT JOIN good ON good.sync_id = v.sync_id AND good.page_cursor = v.next_cursor
    GROUP BY ALL)
SELECT sync_id,
       CASE WHEN ends THEN 'complete' WHEN pages > 0 AND dead_end IS NULL THEN 'loop'
            ELSE 'broken' END AS outcome,
       coalesce(pages, 0) AS pages_walked, coalesce(items, 0) AS items_walked,
       dead_end AS resume_cursor,
       (SELECT count(*) FROM good WHERE good.sync_id = s.sync_id) - coalesce(pages, 0)
           AS unreached_pages
FROM (SELECT DISTINCT sync_id FROM record_pages) s LEFT JOIN walks USING (sync_id)
"""
