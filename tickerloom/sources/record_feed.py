"""Record feed parsing: cursor-paginated responses containing arbitrary JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.sources.responses import (
    extract_json_field,
    extract_json_items,
    with_document,
)

BODY_FIELDS = "items array<string>, next_cursor string"

RECORD_ORDER = ("synced_at", "page_id", "item_index")


def scan_paged_records(pages: DataFrame) -> DataFrame:
    """Return one record table row per item with a non-null id, regardless of its other fields."""
    items = with_document(pages, BODY_FIELDS).select(
        "page_id",
        F.posexplode(extract_json_items("items")).alias("item_index", "payload"),
        F.col("fetched_at").alias("synced_at"),
    )
    record_id = evaluate_once(extract_json_field("payload", "id")).alias("id")
    return items.select(record_id, "*").filter("id IS NOT NULL")
