"""Quarantine records skipped during ingestion so that nothing is dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.operators.audits import feed_quarantine
from tickerloom.sources.lake import Lake


def quarantine_feeds(
    lake: Lake,
    news_responses: DataFrame,
    price_responses: DataFrame,
    record_pages: DataFrame,
) -> DataFrame:
    """Append new invalid responses and items, with their raw text, to the ``feed_quarantine`` table.

    Returns the added rows.
    """
    invalid_records = feed_quarantine(news_responses, price_responses, record_pages)
    table = lake.table_for(
        invalid_records, "feed_quarantine", key=["feed", "source_id", "item_index"]
    )
    return table.append_unseen(invalid_records)
