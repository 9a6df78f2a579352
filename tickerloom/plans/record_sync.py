"""Ingestion job for generic records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickerloom.operators.keyed import get_rows_to_upsert
from tickerloom.runtime import materialize
from tickerloom.sources.lake import Table
from tickerloom.sources.record_feed import RECORD_ORDER, scan_paged_records

log = logging.getLogger(__name__)


def sync_records(records: Table, pages: DataFrame) -> int:
    """Upsert the latest delivered version of each record, unless the table already has a newer one.

    Returns the number of record versions applied, including those superseded by a later one.
    """
    versions = materialize(scan_paged_records(pages.dropDuplicates(["page_id"])))
    records.merge(
        get_rows_to_upsert(versions, records.read(), ["id"], RECORD_ORDER, "last")
    )
    applied_count = versions.count()
    log.info("Applied %d items to %s", applied_count, records.spec.name)
    return applied_count
