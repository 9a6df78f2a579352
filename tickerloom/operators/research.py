"""Validation and ID assignment for research notes and analysis reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import normalize_symbol, null_to_empty, strip
from tickerloom.operators.ranking import number_rows
from tickerloom.operators.requests import deduplicate_requests


@dataclass(frozen=True)
class EntryKind:
    """A research entry type, with its save operation and the user-facing name of its body field."""

    name: str
    operation: str
    body_name: str


NOTE = EntryKind("note", "note_save", "note")
REPORT = EntryKind("report", "report_save", "analysis")


def validate_entries(requests: DataFrame, kind: EntryKind) -> DataFrame:
    """Clean each save request and set ``error`` to the name of its first empty required field."""
    cleaned = deduplicate_requests(
        requests,
        [kind.operation],
        *(
            null_to_empty(strip(name)).alias(name)
            for name in ("email", "title", "body")
        ),
        normalize_symbol(F.nullif("symbol", F.lit(""))).alias("symbol"),
        F.col("requested_at").alias("created_at"),
    )
    error = (
        F.when(F.col("title") == "", "title")
        .when(F.col("body") == "", kind.body_name)
        .when(F.col("email") == "", "email")
    )
    return cleaned.withColumn("error", error)


def assign_entry_ids(entries: DataFrame, existing_entries: DataFrame) -> DataFrame:
    """Add a sequential ``entry_id`` in creation order, continuing from the highest existing ID."""
    max_entry_id = existing_entries.agg(
        F.greatest(F.max("entry_id"), F.lit(0))
    ).scalar()
    numbered = number_rows(entries, [], ["created_at", "request_id"], "entry_id")
    return numbered.withColumn("entry_id", F.col("entry_id") + max_entry_id)
