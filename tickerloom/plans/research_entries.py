"""Job that saves research notes and analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.keyed import filter_new_rows
from tickerloom.operators.research import EntryKind, assign_entry_ids, validate_entries
from tickerloom.runtime import materialize
from tickerloom.sources.lake import Table


def save_entries(entries: Table, requests: DataFrame, kind: EntryKind) -> DataFrame:
    """Append valid entries of the given kind with new sequential IDs and return each request's outcome.

    Each entry stores its ``request_id``, so rerunning the same requests writes no duplicates and
    returns the same IDs.
    """

    def read_entries() -> DataFrame:
        return entries.read().filter(F.col("kind") == kind.name)

    validated = materialize(validate_entries(requests, kind))
    new_entries = filter_new_rows(
        validated.filter("error IS NULL"), read_entries(), ["request_id"]
    )
    entries.append(
        assign_entry_ids(new_entries, read_entries()).withColumn(
            "kind", F.lit(kind.name)
        )
    )
    return validated.join(
        read_entries().select("request_id", "entry_id"), "request_id", "left"
    ).select(
        "request_id",
        "entry_id",
        "email",
        "symbol",
        "title",
        F.col("body").alias(kind.body_name),
        F.when(F.isnull("error"), F.col("created_at")).alias("created_at"),
        "error",
    )
