"""DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import broadcast_if_small


def select_doc_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text")).filter(
        "doc_id IS NOT NULL"
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with the materialized ``rejected_df`` on ``doc_id``, keeping all document columns."""
    rejected_ids_df = broadcast_if_small(
        rejected_df.select(F.col("doc_id").alias("rejected_id"))
    )
    return docs_df.join(
        rejected_ids_df,
        docs_df["doc_id"] == rejected_ids_df["rejected_id"],
        "left_anti",
    )


def with_total_before(rows: DataFrame, part: str, amount: str, name: str) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over all preceding partitions, to make local counts global.

    The global window processes only one row per ``part`` value, each of which identifies a task-sized
    partition. ``rows`` is scanned twice.
    """
    totals_df = rows.groupBy(part).agg(F.expr(f"sum({amount}) AS total"))
    preceding_total = F.sum("total").over(Window.orderBy(part)) - F.col("total")
    return rows.join(
        broadcast_if_small(totals_df.select(part, preceding_total.alias(name))), part
    )
