"""Ranking operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.runtime import materialize

Order = Sequence[Column | str]

# Up to this k, Spark applies a partial per-group limit in each task before the shuffle.
MAX_PARTIAL_TOP_K = 1000


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``."""
    if k < MAX_PARTIAL_TOP_K:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
    top_rows = number_rows(df, group_by, order_by, rank_col).filter(
        F.col(rank_col) <= k
    )
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("int"))


def top_n(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows overall, ranked from 1. The global window runs after the limit."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    row_number_col: str,
    group_size_col: str | None = None,
) -> DataFrame:
    """Assign consecutive 1-based row numbers within each group, for groups of any size.

    Range partitioning spreads the sorted rows evenly, splitting large groups across partitions. A
    row's number is its position in its partition plus the group's row count in earlier partitions,
    so window functions only run over one count per group and partition.

    Args:
        group_by: Non-null grouping columns. Leave empty for a single global sequence.
        order_by: Sort order, which must have no ties within a group.
        row_number_col: Name of the new bigint column.
        group_size_col: Optional name of an additional column holding the size of the row's group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy(*group_by).orderBy("_slice")
    full_group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *group_by,
            "_slice",
            (F.sum("_rows").over(cumulative_window) - F.col("_last")).alias("_shift"),
            F.sum("_rows").over(full_group_window).alias("_size"),
        )
    )
    if not group_by:
        # Safe to broadcast: only one row per partition.
        offsets = F.broadcast(offsets)
    new_columns = [(F.col("_place") + F.col("_shift")).alias(row_number_col)]
    if group_size_col:
        new_columns.append(F.col("_size").alias(group_size_col))
    return partitioned.join(offsets, [*group_by, "_slice"]).select(
        *df.columns, *new_columns
    )
