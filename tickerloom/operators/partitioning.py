"""Helpers for repartitioning small inputs, salting skewed keys and avoiding shuffles with broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom import files

MAX_BROADCAST_BYTES = 64 << 20

# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
ROWS_PER_SALT = 5_000
SALT = "_salt"

_MIN_TASK_BYTES = 128 << 10
_SPLIT_BYTES = 128 << 20

_BYTES_OF = {
    "string": "octet_length({})",
    "binary": "octet_length({})",
    "array<int>": "16 + 4L * array_size({})",
    "array<bigint>": "16 + 8L * array_size({})",
}


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across the available cores before expensive per-row work.

    Spark cannot split a Parquet row group, so a single task would otherwise parse or encode it all.
    Input with at least one file or one full split per core is returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if len(paths) >= num_cores:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    if num_partitions <= len(paths) or total_bytes >= num_cores * _SPLIT_BYTES:
        return df
    return df.repartition(num_partitions)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within Spark's auto-broadcast threshold.

    At this size, a shuffle is cheaper than the extra jobs needed to avoid it.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure ``df`` and return whether it fits in ``max_bytes``. Supports scalars and integer arrays."""
    size_exprs = [
        f"coalesce({_BYTES_OF[sql_type].format(f'`{name}`')}, 0)"
        for name, sql_type in df.dtypes
        if sql_type in _BYTES_OF or "<" in sql_type
    ]
    row_bytes_sql = " + ".join([f"{16 + 8 * len(df.columns)}L", *size_exprs])
    return (df.selectExpr(f"sum({row_bytes_sql})").collect()[0][0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within ``max_bytes``.

    The extra pass is worthwhile when the other join side holds vectors or documents: adaptive query
    execution (AQE) would only switch to a broadcast join after writing them all to shuffle files.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def salt_skewed_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    *,
    salt_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both DataFrames so they can be joined on ``on`` plus the salt.

    Rows with a hot key in ``skewed_df`` are assigned a salt by hashing ``salt_by``. In
    ``other_df``, only rows with those keys are replicated, once per salt.
    """
    key_hash = F.xxhash64(*on)
    hot_keys = F.broadcast(
        skewed_df.groupBy(key_hash.alias("_hot_key"))
        .agg(F.expr(f"ceil(count(*) / {rows_per_salt}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    is_hot_key = key_hash == F.col("_hot_key")
    num_salts_sql = f"least(coalesce(_salts, 1), {MAX_SALTS})"

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, is_hot_key, "left")
            .withColumn(SALT, salt)
            .drop("_hot_key", "_salts")
        )

    hashed_salt = F.pmod(F.xxhash64(*salt_by), F.expr(num_salts_sql))
    return add_salt(skewed_df, hashed_salt), add_salt(
        other_df, F.expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the left side's hot keys to spread them across tasks.

    AQE only splits a skewed partition when both sides come directly from a shuffle, and it detects
    skew by input size alone. It therefore misses joins against per-key aggregates and joins with
    high fan-out.
    """
    left, right = salt_skewed_keys(
        skewed_df, other_df, on, salt_by=salt_by, rows_per_salt=rows_per_salt
    )
    return left.join(right, [*on, SALT], how).drop(SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, falling back to a salted shuffle join.

    ``lookup_df`` is evaluated twice, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, salt_by=salt_by)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join a large ``df`` to a materialized ``keys_df``, avoiding a shuffle if there are few keys."""
    keys = keys_df.select(*key)
    return df.join(
        keys if is_small_input(df) else broadcast_if_small(keys), list(key), "left_semi"
    )
