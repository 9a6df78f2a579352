"""As-of (point-in-time) join, which Spark's DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.partitioning import SALT, salt_skewed_keys
from tickerloom.runtime import materialize


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    *,
    key: str,
    probe_time: str,
    event_time: str,
    tiebreak: str,
    into: str,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Join each probe to the latest event with the same key at or before its time, as a nullable struct.

    Probes and events are unioned and forward-filled, which avoids a range join. Each key's rows are
    partitioned into time buckets that are scanned independently, and buckets skewed by many probes
    are salted. Each bucket is seeded with the latest event from earlier buckets, computed from one
    aggregate per key and bucket.

    Args:
        tiebreak: Column that breaks ties between events at the same time. The greatest value is used.
        into: Name of the output column, a struct of the event's columns other than ``key``.
    """

    def with_time_bucket(df: DataFrame, time_col: str) -> DataFrame:
        bucket_id = F.floor(F.unix_seconds(time_col) / bucket_seconds)
        return df.withColumns({"_time": F.col(time_col), "_bucket": bucket_id})

    bucket_keys = [key, "_bucket"]
    value_cols = [name for name in events.columns if name not in (key, event_time)]
    bucketed_probes = with_time_bucket(probes, probe_time).withColumn(
        "_is_probe", F.lit(True)
    )
    deduped_events = materialize(
        dedupe_by_key(events, [key, event_time], [tiebreak], "last")
    )
    bucketed_events = with_time_bucket(deduped_events, event_time).select(
        *bucket_keys, "_time", F.struct(event_time, *value_cols).alias(into)
    )

    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        bucketed_probes.unionByName(bucketed_events, allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(F.max(into).alias(into), F.max("_is_probe").alias("_is_probed"))
        .withColumn(into, F.last(into, ignorenulls=True).over(prior_buckets_window))
        .filter(F.col("_is_probed") & F.isnotnull(into))
        .drop("_is_probed")
    )
    all_events = bucketed_events.unionByName(seed_events, allowMissingColumns=True)
    bucketed_probes, all_events = salt_skewed_keys(
        bucketed_probes, all_events, bucket_keys, salt_by=probes.columns
    )

    # Nulls sort first, so the seed event starts its bucket and events precede probes with the same time.
    fill_window = (
        Window.partitionBy(*bucket_keys, SALT)
        .orderBy("_time", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_probes.unionByName(all_events, allowMissingColumns=True)
        .withColumn(into, F.last(into, ignorenulls=True).over(fill_window))
        .filter("_is_probe")
        .select(*probes.columns, into)
    )
