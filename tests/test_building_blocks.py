import random
import time
from operator import length_hint
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at, frame, get_physical_plan, collect_tuples
from tickerloom.operators.as_of import as_of_join
from tickerloom.operators.keyed import dedupe_by_key, upsert, get_rows_to_upsert
from tickerloom.operators.partitioning import (
    broadcast_if_small,
    salted_join,
    repartition_small_input,
)
from tickerloom.operators.ranking import number_rows, top_k
from tickerloom.workers import map_with_prefetch


def make_skewed_df(spark, num_rows=3000):
    """Create a skewed DataFrame in which about half of the rows have key 0."""
    return spark.range(num_rows).selectExpr("id", "IF(id % 2 = 0, 0, id % 101) AS key")


def test_number_rows_handles_group_spanning_multiple_partitions(spark, scattered):
    numbered_df = number_rows(
        make_skewed_df(spark), ["key"], [F.desc("id")], "number", "size"
    )
    rows = collect_tuples(numbered_df, "id", "key", "number", "size")
    group_sizes = Counter(key for _, key, _, _ in rows)
    running_counts = Counter()
    assert len(rows) == 3000
    for _, key, row_number, group_size in reversed(rows):
        running_counts[key] += 1
        assert (row_number, group_size) == (running_counts[key], group_sizes[key])


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_for_small_and_large_k(spark, scattered, k):
    top_df = top_k(
        make_skewed_df(spark).filter("id % 2 = 0"), ["key"], ["id"], k, "rank"
    )
    assert dict(top_df.dtypes)["rank"] == "int"
    assert collect_tuples(top_df, "rank", "id") == [(i + 1, 2 * i) for i in range(k)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, scattered, how):
    left_df = make_skewed_df(spark).union(
        frame(spark, "id long, key long", [(-1, None)])
    )
    right_df = frame(
        spark, "key long, value string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    salted_df = salted_join(
        left_df, right_df, ["key"], how, salt_by=["id"], rows_per_salt=50
    )
    assert collect_tuples(salted_df) == collect_tuples(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, scattered):
    left_df = make_skewed_df(spark)
    joined_df = salted_join(
        left_df,
        left_df.groupBy("key").count(),
        ["key"],
        salt_by=["id"],
        rows_per_salt=50,
    )
    partition_counts = Counter(
        partition_id
        for (partition_id,) in collect_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_counts.values()) < 3000 / 4


def test_broadcast_if_small_respects_size_limit(spark, scattered):
    left_df = spark.range(100)
    names_df = spark.range(100).withColumn("name", F.repeat(F.lit("x"), 100))
    assert "BroadcastHashJoin" in get_physical_plan(
        left_df.join(broadcast_if_small(names_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        left_df.join(broadcast_if_small(names_df, max_bytes=10_000), "id")
    )


def test_repartitions_single_file_input_unless_tiny(spark, data_root):
    def is_repartitioned(path):
        return "Exchange" in get_physical_plan(
            repartition_small_input(spark.read.parquet(str(data_root / path)))
        )

    assert is_repartitioned("sf0.1/documents.parquet") == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert not is_repartitioned("sf0.001/watchlist.parquet")


def test_first_and_last_write_wins(spark):
    df = frame(
        spark, "key string, turn int, value string", [("a", 2, None), ("a", 1, "old")]
    )
    assert collect_tuples(dedupe_by_key(df, ["key"], ["turn"], "first")) == [
        ("a", 1, "old")
    ]
    latest_df = dedupe_by_key(df, ["key"], ["turn"], "last")
    existing_df = frame(
        spark, "key string, turn int, value string", [("a", 0, "x"), ("b", 0, "y")]
    )
    assert collect_tuples(upsert(existing_df, latest_df, ["key"])) == [
        ("a", 2, None),
        ("b", 0, "y"),
    ]


def test_existing_row_with_null_order_column_is_treated_as_oldest(spark):
    schema = "key string, turn int"
    existing_df = frame(
        spark, schema, [("plain", None), ("early", 1), ("same", 5), ("late", 9)]
    )
    incoming_df = frame(
        spark, schema, [(key, 5) for key in ("plain", "early", "same", "late", "new")]
    )

    def get_upsert_keys(keep):
        return {
            key
            for key, _ in collect_tuples(
                get_rows_to_upsert(incoming_df, existing_df, ["key"], ["turn"], keep)
            )
        }

    assert get_upsert_keys("first") == {"late", "new"}
    assert get_upsert_keys("last") == {"plain", "early", "new"}


@pytest.mark.parametrize("bucket_seconds", [60, 600, 10**9])
def test_as_of_join_matches_brute_force(spark, scattered, bucket_seconds):
    rng = random.Random(2)
    probes = [(n, rng.choice("aaabcx"), at(rng.randrange(-5, 120))) for n in range(300)]
    events = [
        (n, rng.choice("aaabcy"), at(rng.randrange(100)), rng.choice([None, n]))
        for n in range(60)
    ]
    joined_df = as_of_join(
        frame(spark, "probe int, key string, asked timestamp", probes),
        frame(spark, "event int, key string, happened timestamp, value int", events),
        key="key",
        probe_time="asked",
        event_time="happened",
        tiebreak="event",
        into="match",
        bucket_seconds=bucket_seconds,
    )

    def find_latest_event(key, probe_time):
        candidates = [
            (event_time, n, value)
            for n, k, event_time, value in events
            if k == key and event_time <= probe_time
        ]
        return max(candidates, default=(None, None, None))[1:]

    expected = [
        (n, *find_latest_event(key, probe_time)) for n, key, probe_time in probes
    ]
    assert collect_tuples(joined_df, "probe", "match.event", "match.value") == expected


@pytest.mark.parametrize(("max_bytes", "unread"), [(1000, 0), (16, 2)])
def test_prefetch_is_bounded_while_consumer_is_stalled(max_bytes, unread):
    batches = iter([np.int64(n) for n in range(5)])
    outputs = map_with_prefetch(
        lambda inputs: (10 * n for n in inputs), batches, 0.01, max_bytes
    )
    first = next(outputs)
    time.sleep(0.5)
    assert length_hint(batches) == unread
    assert [first, *outputs] == [0, 10, 20, 30, 40]


def test_as_of_join_distributes_probes_with_same_timestamp_across_partitions(
    spark, scattered
):
    probes_df = spark.range(100_000).select(
        "id", F.lit("a").alias("key"), F.lit(at(5)).alias("asked")
    )
    events_df = frame(
        spark,
        "event int, key string, happened timestamp",
        [(n, "a", at(n)) for n in range(9)],
    )
    time_columns = {"probe_time": "asked", "event_time": "happened"}
    joined_df = as_of_join(
        probes_df, events_df, key="key", tiebreak="event", into="match", **time_columns
    )
    partition_counts = collect_tuples(
        joined_df.groupBy("match.event", F.spark_partition_id()).count(),
        "event",
        "count",
    )
    assert {event for event, _ in partition_counts} == {5}
    assert (
        sum(count for _, count in partition_counts)
        == 100_000
        > 2 * max(count for _, count in partition_counts)
    )
