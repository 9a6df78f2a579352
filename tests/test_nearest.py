import math
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, frame, rows_of, collect_tuples
from tickerloom.operators.nearest import nearest, nearest_in_blocks, part_of

EMBEDDING_DIM = 6

QUERY_SCHEMA = (
    "query_id long, embedding array<double>, k int, earliest long, latest long"
)
CORPUS_SCHEMA = "id string, embedding array<double>, topic string, moment long"

SEARCH_METHODS = {
    "broadcast": nearest,
    "too many to broadcast": partial(nearest, max_broadcast_bytes=0),
    "small blocks": partial(nearest_in_blocks, block_rows=16),
    "one bundle": partial(
        nearest_in_blocks, block_rows=64, bundle_of=lambda _: part_of(F.lit("all"))
    ),
}


@pytest.fixture(params=SEARCH_METHODS)
def search(request):
    return partial(SEARCH_METHODS[request.param], width=EMBEDDING_DIM)


def make_random_case(seed, max_distinct_ids):
    """Generate random queries and a corpus in which a third of the vectors are scaled copies of one vector."""
    rng = random.Random(seed)

    def random_vector():
        return [rng.gauss(0, 1) for _ in range(EMBEDDING_DIM)]

    def maybe_null(value):
        return rng.choice([None, value])

    base_vector = random_vector()
    vectors = [random_vector() for _ in range(120)] + [
        [x * rng.choice([1, 3]) for x in base_vector] for _ in range(60)
    ]
    vectors += [
        None,
        [0.0] * EMBEDDING_DIM,
        [1.0],
        [math.nan] * EMBEDDING_DIM,
        [None] + [1.0] * (EMBEDDING_DIM - 1),
    ]
    rng.shuffle(vectors)
    corpus = [
        {
            "id": f"é{n % max_distinct_ids}",
            "embedding": v,
            "topic": rng.choice(["a", "a", "b", None]),
            "moment": maybe_null(n),
        }
        for n, v in enumerate(vectors)
    ]
    queries = [
        {
            "query_id": n,
            "embedding": base_vector if n < 3 else random_vector(),
            "k": rng.choice([1, 4, 70, 500]),
            "earliest": maybe_null(rng.randrange(100)),
            "latest": maybe_null(rng.randrange(50, 185)),
        }
        for n in range(24)
    ]
    return queries, corpus


def expected_hits(queries, get_candidates):
    return [
        {
            "query_id": query["query_id"],
            "rank": rank,
            "id": hit_id,
            "distance": float(distance),
        }
        for query in queries
        for rank, (distance, hit_id) in enumerate(
            brute_force.rank_by_distance(
                query["embedding"], get_candidates(query), EMBEDDING_DIM
            )[: query["k"]],
            1,
        )
    ]


def collect_hits(hits_df):
    return rows_of(hits_df.select("query_id", "rank", "id", "distance"))


@pytest.mark.parametrize("ids", [1000, 30])
def test_hits_match_brute_force(spark, search, ids):
    queries, corpus = make_random_case(4, ids)
    unbounded_queries_df = frame(spark, QUERY_SCHEMA, queries).drop(
        "earliest", "latest"
    )
    hits_df = search(
        unbounded_queries_df,
        frame(spark, CORPUS_SCHEMA, corpus),
        repeated_ids=ids < len(corpus),
    )
    assert_same_rows(
        collect_hits(hits_df), expected_hits(queries, lambda query: corpus)
    )


def test_scope_and_bounds_apply_before_ranking(spark, search):
    queries, corpus = make_random_case(5, 1000)
    topics = {
        n: [[None], ["a"], ["a", "b"], ["unknown"], []][n % 5]
        for n in range(len(queries))
    }
    scope_df = frame(
        spark,
        "query_id long, topic string",
        [(n, t) for n in topics for t in topics[n]],
    )
    hits_df = search(
        frame(spark, QUERY_SCHEMA, queries),
        frame(spark, CORPUS_SCHEMA, corpus).withColumn("part", part_of("topic")),
        scope=scope_df.select(
            "query_id", F.when(F.isnotnull("topic"), part_of("topic")).alias("part")
        ),
    )

    def get_candidates(query):
        query_topics = topics[query["query_id"]]
        rows = [
            row
            for row in corpus
            if query_topics == [None] or row["topic"] in query_topics
        ]
        if query["earliest"] is not None:
            rows = [
                r
                for r in rows
                if r["moment"] is not None and r["moment"] >= query["earliest"]
            ]
        if query["latest"] is not None:
            rows = [
                r
                for r in rows
                if r["moment"] is not None and r["moment"] <= query["latest"]
            ]
        return rows

    assert_same_rows(collect_hits(hits_df), expected_hits(queries, get_candidates))


def test_ties_break_by_smallest_id_at_end_of_large_partition(spark):
    constant_embedding = F.lit([1.0] * EMBEDDING_DIM).alias("embedding")
    corpus_df = spark.range(25_000, 0, -1, numPartitions=1).select(
        "id", constant_embedding
    )
    queries_df = frame(
        spark,
        "query_id long, embedding array<double>, k int",
        [(1, [2.0] * EMBEDDING_DIM, 3)],
    )
    hits_df = nearest(queries_df, corpus_df, width=EMBEDDING_DIM)
    assert collect_tuples(hits_df, "rank", "id", "distance") == [
        (1, 1, 0.0),
        (2, 2, 0.0),
        (3, 3, 0.0),
    ]


def test_empty_queries_or_corpus_returns_no_hits(spark, search):
    queries, corpus = make_random_case(6, 1000)
    assert (
        collect_hits(
            search(frame(spark, QUERY_SCHEMA, []), frame(spark, CORPUS_SCHEMA, corpus))
        )
        == []
    )
    assert (
        collect_hits(
            search(frame(spark, QUERY_SCHEMA, queries), frame(spark, CORPUS_SCHEMA, []))
        )
        == []
    )


def test_shuffles_only_top_k_hits_when_corpus_fits_in_one_task(spark, monkeypatch):
    monkeypatch.setattr("tickerloom.operators.nearest._rank", lambda hits, *_: hits)
    embedding = F.array(
        *(F.randn(seed) for seed in range(0, 100 * EMBEDDING_DIM, 100))
    ).alias("embedding")
    queries_df = spark.range(50).select(
        F.col("id").alias("query_id"), embedding, F.lit(3).alias("k")
    )
    assert (
        nearest_in_blocks(
            queries_df, spark.range(20_000).select("id", embedding), width=EMBEDDING_DIM
        ).count()
        == 50 * 3
    )
