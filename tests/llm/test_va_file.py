import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, frame, rows_of, collect_tuples
from tickerloom.llm import queries, va_file

VECTORS_SCHEMA = "vec_id long, vector array<double>"


def brute_force_top_k(rows, query_rows, k, metric):
    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    sign = -1 if metric == "inner_product" else 1
    for query_id, query in {
        vec_id: vector for vec_id, vector in query_rows if is_valid(vec_id, vector)
    }.items():
        scored = [
            (
                sum(
                    -a * b if sign < 0 else (a - b) ** 2 for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if is_valid(vec_id, vector)
            and vec_id != query_id
            and len(vector) == len(query)
        ]
        for rank, (distance, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, sign * distance


@pytest.mark.parametrize("metric", ["inner_product", "squared_euclidean"])
@pytest.mark.parametrize("bits", [1, 6])
def test_ranks_edge_case_and_tied_vectors_exactly_across_files_and_tiles(
    spark, metric, bits
):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-3, 4, (300, 6)).astype(float).tolist()
        )
    )
    rows += [(400 + n, [3.0] * 6) for n in range(150)]
    edge_cases = [
        None,
        [],
        [],
        [1.0, 2.0],
        [2.0, 1.0],
        [0.0] * 6,
        [None] * 6,
        [math.nan] * 6,
        [-math.inf] * 6,
    ]
    rows += [*enumerate(edge_cases, 900), rows[7], (None, [1.0] * 6)]
    query_rows = rows[::9] + rows[-11:]
    files_df = va_file.build_files(
        with_conflicting_columns(frame(spark, VECTORS_SCHEMA, rows)),
        bits,
        file_bytes=3000,
    )
    hits_df = va_file.search(
        files_df,
        frame(spark, VECTORS_SCHEMA, query_rows),
        4,
        metric,
        exclude_own_id=True,
        tile_bytes=4000,
    )
    assert collect_tuples(hits_df) == sorted(
        brute_force_top_k(rows, query_rows, 4, metric)
    )


def test_bounds_prune_most_exact_vector_reads(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 32))
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(matrix.tolist())).coalesce(1)
    top_hits = va_file.TopKHits(
        np.arange(20), matrix[:20], 5, "inner_product", exclude_own_id=False
    )
    for file in rows_of(va_file.build_files(vectors_df)):
        top_hits.search(va_file.ApproximationFile.decode(**file))
    assert np.array_equal(top_hits.ids, np.argsort(-matrix[:20] @ matrix.T)[:, :5])
    assert top_hits.exact_reads < 0.01 * 20 * len(matrix)


def test_empty_index_or_queries_return_no_hits(spark):
    vectors_df = frame(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    assert va_file.search(va_file.build_files(empty_df), vectors_df, 3).isEmpty()
    assert va_file.search(va_file.build_files(vectors_df), empty_df, 3).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.highest_inner_products(spark, data_dir),
        queries.HIGHEST_INNER_PRODUCTS_SQL,
        data_dir,
    )
