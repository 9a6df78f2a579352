import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.builders import chunk_row
from tests.support import (
    frame,
    get_physical_plan,
    rows_of,
    read_table_rows,
    collect_tuples,
)
from tickerloom.operators import cells, indexed_search, nearest
from tickerloom.operators.related import related_articles
from tickerloom.plans.vector_index import VectorIndex
from tickerloom.queries import search
from tickerloom.schemas import ARTICLE_VECTORS, CHUNK_VECTORS, NEWS, QUESTIONS
from tickerloom.sources.lake import Snapshot


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def large_index(spark, large_dir):
    snapshot = Snapshot(spark, large_dir)
    index = VectorIndex(snapshot.branch())
    index.add(snapshot[CHUNK_VECTORS])
    return snapshot[QUESTIONS], index.cells(), index.members(), snapshot[NEWS]


def compute_centroid_distances(members, training_members, vectors):
    """Return each member's cosine distance to every cell centroid, with centroids computed from ``training_members``."""
    vectors_by_cell = defaultdict(list)
    for row in training_members:
        vectors_by_cell[row["cell"]].append(vectors[row["chunk_id"]])
    centroids = np.array(
        [
            brute_force.normalize_vector(np.mean(cell_vectors, axis=0))
            for cell_vectors in vectors_by_cell.values()
        ]
    )
    return [
        dict(zip(vectors_by_cell, 1 - centroids @ vectors[row["chunk_id"]]))
        for row in members
    ]


def assert_well_clustered(members, vectors):
    target_cell_count = math.ceil(math.sqrt(len(members)))
    used_cells = {row["cell"] for row in members}
    assert (
        used_cells <= set(range(target_cell_count))
        and len(used_cells) >= target_cell_count / 2
    )
    num_in_nearest_cell, cell_by_vector = 0, {}
    for row, distances in zip(
        members, compute_centroid_distances(members, members, vectors)
    ):
        assert row["centre_distance"] == pytest.approx(distances[row["cell"]], abs=1e-6)
        assert (
            cell_by_vector.setdefault(vectors[row["chunk_id"]].tobytes(), row["cell"])
            == row["cell"]
        )
        num_in_nearest_cell += distances[row["cell"]] == min(distances.values())
    assert num_in_nearest_cell >= 0.9 * len(members)


def precision_at_k(hits, distances, k):
    """Return the fraction of hits within the true k-th nearest distance; hits are (query, rank, id, distance)."""
    hits_by_query = defaultdict(list)
    for query_id, _, hit_id, distance in sorted(hits):
        assert distance == pytest.approx(distances[query_id][hit_id], abs=1e-6)
        hits_by_query[query_id].append((distance, hit_id))
    num_correct = 0
    for query_id, true_distances in distances.items():
        query_hits = hits_by_query[query_id]
        assert query_hits == sorted(query_hits) and len(
            {hit_id for _, hit_id in query_hits}
        ) == min(k, len(true_distances))
        kth_distance = max(sorted(true_distances.values())[:k], default=0)
        num_correct += sum(
            true_distances[hit_id] <= kth_distance + 1e-6 for _, hit_id in query_hits
        )
    return num_correct / len(hits)


def compute_question_distances(data_dir, by_ticker=False):
    chunks = read_table_rows(data_dir, CHUNK_VECTORS)
    vectors = brute_force.get_usable_vectors(chunks)
    matrix = np.array(list(vectors.values()))
    ticker_by_article = {
        row["id"]: row["ticker"] for row in read_table_rows(data_dir, NEWS)
    }
    ticker_by_chunk = {
        row["id"]: ticker_by_article.get(row["article_id"]) for row in chunks
    }
    distances = {}
    for row in brute_force.filter_valid_questions(read_table_rows(data_dir, QUESTIONS)):
        ticker = (row["ticker"] or "").strip().upper()
        scored = zip(
            vectors, 1 - matrix @ brute_force.normalize_vector(row["embedding"])
        )
        if ticker or not by_ticker:
            candidates = (
                pair
                for pair in scored
                if not by_ticker or ticker_by_chunk[pair[0]] == ticker
            )
            distances[row["question_id"]] = dict(candidates)
    return distances


def collect_hit_tuples(hits):
    return collect_tuples(hits, "question_id", "hit_rank", "chunk_id", "distance")


def test_index_clusters_all_usable_vectors(spark, data_dir):
    vectors = brute_force.get_usable_vectors(read_table_rows(data_dir, CHUNK_VECTORS))
    members = rows_of(search.vector_index_build(spark, data_dir))
    assert sorted(row["chunk_id"] for row in members) == sorted(vectors)
    assert_well_clustered(members, vectors)


def test_clustering_is_independent_of_partitioning(spark, lake, large_dir, large_index):
    index = VectorIndex(lake)
    index.add(Snapshot(spark, large_dir)[CHUNK_VECTORS].repartition(3, "ticker"))
    columns = ("id", "cell", "centre_distance")
    assert collect_tuples(index.members(), *columns) == collect_tuples(
        large_index[2], *columns
    )


def test_appended_chunks_are_assigned_to_nearest_cell(spark, data_dir):
    vectors = brute_force.get_usable_vectors(read_table_rows(data_dir, CHUNK_VECTORS))
    members = rows_of(search.vector_index_append(spark, data_dir))
    assert sorted(row["chunk_id"] for row in members) == sorted(vectors)
    initial_members = [row for row in members if not row["appended"]]
    appended_members = [row for row in members if row["appended"]]
    assert appended_members
    assert_well_clustered(initial_members, vectors)
    for row, distances in zip(
        appended_members,
        compute_centroid_distances(appended_members, initial_members, vectors),
    ):
        assert row["centre_distance"] == pytest.approx(distances[row["cell"]], abs=1e-6)
        assert row["centre_distance"] == pytest.approx(
            min(distances.values()), abs=1e-6
        )


def test_index_trains_on_first_usable_batch_and_deduplicates_chunks(spark, lake):
    index = VectorIndex(lake, width=2)
    index.add(frame(spark, CHUNK_VECTORS, [chunk_row("zero", 0, [0.0, 0.0])]))
    assert len(index.cells()) == 0
    copies = [chunk_row("copy", n, [1.0, 2.0]) for n in range(30)]
    for rows in (copies, [*copies, chunk_row("new", 0, [-1.0, 0.0])], copies):
        index.add(frame(spark, CHUNK_VECTORS, rows))
    assert index.cells().sizes.tolist() == [30]
    assert index.members().count() == 31


def test_indexed_search_finds_most_true_neighbours(spark, data_dir):
    hits = collect_hit_tuples(search.indexed_search(spark, data_dir))
    assert precision_at_k(hits, compute_question_distances(data_dir), 10) >= 0.9


@pytest.mark.parametrize(
    ("share", "least_right"), [(1, 1), (0.25, 0.9), (None, 0.9), (0.001, 0.3)]
)
def test_indexed_search_returns_k_hits_at_any_scan_fraction(
    large_dir, large_index, share, least_right
):
    hits = collect_hit_tuples(indexed_search.indexed_search(*large_index, share=share))
    assert (
        precision_at_k(hits, compute_question_distances(large_dir), 10) >= least_right
    )


def test_indexed_search_prunes_partitions_by_cell(large_index):
    questions, *index = large_index
    hits = indexed_search.indexed_search(
        questions.orderBy("question_id").limit(1), *index, share=0.05
    )
    assert "PartitionFilters: [cell" in get_physical_plan(hits)


def test_search_by_ticker_returns_only_matching_ticker(spark, data_dir):
    hits = collect_hit_tuples(search.indexed_search_by_ticker(spark, data_dir))
    assert (
        precision_at_k(hits, compute_question_distances(data_dir, by_ticker=True), 5)
        >= 0.9
    )


def test_partial_scan_of_large_ticker_maintains_precision(large_dir, large_index):
    hits = collect_hit_tuples(indexed_search.indexed_search_by_ticker(*large_index))
    assert (
        precision_at_k(hits, compute_question_distances(large_dir, by_ticker=True), 5)
        >= 0.9
    )


@pytest.mark.parametrize(("share", "least_right"), [(1, 1), (None, 0.9), (0.001, 0.3)])
def test_indexed_passage_search_returns_k_hits_matching_filters(
    spark, large_dir, large_index, share, least_right
):
    chunks = Snapshot(spark, large_dir)[CHUNK_VECTORS]
    hits = indexed_search.indexed_passage_search(*large_index, chunks, share=share)
    assert precision_vs_exact_search(spark, large_dir, hits) >= least_right


def test_indexed_passage_search_approximates_exact_search(spark, data_dir, scattered):
    assert (
        precision_vs_exact_search(
            spark, data_dir, search.indexed_passage_search(spark, data_dir)
        )
        >= 0.9
    )


def precision_vs_exact_search(spark, data_dir, hits):
    exact_hits = search.semantic_search_by_date(spark, data_dir)
    assert hits.dtypes == exact_hits.dtypes
    assert collect_tuples(hits, "question_id", "hit_rank") == collect_tuples(
        exact_hits, "question_id", "hit_rank"
    )
    max_distances, hits = dict(
        collect_tuples(exact_hits, "question_id", "distance")
    ), rows_of(hits)
    questions_by_id = {
        row["question_id"]: row for row in read_table_rows(data_dir, QUESTIONS)
    }
    texts = {
        row["id"]: row["chunk_text"] for row in read_table_rows(data_dir, CHUNK_VECTORS)
    }
    for hit in hits:
        filters = questions_by_id[hit["question_id"]]
        assert hit["chunk_text"] == texts[hit["chunk_id"]]
        assert (filters["ticker"] or "").strip().upper() in ("", hit["ticker"])
        assert (
            not filters["published_after"]
            or hit["published_utc"] >= filters["published_after"]
        )
        assert (
            not filters["published_before"]
            or hit["published_utc"] <= filters["published_before"]
        )
    return np.mean(
        [hit["distance"] <= max_distances[hit["question_id"]] + 1e-6 for hit in hits]
    )


def test_cell_count_grows_and_default_scan_fraction_shrinks_with_corpus_size():
    assert [cells.get_cell_count(n) for n in (0, 1, 2, 4, 5, 25_000_000_000)] == [
        0,
        1,
        2,
        2,
        3,
        158_114,
    ]
    for cell_count, scan_fraction in ((100, 0.1), (10_000, 0.01)):
        assert (
            cells.Cells(
                np.ones((cell_count, 1)), np.full(cell_count, cell_count)
            ).candidates(None)
            == scan_fraction * cell_count**2
        )


def test_centroids_are_scored_in_blocks(spark):
    angles = np.linspace(0, 3, 5000)
    centroids = np.column_stack([np.cos(angles), np.sin(angles)])
    df = frame(
        spark,
        "id int, embedding array<double>",
        [(n, centroids[n].tolist()) for n in range(0, 5000, 499)],
    )
    assigned_df = cells.assign_cells(
        cells.pack_vectors(df, 2), cells.Cells(centroids, np.ones(5000, int))
    )
    assert collect_tuples(assigned_df, "id", "cell") == [
        (n, n) for n in range(0, 5000, 499)
    ]


def test_recall_curve_matches_brute_force(spark, data_dir):
    vectors = brute_force.get_usable_vectors(read_table_rows(data_dir, CHUNK_VECTORS))
    members = rows_of(search.vector_index_build(spark, data_dir))
    cell_by_chunk = {row["chunk_id"]: row["cell"] for row in members}
    query_vectors = brute_force.get_usable_vectors(
        brute_force.filter_valid_questions(read_table_rows(data_dir, QUESTIONS)),
        "question_id",
    )
    centroid_distances = compute_centroid_distances(
        [{"chunk_id": question_id} for question_id in query_vectors],
        members,
        vectors | query_vectors,
    )
    ground_truth = {
        question_id: sorted(
            true_distances,
            key=lambda chunk_id: (round(true_distances[chunk_id], 9), chunk_id),
        )[:10]
        for question_id, true_distances in compute_question_distances(data_dir).items()
    }

    curve = collect_tuples(search.index_recall_curve(spark, data_dir))
    assert [point[:3] for point in curve] == [
        (p, len(query_vectors), len(vectors)) for p in (1, 5, 10, 25, 50, 100)
    ]
    for percent, _, _, recall, scan_fraction in curve:
        recalled_flags, scanned_flags = [], []
        for question_id, distances in zip(query_vectors, centroid_distances):
            probed_cells = set(
                sorted(distances, key=distances.get)[
                    : math.ceil(len(distances) * percent / 100)
                ]
            )
            recalled_flags += [
                cell_by_chunk[chunk_id] in probed_cells
                for chunk_id in ground_truth[question_id]
            ]
            scanned_flags += [cell in probed_cells for cell in cell_by_chunk.values()]
        assert (recall, scan_fraction) == pytest.approx(
            (np.mean(recalled_flags), np.mean(scanned_flags))
        )
        assert percent != 25 or (recall >= 0.9 and scan_fraction <= 0.5)


def compute_article_distances(rows, width):
    usable_rows = [
        row for row in rows if brute_force.is_usable(row["embedding"], width)
    ]
    matrix = np.array(
        [brute_force.normalize_vector(row["embedding"]) for row in usable_rows]
    )
    distances = {row["id"]: {} for row in usable_rows}
    for row, row_distances in zip(usable_rows, 1 - matrix @ matrix.T):
        min_distances = distances[row["id"]]
        for other, distance in zip(usable_rows, row_distances.tolist()):
            if other["id"] != row["id"]:
                min_distances[other["id"]] = min(
                    distance, min_distances.get(other["id"], math.inf)
                )
    return distances


def test_related_articles_finds_most_true_neighbours(spark, data_dir):
    distances = compute_article_distances(
        read_table_rows(data_dir, ARTICLE_VECTORS), 384
    )
    assert (
        precision_at_k(
            collect_tuples(search.related_articles(spark, data_dir)), distances, 5
        )
        >= 0.85
    )


def test_related_articles_handles_duplicates_and_multiple_vectors_per_id(spark):
    rng = random.Random(7)

    def add_noise(*direction):
        return [x + rng.gauss(0, 0.05) for x in direction]

    rows = [{"id": f"copy{n:03}", "embedding": [1.0, 0.0, 0.0]} for n in range(100)] * 2
    rows += [{"id": "many", "embedding": add_noise(0, 1, 0)} for _ in range(12)]
    rows += [{"id": f"own{n}", "embedding": add_noise(0, 0, 1)} for n in range(400)]
    rows += [
        {"id": "unusable", "embedding": vector} for vector in (None, [0.0] * 3, [1.0])
    ]
    related = collect_tuples(
        related_articles(frame(spark, ARTICLE_VECTORS, rows), width=3)
    )
    assert precision_at_k(related, compute_article_distances(rows, 3), 5) >= 0.85
    first_copy_ids = [f"copy{n:03}" for n in range(6)]
    assert [row[2] for row in related if row[0] == "copy000"] == first_copy_ids[1:]
    assert [row[2] for row in related if row[0] == "copy099"] == first_copy_ids[:5]


def test_related_articles_reports_minimum_distance_over_all_vector_pairs(spark):
    rng = random.Random(13)
    rows = [
        {"id": str(n % 150), "embedding": [rng.gauss(0, 1) for _ in range(16)]}
        for n in range(900)
    ]
    related = collect_tuples(
        related_articles(frame(spark, ARTICLE_VECTORS, rows), share=0.02, width=16)
    )
    assert precision_at_k(related, compute_article_distances(rows, 16), 5) < 1


def test_vectors_are_not_shuffled_once_per_probed_cell(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(4096, 8))
    rows = [
        {"id": f"{n:04}", "embedding": vector.tolist()}
        for n, vector in enumerate(vectors)
    ]
    captured_dfs = []
    original_map_batches = nearest.map_batches
    monkeypatch.setattr(
        nearest,
        "map_batches",
        lambda df, *args: captured_dfs.append(df) or original_map_batches(df, *args),
    )
    related = collect_tuples(
        related_articles(frame(spark, ARTICLE_VECTORS, rows), k=1, share=1, width=8)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [int(row[2]) for row in related] == [
        np.argpartition(unit_vectors @ unit_vector, -2)[-2]
        for unit_vector in unit_vectors
    ]
    assert captured_dfs[0].count() < 0.6 * len(rows) * cells.get_cell_count(len(rows))


def test_bundles_group_neighbouring_cells():
    rng = np.random.default_rng(2)
    cluster_labels = rng.permutation(40) % 4
    centroids = rng.normal(size=(4, 16))[cluster_labels] + rng.normal(0, 0.01, (40, 16))
    bundles = cells.Cells(centroids, np.full(40, 7)).bundles(4)
    assert len(set(bundles)) == len(set(zip(cluster_labels, bundles))) == 4


@pytest.mark.parametrize("count", [0, 1, 3])
def test_related_articles_returns_all_pairs_for_small_corpus(spark, count):
    rows = [{"id": str(n), "embedding": [1.0, float(n)]} for n in range(count)]
    assert related_articles(
        frame(spark, ARTICLE_VECTORS, rows), width=2
    ).count() == count * (count - 1)
