import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_text,
    stored,
)
from tests.support import collect_tuples
from tickerloom.llm import jaccard_join, queries
from tickerloom.llm.jaccard_join import jaccard_components
from tickerloom.llm.shingle_sets import SimilarityConfig


def brute_force_components(rows, similarity):
    """Compare all pairs and return (doc id, shingle count, component id, degree) for each row with an id."""

    def get_shingle_set(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        width = similarity.shingle_words
        return (
            {
                b" ".join(words[n : n + width])
                for n in range(max(len(words) - width + 1, 1))
            }
            if words
            else set()
        )

    shingle_sets = [
        (doc_id, get_shingle_set(text)) for doc_id, text in rows if doc_id is not None
    ]
    components = defaultdict(set, {doc_id: {doc_id} for doc_id, _ in shingle_sets})
    degrees = Counter()
    for (i, (left_id, left)), (j, (right_id, right)) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= similarity.percent * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
                degrees.update([i, j])
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles), min(components[doc_id]), degrees[n])
        for n, (doc_id, shingles) in enumerate(shingle_sets)
    )


def make_mixed_corpus():
    cluster_text = generate_random_text(1, 150)
    boilerplate = generate_random_text(2, 80)
    long_text = generate_random_text(3, 20_000)
    words = generate_random_text(4, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
        "la " * 30,
        "la " * 50,
    ]
    texts += [long_text, replace_random_words(long_text, 1, 150)]
    texts += [cluster_text] * 20 + [
        replace_random_words(cluster_text, seed, 1 + seed % 5) for seed in range(120)
    ]
    texts += [f"{boilerplate} {generate_random_text(100 + n, n)}" for n in range(40)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [" ".join(words[:length]) for length in range(1, 30)]
    return [(7919 * i % 1009 - 300, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "block_tokens"),
    [(SimilarityConfig(3, 90), 2000), (SimilarityConfig(5, 80), 3000)],
)
def test_components_match_brute_force(spark, scattered, similarity, block_tokens):
    result = jaccard_components(
        documents(spark, make_mixed_corpus()), similarity, block_tokens=block_tokens
    )
    assert collect_tuples(result) == [
        row[:3] for row in brute_force_components(make_mixed_corpus(), similarity)
    ]


@pytest.mark.parametrize(
    ("similarity", "counter_bits"),
    [(SimilarityConfig(3, 90), 20), (SimilarityConfig(2, 50), 6)],
)
def test_counts_each_edge_once_regardless_of_token_order(
    spark, similarity, counter_bits
):
    docs = documents(spark, make_mixed_corpus())
    result = jaccard_components(
        docs, similarity, count_links=True, block_tokens=2000, counter_bits=counter_bits
    )
    assert collect_tuples(result) == brute_force_components(
        make_mixed_corpus(), similarity
    )


def test_connects_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    captured_plan = []
    original_plan_visits = jaccard_join._plan_visits
    monkeypatch.setattr(
        jaccard_join,
        "_plan_visits",
        lambda *args: captured_plan.extend(original_plan_visits(*args))
        or captured_plan,
    )
    words = generate_random_text(1, 360).split()
    # Excerpts with distant offsets do not match, so no single document connects the whole cluster.
    excerpts = [" ".join(words[i % 60 :][:300]) for i in range(1500)]
    docs = documents(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id, text in enumerate(excerpts)]
    )
    assert {row[2] for row in collect_tuples(jaccard_components(docs))} == {0}
    visits, _ = captured_plan
    assert visits.isEmpty()


def test_treats_rows_with_same_id_as_one_node(spark):
    first = generate_random_text(1, 200)
    second = generate_random_text(2, 200)
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (3, replace_random_words(first, 1, 1)),
        (9, replace_random_words(second, 1, 1)),
        (None, first),
    ]
    result = jaccard_components(documents(spark, rows))
    assert collect_tuples(result, "doc_id", "component_id") == [
        (3, 3),
        (5, 3),
        (5, 3),
        (5, 3),
        (9, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_components(
        stored(data_dir, "documents", "doc_id", "text"), SimilarityConfig(3, 90)
    )
    assert (
        collect_tuples(queries.near_duplicate_components(spark, data_dir)) == expected
    )
