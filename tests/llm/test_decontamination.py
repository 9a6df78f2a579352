import math
import re
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import frame, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.decontamination import MatchConfig, find_leaks
from tickerloom.llm.simhash import BitPrefixSums, HammingIndex


def benchmark(spark, rows):
    return with_conflicting_columns(frame(spark, "item_id long, text string", rows))


@pytest.mark.parametrize("size", [1, 14, 255, 300])
def test_fingerprint_is_bitwise_majority_of_sliding_window(size):
    features = np.random.default_rng(size).integers(0, 2**64, 1500, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(bits) - size + 1)
    ]
    assert np.array_equal(
        BitPrefixSums(features, size).sliding(size),
        np.packbits(majority_bits).view(np.uint64),
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = rng.random((3000, 64)).argsort(axis=1) < rng.integers(
        0, radius + 3, (3000, 1)
    )
    probes = rng.choice(entries, 3000) ^ np.packbits(bit_flips).view(np.uint64)
    matches = {
        pair
        for batch in HammingIndex(entries, radius).search(probes)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ entries) <= radius))
    )


@pytest.mark.parametrize("part_words", [400, 100_000])
def test_finds_verbatim_items_of_any_length_at_any_offset(spark, part_words):
    items = {
        length: generate_random_text(length, length)
        for length in (5, 6, 14, 17, 18, 40, 49, 600)
    }
    rows = list(enumerate(EDGE_CASE_TEXTS, -10))
    expected = []
    for length, item in items.items():
        for words_before, words_after in [(0, 0), (0, 30), (30, 0), (16_380, 50)]:
            reformatted = item.upper().replace(" ", ",\n", 2)
            second_copy = item if words_after == 50 else ""
            rows.append(
                (
                    len(rows),
                    f"{generate_random_text(1, words_before)} “{reformatted}”! {generate_random_text(2, words_after)} {second_copy}",
                )
            )
            expected.append((rows[-1][0], length, words_before, length, 1.0))
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, items.items()), part_words=part_words
    )
    assert collect_tuples(leaks) == expected


def test_flags_edited_items_at_or_above_similarity_threshold(spark):
    words = generate_random_text(1, 104).split()
    variants = [[*words[:50], "other", *words[51:]], words[:84], words[:83], words[20:]]
    variants += [words[::-1], words[:52], words[52:]]
    rows = [(doc_id, " ".join(variant)) for doc_id, variant in enumerate(variants)]
    rows.append(
        (
            7,
            f"{generate_random_text(2, 40)} {' '.join(words[:98])} {generate_random_text(3, 40)}",
        )
    )
    items = benchmark(spark, [(1, " ".join(words))])
    leaks = find_leaks(documents(spark, rows).coalesce(1), items)
    assert dict(collect_tuples(leaks, "doc_id", "similarity")) == pytest.approx(
        {0: 95 / 105, 1: 0.8, 3: 0.8, 7: 0.94}
    )


def test_leaks_of_truncated_and_edited_items_match_brute_force(spark):
    def get_shingles(text):
        words = text.split()
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    # The benchmark items and their edited variants are synthetic.
    items = [
        generate_random_text(100 + i, length)
        for i, length in enumerate([9, 14, 24, 34, 49, 64] * 3)
    ]
    items += [
        f"{generate_random_text(5, 30)} {generate_random_text(200 + i, 20)}"
        for i in range(4)
    ]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        max_trim = (len(words) - 4) // 5
        midpoint = len(words) // 2
        variants = [
            words[max_trim:],
            words[:-max_trim],
            words[max_trim + 1 :],
            words[midpoint:] + words[:midpoint],
        ]
        variants += [
            words[:midpoint] + words[midpoint + 1 :],
            [*words[:midpoint], *generate_random_text(6, 4).split(), *words[midpoint:]],
        ]
        variants += [replace_random_words(item, seed, 1).split() for seed in range(3)]
        texts += [
            f"{generate_random_text(7, i % 4 * 9)} {' '.join(variant)} {generate_random_text(8, i % 5 * 3)}"
            for variant in variants
        ]

    item_frequency = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    expected = []
    for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, item in enumerate(items):
            weights = {
                shingle: 1 / (1 + math.log(item_frequency[shingle]))
                for shingle in get_shingles(item)
            }
            positions = [
                position
                for position, shingle in enumerate(doc_shingles)
                if shingle in weights
            ]
            passages = []
            for first, last in combinations_with_replacement(positions, 2):
                passage_shingles = set(doc_shingles[first : last + 1])
                similarity = sum(weights.get(s, 0) for s in passage_shingles) / (
                    sum(weights.values()) + len(passage_shingles.difference(weights))
                )
                passages.append((-round(similarity, 12), first, last - first + 5))
            if passages and -(best := min(passages))[0] >= 0.8:
                expected.append((doc_id, item_id, *best[1:], pytest.approx(-best[0])))
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert collect_tuples(leaks) == expected


def test_downweights_shingles_shared_by_many_items(spark):
    template = generate_random_text(1, 54)
    items = benchmark(
        spark,
        [
            (item_id, f"{template} {generate_random_text(10 + item_id, 6)}")
            for item_id in range(20)
        ],
    )
    docs = documents(spark, [(1, template)])
    assert find_leaks(docs, items).isEmpty()
    weight = 50 / (1 + math.log(20))
    [(similarity,)] = collect_tuples(
        find_leaks(docs, items, MatchConfig(min_similarity=0.5))
        .select("similarity")
        .distinct()
    )
    assert similarity == pytest.approx(weight / (weight + 6))


def test_handles_nulls_short_texts_duplicates_and_empty_tables(spark):
    item = generate_random_text(1, 20)
    items = benchmark(
        spark,
        [(1, item), (1, item), (2, item), (None, item), (3, None), (4, "x"), (5, "")],
    )
    docs = documents(spark, [(1, item), (1, item), (None, item), (2, "x")])
    assert collect_tuples(find_leaks(docs, items), "doc_id", "item_id") == [
        (1, None),
        (1, 1),
        (1, 2),
    ]
    assert find_leaks(docs, benchmark(spark, [])).isEmpty()
    assert find_leaks(documents(spark, []), items).isEmpty()


def test_query_finds_documents_containing_benchmark_items(spark, data_dir):
    def load_normalized_texts(table, id_column):
        rows = stored(data_dir, table, id_column, "text")
        return [
            (row_id, f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} ")
            for row_id, text in rows
            if text
        ]

    items = load_normalized_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in load_normalized_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    }
    assert (
        expected
        and set(
            collect_tuples(
                queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
            )
        )
        == expected
    )
