import hashlib
import random
from collections import Counter
from os.path import commonprefix
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_text, stored
from tests.support import rows_of, collect_tuples
from tickerloom.llm import queries, suffix_dedup
from tickerloom.llm.minimizers import as_ragged_bytes, split_into_passages
from tickerloom.llm.suffix_arrays import (
    build_lcp_array,
    mark_shared_strings,
    build_suffix_array,
)
from tickerloom.llm.suffix_dedup import remove_duplicate_spans, deduplicate_substrings

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"a", b"ab" * 9, b"\x00" * 70]), min_size=1
).map(b"".join)


def brute_force_dedup(rows, length):
    """Yield each row's ID, byte size, removed spans and kept bytes by counting all substrings of the given length."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[n : n + length])
        for text in texts
        for n in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                is_removed[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(text), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def assert_dedup_matches_brute_force(spark, rows, length, shard_bytes):
    actual = [
        (
            row["row"]["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["removed"]],
            row["kept"],
        )
        for row in rows_of(
            remove_duplicate_spans(documents(spark, rows), length, shard_bytes)
        )
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_BYTES_STRATEGY | st.binary(min_size=1), st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_naive_sort(content, limit):
    text = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        min(len(commonprefix([content[a:], content[b:]])), limit)
        for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == [0, *expected_lcp]


@given(
    st.lists(
        st.sets(st.tuples(*[st.sampled_from([0, 1, 200])] * 3).map(bytes), min_size=1),
        min_size=1,
    )
)
def test_marks_strings_shared_across_sorted_runs(string_sets):
    counts = Counter(string for strings in string_sets for string in strings)
    runs = [np.frombuffer(b"".join(sorted(strings)), "S3") for strings in string_sets]
    assert mark_shared_strings(runs).tolist() == [
        counts[string] > 1 for strings in string_sets for string in sorted(strings)
    ]


def test_identical_windows_share_anchor_regardless_of_position():
    shared_text = generate_random_text(1, 8000)
    texts = [
        generate_random_text(2, 3000) + shared_text,
        "short",
        shared_text + "ab" * 3000,
    ]
    passages = split_into_passages(as_ragged_bytes(pa.array(texts)), 50)
    anchors = {}
    total_windows = 0
    for text_index, start, num_windows, anchor, _ in zip(*passages):
        total_windows += num_windows
        assert all(
            anchors.setdefault(texts[text_index][n : n + 50], anchor) == anchor
            for n in range(start, start + num_windows)
        )
    assert total_windows == len(texts[0]) + len(texts[2]) - 2 * 49


def test_handles_edge_case_documents_and_boundary_lengths(spark):
    at_threshold = generate_random_text(1, 60)[:200]
    below_threshold = generate_random_text(2, 60)[:199]
    split_text = generate_random_text(3, 60)[:200]
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text[:100],
        split_text[100:],
        split_text,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "é" * 5000,
        generate_random_text(4, 50) * 2,
        generate_random_text(5, 30_000) + at_threshold,
    ]
    rows = [
        *enumerate(texts),
        (50, generate_random_text(6, 50)),
        (50, generate_random_text(6, 50)),
        (50, generate_random_text(7, 90)),
        (None, at_threshold + "!"),
    ]
    assert_dedup_matches_brute_force(spark, rows, 200, 1 << 20)


@pytest.mark.parametrize("length", [1, 11, 40])
def test_finds_duplicates_across_hot_anchor_shards(spark, scattered, length):
    rng = random.Random(length)
    hot_substring = generate_random_text(1, 20)[: length * 3 // 4]

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 30)))

    rows = [
        (doc_id, generate_noise() + hot_substring + generate_noise())
        for doc_id in range(400)
    ]
    assert_dedup_matches_brute_force(spark, [*rows, (400, "Q")], length, 1500)


def test_duplicate_rows_do_not_cause_group_skew(spark, monkeypatch):
    text_with_id = generate_random_text(1, 60)
    text_without_id = generate_random_text(2, 60)
    rows = [(1, text_with_id), (None, text_without_id)] * 300 + [
        (1, generate_random_text(3, 60)),
        (2, f"{text_with_id[:220]}|{text_without_id[-199:]}"),
    ]
    monkeypatch.setattr(
        suffix_dedup,
        "_maximal_runs",
        maximal_runs_spy := Mock(wraps=suffix_dedup._maximal_runs),
    )
    assert_dedup_matches_brute_force(spark, rows, 200, 20_000)
    assert maximal_runs_spy.call_args.args[0].count() < 300


def test_dedup_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_random_text(1, 60)
    docs_df = documents(
        spark, [(1, f"a {passage}é b"), (2, f"c-{passage}è d"), (3, passage), (4, None)]
    )
    docs_df = docs_df.withColumns(
        {
            "n_chars": F.lit(-1),
            "a.b": F.current_timestamp(),
            "tags": F.expr("map('k', 1)"),
        }
    )
    result_df = deduplicate_substrings(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_tuples(result_df, "doc_id", "text", "n_chars") == [
        (1, "a  b", 4),
        (2, "c- d", 4),
        (4, None, -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            stored(data_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert collect_tuples(queries.deduplicated_substrings(spark, data_dir)) == sorted(
        expected
    )
