import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ids_crc32,
    generate_random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import frame, rows_of, collect_tuples
from tickerloom.llm import packing, queries
from tickerloom.llm.frames import with_total_before
from tickerloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_documents,
    split_examples,
    pack,
    place_by_dot_product,
)

EXAMPLES_SCHEMA = "doc_id long, input_ids array<int>, loss_mask array<boolean>"


def validate_and_group_sequences(placements, limits):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        preceding = sequences[piece["sequence_id"]]
        assert (piece["offset"], piece["segment"]) == (
            sum(other["length"] for other in preceding),
            len(preceding),
        )
        preceding.append(piece)
    for pieces in sequences.values():
        assert sum(piece["length"] for piece in pieces) <= limits.tokens
        assert sum(piece["loss_tokens"] for piece in pieces) <= limits.loss_tokens
        assert len(pieces) <= limits.segments
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def assert_every_token_is_placed_once(placements, rows, plain_ids, limits):
    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 2]
        for start in range(0, len(ids), limits.tokens):
            piece = ids[start : start + limits.tokens]
            expected.append((doc_id, start, len(piece), ids_crc32(piece), len(ids)))
    columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    assert sorted(tuple(map(piece.get, columns)) for piece in placements) == sorted(
        expected
    )


def test_pairs_examples_with_complementary_demands():
    demands = np.array([[50, 1, 45], [50, 1, 5]] * 10)
    placements = place_by_dot_product(
        demands, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert np.bincount(placements[:, 0], demands[:, 2]).tolist() == [50] * 10


def test_rejects_oversized_piece_and_invalid_limits():
    with pytest.raises(ValueError, match="exceeds"):
        place_by_dot_product(np.array([[5, 1, 5]]), SequenceLimits(tokens=4))
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_packing_edge_case_documents_is_independent_of_partitioning(
    spark, vocabulary, plain_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_random_text(n, n)) for n in range(60)),
        (7, "twice"),
        (7, "twice"),
    ]
    rows.append((900, generate_random_text(0, 20_000)))
    limits = SequenceLimits(128, 4, 128)
    docs_df = documents(spark, [*rows, (None, "no id")])
    packed_df, repartitioned_df = (
        pack(split_documents(df, vocabulary, 2, limits), limits, 100)
        for df in (docs_df, docs_df.repartition(7))
    )
    validate_and_group_sequences(rows_of(packed_df), limits)
    assert_every_token_is_placed_once(rows_of(packed_df), rows, plain_ids, limits)
    assert collect_tuples(packed_df) == collect_tuples(repartitioned_df)


def test_duplicate_rows_are_distributed_across_pools(
    spark, vocabulary, plain_ids, monkeypatch
):
    rows = [(0, "again")] * 503 + [
        (n, generate_random_text(n, 3)) for n in range(1, 400)
    ]
    monkeypatch.setattr(
        packing, "with_total_before", running_total_spy := Mock(wraps=with_total_before)
    )
    placements = rows_of(
        pack(split_documents(documents(spark, rows), vocabulary, 2), pool_pieces=50)
    )
    validate_and_group_sequences(placements, SequenceLimits())
    assert_every_token_is_placed_once(placements, rows, plain_ids, SequenceLimits())
    assert max(
        collect_tuples(
            running_total_spy.call_args.args[0].groupBy("pool").count(), "count"
        )
    ) < (100,)


def test_instruction_examples_round_trip_within_sequence_limits(spark):
    rng = random.Random(5)
    limits = SequenceLimits(tokens=64, segments=5, loss_tokens=24)
    examples = {}
    for doc_id in range(200):
        prompt_len = rng.randint(1, 25)
        answer_len = rng.choice([1, 3, 8, 15, 30])
        examples[doc_id] = (
            rng.choices(range(1, 999), k=prompt_len + answer_len),
            [False] * prompt_len + [True] * answer_len,
        )
    rows = [(doc_id, *example) for doc_id, example in examples.items()]
    rows += [
        (900, None, None),
        (901, [], []),
        (902, [4, None, 6, 7], [True, True, None]),
        (None, [1], [True]),
    ]
    examples[902] = [4, 6, 7], [True, False, False]

    pieces_df = split_examples(
        with_conflicting_columns(frame(spark, EXAMPLES_SCHEMA, rows)), limits
    )
    placements_df = pack(pieces_df, limits)
    sequences = validate_and_group_sequences(rows_of(placements_df), limits)
    assembled = {
        row["sequence_id"]: row
        for row in rows_of(assemble_sequences(placements_df, pieces_df, 0, limits))
    }
    reconstructed = defaultdict(lambda: ([], []))
    for piece in sorted(rows_of(placements_df), key=lambda piece: piece["start"]):
        sequence = assembled[piece["sequence_id"]]
        piece_slice = slice(piece["offset"], piece["offset"] + piece["length"])
        assert sequence["segment_starts"][piece["segment"]] == piece["offset"]
        reconstructed[piece["doc_id"]][0].extend(sequence["input_ids"][piece_slice])
        reconstructed[piece["doc_id"]][1].extend(sequence["loss_mask"][piece_slice])
    assert reconstructed == examples
    assert {len(row["input_ids"]) for row in assembled.values()} == {64}
    sizes = np.array(collect_tuples(placements_df, "length", "loss_tokens"))
    at_loss_limit = sizes[:, 1] == limits.loss_tokens
    min_sequences = at_loss_limit.sum() + max(
        sizes[~at_loss_limit].sum(axis=0) / [limits.tokens, limits.loss_tokens]
    )
    assert len(sequences) <= 1.1 * min_sequences


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack(split_documents(documents(spark, []), vocabulary, 2)).isEmpty()


def test_query_places_every_token_once_with_low_padding(spark, data_dir, plain_ids):
    placements = rows_of(queries.packed_documents(spark, data_dir))
    sequences = validate_and_group_sequences(placements, SequenceLimits())
    assert_every_token_is_placed_once(
        placements,
        stored(data_dir, "documents", "doc_id", "text"),
        plain_ids,
        SequenceLimits(),
    )
    assert sum(piece["length"] for piece in placements) >= 0.99 * 4096 * len(sequences)
