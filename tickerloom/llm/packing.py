"""Pack examples into training sequences subject to multiple limits.

Implements vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). In addition to
its token limit, a sequence has a segment limit, which sizes the attention buffers, and a loss token
limit, which sizes the logits and prevents one sequence from dominating a training step.

``split_documents`` and ``split_examples`` split inputs that exceed the limits, ``pack`` assigns the
pieces to sequences, and ``assemble_sequences`` builds the padded sequences. ``pack`` only handles sizes;
token ids are shuffled during assembly, or not at all if the data loader only needs the placements.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    split_by_size,
    split_text_batches,
)
from tickerloom.llm.frames import select_doc_texts, with_total_before
from tickerloom.llm.tokenizing import Vocabulary
from tickerloom.operators.partitioning import salted_join, repartition_small_input
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches, ship_package

POOL_PIECES = 8192

_PIECE_KEY = ["doc_id", "start", "length", "loss_tokens", "ids_crc32"]
_PIECES = "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long"
_TOKENS = "input_ids array<int>, loss_mask array<boolean>"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it into pieces within the limits.

    Every token contributes to the loss. Returns ``doc_id``, ``start``, ``length``, ``loss_tokens``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit integers) and ``doc_tokens``; ``with_ids``
    adds ``input_ids`` and ``loss_mask``. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows yield separate pieces, and rows with a null id are dropped.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids = vocabulary.encode(batch["text"], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids, np.ones(len(ids.values), bool), limits, with_ids
            )

    return map_batches(
        repartition_small_input(select_doc_texts(docs)),
        tokenize_and_split,
        f"{_PIECES}, {_TOKENS}" if with_ids else _PIECES,
    )


def split_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Split tokenized examples (``input_ids`` and ``loss_mask``) into pieces, as ``split_documents`` does.

    Examples within the limits are not split. Tokens without a mask value are excluded from the loss,
    null tokens are dropped, and examples with no tokens or a null id yield no pieces.
    """
    mask_expr = "transform(input_ids, (id, i) -> IF(id IS NULL, NULL, coalesce(boolean(get(loss_mask, i)), false)))"
    cleaned = examples.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.array_compact(F.col("input_ids").cast("array<int>")).alias("ids"),
        F.array_compact(F.expr(mask_expr)).alias("mask"),
    ).filter("doc_id IS NOT NULL")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in split_by_size(lengths, SLICE_BYTES // 4):
                chunk = batch.slice(start, stop - start)
                ids = RaggedArray.of_arrow(chunk["ids"])
                mask = RaggedArray.of_arrow(chunk["mask"])
                yield _split_into_pieces(
                    chunk["doc_id"], ids, mask.values, limits, with_ids=True
                )

    return map_batches(cleaned, split_batches, f"{_PIECES}, {_TOKENS}")


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign pieces to sequences, adding ``sequence_id``, ``segment`` and ``offset``, all contiguous from 0.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, which are packed independently. Each
    pool has the size distribution of the whole corpus, regardless of source, and only its last sequences
    are underfilled. Duplicate rows are spread across the pools. The result does not depend on how the
    input is partitioned.
    """
    piece_counts = materialize(
        pieces.groupBy(*_PIECE_KEY, "doc_tokens").agg(F.count("*").alias("copies"))
    )
    num_pools = -(
        -(piece_counts.selectExpr("sum(copies)").first()[0] or 1) // pool_pieces
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
        pool = pool.drop_columns("copies").take(
            np.repeat(np.arange(len(pool)), pool["copies"])
        )
        demands = np.column_stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        for name, column in zip(
            ("sequence_id", "offset", "segment"),
            place_by_dot_product(demands, limits).T,
        ):
            pool = pool.append_column(name, pa.array(column))
        return pool

    ship_package(pieces.sparkSession)
    salted = piece_counts.withColumn(
        "share", F.expr(f"explode(sequence(0, least(copies, {num_pools}) - 1))")
    )
    pooled = salted.select(
        *_PIECE_KEY,
        "doc_tokens",
        (
            (F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(num_pools)) + F.col("share"))
            % num_pools
        ).alias("pool"),
        F.expr(f"(copies - share - 1) div {num_pools} + 1 AS copies"),
    ).groupBy("pool")
    placements = pooled.applyInArrow(
        pack_pool, f"{_PIECES}, pool long, sequence_id long, offset long, segment long"
    )
    with_pool_offsets = with_total_before(
        materialize(placements), "pool", "IF(segment = 0, 1, 0)", "before"
    )
    return with_pool_offsets.withColumn(
        "sequence_id", F.expr("sequence_id + before")
    ).drop("pool", "before")


def place_by_dot_product(demands: np.ndarray, limits: SequenceLimits) -> np.ndarray:
    """Return the bin index, token offset and segment index for each demand vector.

    Bins are filled one at a time until no item fits. Each step picks the fitting item whose demand has
    the largest dot product with the remaining capacity, with each dimension weighted by its scarcity.
    """
    capacity = np.array(astuple(limits))
    if (demands > capacity).any():
        raise ValueError("A piece exceeds the limits; cut and pack with the same ones")
    unique_demands, demand_indices, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queues = [
        iter(items)
        for items in RaggedArray.of_lengths(
            np.argsort(demand_indices, kind="stable"), pending_counts
        )
    ]
    scarcity = demands.sum(axis=0) / capacity
    weighted_demands = np.ascontiguousarray((unique_demands * scarcity / capacity**2).T)
    tokens, _, loss_tokens = np.ascontiguousarray(unique_demands.T)

    placements = np.empty_like(demands)
    sequence_id = 0
    remaining = capacity
    for _ in range(len(demands)):
        while True:
            num_candidates = (
                np.searchsorted(tokens, remaining[0], "right") if remaining[1] else 0
            )
            fits = (pending_counts[:num_candidates] > 0) & (
                loss_tokens[:num_candidates] <= remaining[2]
            )
            if fits.any():
                break
            sequence_id, remaining = sequence_id + 1, capacity
        best_index = np.argmax(
            (remaining @ weighted_demands[:, :num_candidates]) * fits
        )
        placements[next(queues[best_index])] = sequence_id, *(capacity - remaining)[:2]
        pending_counts[best_index] -= 1
        remaining = remaining - unique_demands[best_index]
    return placements


def assemble_sequences(
    placements: DataFrame,
    pieces: DataFrame,
    pad_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Build each sequence from the pieces that ``pack`` assigned to it. ``pieces`` must include token ids.

    Returns ``sequence_id``, ``input_ids`` and ``loss_mask`` (both padded to the token limit), plus the
    per-segment ``doc_ids`` and ``segment_starts``, used to prevent attention across examples.
    """

    def flatten_and_pad(name: str, pad_value: int | bool) -> Column:
        values = F.flatten(f"segments.{name}")
        return F.concat(
            values, F.array_repeat(F.lit(pad_value), limits.tokens - F.size(values))
        ).alias(name)

    piece_tokens = pieces.select(*_PIECE_KEY, "input_ids", "loss_mask").dropDuplicates(
        _PIECE_KEY
    )
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "input_ids", "loss_mask"))
    )
    return (
        salted_join(placements, piece_tokens, _PIECE_KEY, salt_by=["sequence_id"])
        .groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            flatten_and_pad("input_ids", pad_id),
            flatten_and_pad("loss_mask", False),
            F.col("segments.doc_id").alias("doc_ids"),
            F.col("segments.offset").alias("segment_starts"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: RaggedArray,
    mask: np.ndarray,
    limits: SequenceLimits,
    with_ids: bool,
) -> pa.RecordBatch:
    """Greedily split each document into the longest pieces that the token and loss token limits allow."""
    loss_prefix_sums = np.concatenate([[0], np.cumsum(mask)])
    boundaries, doc_indices = [0], []
    for doc_index, end in enumerate(ids.offsets[1:].tolist()):
        while (start := boundaries[-1]) < end:
            loss_end = (
                np.searchsorted(
                    loss_prefix_sums,
                    loss_prefix_sums[start] + limits.loss_tokens,
                    "right",
                )
                - 1
            )
            boundaries.append(min(end, start + limits.tokens, loss_end))
            doc_indices.append(doc_index)
    boundaries, doc_indices = np.array(boundaries), np.array(doc_indices, np.int64)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": boundaries[:-1] - ids.offsets[doc_indices],
        "length": np.diff(boundaries),
        "loss_tokens": np.diff(loss_prefix_sums[boundaries]),
        "ids_crc32": np.array(
            [
                zlib.crc32(ids.values[start:stop])
                for start, stop in pairwise(boundaries)
            ],
            np.int64,
        ),
        "doc_tokens": ids.lengths[doc_indices],
    }
    if with_ids:
        columns["input_ids"] = RaggedArray(ids.values, boundaries).to_arrow(np.int32)
        columns["loss_mask"] = RaggedArray(mask, boundaries).to_arrow()
    return pa.record_batch(columns)
