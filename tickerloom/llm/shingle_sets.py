"""Documents as sets of shingles, and the short profiles by which similar sets find each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tickerloom.llm.arrays import RaggedArray, run_start_mask, split_text_batches
from tickerloom.llm.words import shingles, hash_whitespace_tokens
from tickerloom.workers import map_batches

COUNTER_BITS = 22
MAX_COUNTER_BITS = 25

_COUNTER_SLICES = 64
_MAX_COUNT = np.iinfo(np.uint16).max
# A set shows one leading token more than it must for every this many tokens, and asks for as many.
_TOKENS_PER_EXTRA_PREFIX_TOKEN = 40


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words``-word shingles link when their Jaccard similarity reaches ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def sets_of(self, texts: pa.Array) -> RaggedArray:
        """The distinct 64-bit shingle hashes of each text, ascending. These are the *tokens*."""
        rows = [
            np.sort(row.view(np.int64))
            for row in shingles(hash_whitespace_tokens(texts), self.shingle_words)
        ]
        return RaggedArray.of_rows([row[run_start_mask(row)] for row in rows], np.int64)

    def links[T](self, overlap: T, size: T, other_size: T) -> T:
        """The rule, in whole numbers, for arrays and columns alike."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)


def hash_token_sets(sets: RaggedArray) -> list[bytes]:
    return [xxh3_128_digest(tokens) for tokens in sets]


def profile_sets(
    texts: DataFrame, similarity: SimilarityConfig, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Per text: ``doc_id``, its set's ``size`` and ``digest``, ``leading``, ``needed`` and ``group``.

    All sets order their tokens alike, rare ones first. The first tokens that two linked sets share
    lie near the front of both, so their ``leading`` tokens have at least ``needed`` in common (the
    extended prefix filter of Wang, Li and Feng, 2012). Boilerplate thus stays out of the search.

    ``group`` is the smallest token of those about as frequent as the set's median token. Near copies
    agree on it, since it ignores both their own edits and the phrases of the whole language.
    """
    counts = texts.sparkSession.sparkContext.broadcast(
        _estimate_token_counts(texts, similarity, counter_bits)
    )
    schema = "doc_id long, size long, digest binary, leading array<long>, needed long, group long"
    return map_batches(texts, partial(_profile_batches, similarity, counts), schema)


def _estimate_token_counts(
    texts: DataFrame, similarity: SimilarityConfig, counter_bits: int
) -> np.ndarray:
    """How many sets of the corpus hold each token, in a fixed number of counters that tokens share.

    What every counter holds is the crowd of rare tokens, and is taken off. The counts only order tokens,
    and any order gives the same links; more counters give a better one, and so fewer candidates.
    """
    if not _COUNTER_SLICES <= 1 << counter_bits <= 1 << MAX_COUNTER_BITS:
        raise ValueError(f"counter_bits must be from 6 to {MAX_COUNTER_BITS}")
    counters = 1 << counter_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        for batch in split_text_batches(batches):
            np.add.at(
                counts,
                similarity.sets_of(batch["text"]).values & (counters - 1),
                np.uint32(1),
            )
        if counts.any():
            slices = [
                zstandard.compress(_clip_counts(some), 1)
                for some in counts.reshape(_COUNTER_SLICES, -1)
            ]
            yield pa.record_batch(
                {"slice": np.arange(_COUNTER_SLICES), "counts": slices}
            )

    def add_up(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        own = (
            zstandard.decompress(some)
            for batch in batches
            for some in batch["counts"].to_pylist()
        )
        total = sum(
            (np.frombuffer(some, np.uint16) for some in own), np.int64(0)
        ).astype(np.float32)
        yield pa.record_batch({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    totals = np.zeros((_COUNTER_SLICES, counters // _COUNTER_SLICES), np.float32)
    for row in (
        map_batches(texts, count, schema)
        .groupBy("slice")
        .applyInArrow(add_up, schema)
        .collect()
    ):
        totals[row["slice"]] = np.frombuffer(row["counts"], np.float32)
    return _clip_counts(totals.ravel() - totals.min() + 1)


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _MAX_COUNT).astype(np.uint16)


def _profile_batches(
    similarity: SimilarityConfig,
    counts: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def shown(size: int) -> int:
        """How many of the first tokens in common with any partner a set of this size has in front."""
        return size // _TOKENS_PER_EXTRA_PREFIX_TOKEN + 2

    for batch in split_text_batches(batches):
        sets = similarity.sets_of(batch["text"])
        frequencies = RaggedArray(
            counts.value[sets.values & (len(counts.value) - 1)], sets.offsets
        )
        leading, needed, groups = [], [], []
        for tokens, frequency in zip(sets, frequencies):
            overlap = similarity.least_overlap(len(tokens))
            order = np.argsort(frequency, kind="stable")
            leading.append(tokens[order[: len(tokens) - overlap + shown(len(tokens))]])
            needed.append(min(shown(overlap), overlap))
            groups.append(_select_median_frequency_token(tokens, frequency, order))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sets.lengths,
                "digest": hash_token_sets(sets),
                "leading": RaggedArray.of_rows(leading, np.int64).to_arrow(),
                "needed": needed,
                "group": groups,
            }
        )


def _select_median_frequency_token(
    tokens: np.ndarray, frequency: np.ndarray, order: np.ndarray
) -> int:
    if not len(tokens):
        return 0
    median = int(frequency[order[len(order) // 2]])
    return int(tokens[np.argmax((frequency > median // 2) & (frequency <= 2 * median))])
