"""Detect benchmark items that have leaked into documents.

Sliding windows sized to the items advance one word at a time over each document. Each window's SimHash,
computed from word bigrams, is looked up in an index of item fingerprints that has no false negatives
within the Hamming radius. Candidates are then verified using the exact weighted Jaccard similarity of
their word shingles.

Items of similar length share a window size of at least 80% of their length, and every window of that
size within an item is indexed. Verbatim copies are therefore always found, regardless of case,
whitespace or punctuation.

No radius covers every truncated or edited copy, so prefix filtering generates additional candidates.
An item's *anchors* are its highest-weight shingles, enough of them that the rest cannot reach the
similarity threshold on their own. Every leak must contain an anchor, so the passages around each
anchor in a document are verified too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.arrays import (
    RaggedArray,
    split_by_size,
    concat_ranges,
    run_start_mask,
    mix_hashes,
    split_text_batches,
)
from tickerloom.llm.frames import select_doc_texts
from tickerloom.llm.simhash import BitPrefixSums, HammingIndex
from tickerloom.llm.words import hash_normalized_words, shingles
from tickerloom.operators.partitioning import lookup_join, repartition_small_input
from tickerloom.operators.ranking import top_k
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

BENCHMARK_PARTITION_WORDS = 250_000

_WINDOW_GROWTH_FACTOR = 1.25
_WINDOWS_PER_BATCH = 1 << 14
_SHINGLES_PER_BATCH = 1 << 20
_ANCHOR_BUCKETS = 1 << 20
_ROUNDING_TOLERANCE = 1e-6
_LEAKS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "start_word", "n_words"], pa.int64())
    | {"similarity": pa.float64()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: candidates differ in at most ``radius`` of 64 bits, and leaks must reach ``min_similarity``."""

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if (
            self.radius < 0
            or self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"{self} needs a radius from 0, shingles of 2 words or more and a similarity in (0, 1]"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
    part_words: int = BENCHMARK_PARTITION_WORDS,
) -> DataFrame:
    """Return one row for each document and ``benchmark_df`` item (``item_id``, ``text``) found in it.

    Returns ``doc_id``, ``item_id``, and the ``start_word``, ``n_words`` and ``similarity`` of the most
    similar passage (the earliest on ties). A shingle shared by ``n`` distinct items has weight
    ``1 / (1 + ln n)``, so template boilerplate alone does not count as a leak. Passages are capped at
    ``1 / min_similarity`` times the item's shingle count, since a longer one could only reach the
    threshold by repeating itself.

    Documents are not shuffled. The benchmark is broadcast in partitions of about ``part_words`` words,
    and each partition requires one scan of the documents.

    Items shorter than one shingle and documents with a null id never match. Rows with a duplicate id,
    on either side, produce a single result; a null ``item_id`` is reported as null.
    """
    items_df = _build_weighted_items(benchmark_df, matching.shingle_words)
    n_partitions = (
        items_df.selectExpr("sum(size(words))").first()[0] or 0
    ) // part_words + 1
    texts_df = repartition_small_input(select_doc_texts(docs_df))

    def find_partition_leaks(partition_id: int) -> DataFrame:
        partition_items = items_df.where(
            F.pmod(F.xxhash64("words"), F.lit(n_partitions)) == partition_id
        ).toArrow()
        broadcast_items = docs_df.sparkSession.sparkContext.broadcast(partition_items)
        leaks_df = materialize(
            map_batches(
                texts_df,
                partial(_scan, broadcast_items, matching),
                from_arrow_schema(_LEAKS_SCHEMA),
            )
        )
        broadcast_items.unpersist()
        return leaks_df

    leaks_df = reduce(DataFrame.union, map(find_partition_leaks, range(n_partitions)))
    order_by = [F.desc("similarity"), "start_word", "n_words"]
    return top_k(leaks_df, ["doc_id", "item_id"], order_by, 1, "rank").drop("rank")


def _build_weighted_items(benchmark_df: DataFrame, width: int) -> DataFrame:
    """Deduplicate items by normalized text, returning ``words``, ``item_ids``, sorted ``shingles`` and ``weights``."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = hash_normalized_words(batch["text"])
            list_arrays = [
                hashes.to_arrow(np.int64) for hashes in (words, shingles(words, width))
            ]
            yield pa.record_batch(
                [batch["item_id"], *list_arrays], ["item_id", "words", "shingles"]
            )

    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    distinct_items_df = materialize(
        map_batches(
            items_df,
            hash_items,
            "item_id long, words array<long>, shingles array<long>",
        )
        .where(F.size("words") >= width)
        .groupBy("words", "shingles")
        .agg(F.collect_set(F.struct("item_id"))["item_id"].alias("item_ids"))
        .withColumn("wording", F.monotonically_increasing_id())
    )
    shingles_df = distinct_items_df.select(
        "wording", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    shared_shingles_df = shingles_df.groupBy("shingle").count().where("count > 1")
    weight = (1 / (1 + F.log(F.coalesce("count", F.lit(1))))).alias("weight")
    weights_df = (
        lookup_join(
            shingles_df, shared_shingles_df, ["shingle"], "left", salt_by=["wording"]
        )
        .groupBy("wording")
        .agg(F.sort_array(F.collect_list(F.struct("shingle", weight))).alias("own"))
    )
    joined_df = distinct_items_df.join(weights_df, "wording")
    return materialize(
        joined_df.selectExpr(
            "words", "item_ids", "own.shingle AS shingles", "own.weight AS weights"
        )
    )


def _scan(
    items: Broadcast[pa.Table], matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = None
    for batch in split_text_batches(batches):
        index = index or _BenchmarkIndex(items.value, matching)
        doc_ids = batch["doc_id"].to_pylist()
        rows = [
            dict(zip(_LEAKS_SCHEMA.names, (doc_ids[doc_idx], item_id, *passage)))
            for doc_idx, item_idx, *passage in index.leaks(
                hash_normalized_words(batch["text"])
            )
            for item_id in index.item_ids[item_idx]
        ]
        yield pa.RecordBatch.from_pylist(rows, _LEAKS_SCHEMA)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Hash word bigrams as SimHash features. Unigrams would make all texts in a language look similar."""
    return mix_hashes(mix_hashes(words[:-1]) + words[1:])


def _select_anchors(
    item_shingles: RaggedArray, weights: RaggedArray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted anchors of all items and each anchor's item index. Rarer shingles have higher weights."""
    item_indices = weights.owners
    by_weight_desc = np.lexsort((-weights.values, item_indices))
    prefix_sums = np.concatenate([[0], np.cumsum(weights.values[by_weight_desc])])
    max_missing_weight = (1 - min_similarity) * np.diff(
        prefix_sums[weights.offsets]
    ) + _ROUNDING_TOLERANCE
    selected = by_weight_desc[
        prefix_sums[:-1] - prefix_sums[weights.offsets[item_indices]]
        <= max_missing_weight[item_indices]
    ]
    selected = selected[np.argsort(item_shingles.values[selected])]
    return item_shingles.values[selected], item_indices[selected]


def _split_into_batches(
    rows: np.ndarray, shingles_per_row: int
) -> Iterator[np.ndarray]:
    batch_size = max(_SHINGLES_PER_BATCH // shingles_per_row, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


class _BenchmarkIndex:
    """Index of one benchmark partition: a Hamming index per window size, plus the items' shingles and anchors."""

    def __init__(self, items: pa.Table, matching: MatchConfig) -> None:
        self.matching = matching
        self.item_ids = items["item_ids"].to_pylist()
        self.words, self.shingles, self.weights = (
            RaggedArray.of_arrow(items[n]) for n in ("words", "shingles", "weights")
        )
        lengths = self.words.lengths
        prefix_sums = BitPrefixSums(
            _hash_bigrams(self.words.values.view(np.uint64)), lengths.max(initial=1)
        )
        self.by_size: dict[int, tuple[HammingIndex, np.ndarray]] = {}
        remaining = np.arange(len(lengths))
        while len(remaining):
            window_size = int(lengths[remaining].min())
            in_bucket = lengths[remaining] <= window_size * _WINDOW_GROWTH_FACTOR
            bucket_items = remaining[in_bucket]
            remaining = remaining[~in_bucket]
            n_windows = lengths[bucket_items] - window_size + 1
            item_indices = np.repeat(bucket_items, n_windows)
            offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
            starts = self.words.offsets[item_indices] + offsets
            fingerprints = prefix_sums.between(starts, starts + window_size - 1)
            self.by_size[window_size] = (
                HammingIndex(fingerprints, matching.radius),
                item_indices,
            )
        self.reaches = (
            (lengths - matching.shingle_words + 1) / matching.min_similarity
            + _ROUNDING_TOLERANCE
        ).astype(np.int64)
        self.anchors, self.anchor_items = _select_anchors(
            self.shingles, self.weights, matching.min_similarity
        )
        self.has_anchor = np.zeros(_ANCHOR_BUCKETS, bool)
        self.has_anchor[self.anchors & (_ANCHOR_BUCKETS - 1)] = True

    def leaks(self, words: RaggedArray) -> Iterator[tuple]:
        """Yield the document index, item index, start word, word count and similarity of the best verified passages."""
        for start in range(
            0, len(words.values) if self.by_size else 0, _WINDOWS_PER_BATCH
        ):
            hits = chain(
                self._near_windows(words, start), self._held_anchors(words, start)
            )
            candidate_batches = [
                self._stretches(words, *hit_batch) for hit_batch in hits
            ]
            candidates = np.unique(
                np.concatenate([np.empty((0, 3), np.int64), *candidate_batches]), axis=0
            )
            for item_candidates in np.split(
                candidates, np.flatnonzero(run_start_mask(candidates[:, 0]))
            )[1:]:
                item_idx = item_candidates[0, 0]
                for blocks in _split_into_batches(
                    item_candidates[:, 1:], 3 * self.reaches[item_idx]
                ):
                    for starts in _split_into_batches(
                        self._passage_starts(words, item_idx, *blocks.T),
                        self.reaches[item_idx],
                    ):
                        yield from self._verify(words, item_idx, *starts.T)

    def _near_windows(
        self, words: RaggedArray, start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and window positions that match within the Hamming radius, for one batch of windows.

        A document slightly shorter than the window size is treated as a single window.
        """
        max_window_size = max(self.by_size)
        stop = start + _WINDOWS_PER_BATCH
        prefix_sums = BitPrefixSums(
            _hash_bigrams(words.values[start : stop + max_window_size]), max_window_size
        )
        batch_docs = np.arange(*np.searchsorted(words.offsets[:-1], [start, stop]))
        doc_starts = words.offsets[batch_docs] - start
        doc_ends = words.offsets[batch_docs + 1] - start
        for size, (index, item_indices) in self.by_size.items():
            short_docs = np.flatnonzero(
                (doc_ends - doc_starts < size)
                & (doc_ends - doc_starts >= size * self.matching.min_similarity)
            )
            doc_fingerprints = prefix_sums.between(
                doc_starts[short_docs], doc_ends[short_docs] - 1
            )
            window_fingerprints = prefix_sums.sliding(size - 1)[:_WINDOWS_PER_BATCH]
            for query_indices, entry_indices in index.search(
                np.concatenate([doc_fingerprints, window_fingerprints])
            ):
                positions = (
                    start
                    + np.concatenate(
                        [doc_starts[short_docs], np.arange(len(window_fingerprints))]
                    )[query_indices]
                )
                doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
                in_bounds = (query_indices < len(short_docs)) | (
                    positions + size <= words.offsets[doc_indices + 1]
                )
                yield item_indices[entry_indices][in_bounds], positions[in_bounds]

    def _held_anchors(
        self, words: RaggedArray, start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and the positions where their anchors occur, for one batch of shingles."""
        width = self.matching.shingle_words
        batch_words = words.values[start : start + _WINDOWS_PER_BATCH + width - 1]
        doc_shingles = shingles(
            RaggedArray.of_rows([batch_words], np.uint64), width
        ).values.view(np.int64)
        positions = np.flatnonzero(
            self.has_anchor.take(doc_shingles & (_ANCHOR_BUCKETS - 1))
        )
        lower_bounds = np.searchsorted(self.anchors, doc_shingles[positions])
        counts = (
            np.searchsorted(self.anchors, doc_shingles[positions], "right")
            - lower_bounds
        )
        positions, lower_bounds, counts = (
            values[counts > 0] for values in (positions, lower_bounds, counts)
        )
        for chunk_start, chunk_stop in split_by_size(counts, _SHINGLES_PER_BATCH):
            chunk = slice(chunk_start, chunk_stop)
            yield self.anchor_items[
                concat_ranges(lower_bounds[chunk], counts[chunk])
            ], start + np.repeat(positions[chunk], counts[chunk])

    def _stretches(
        self, words: RaggedArray, items: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Bucket hits into blocks of the item's max passage length; return distinct (item, document, block start) rows."""
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        block_starts = (
            positions - (positions - words.offsets[doc_indices]) % self.reaches[items]
        )
        return np.unique(np.column_stack([items, doc_indices, block_starts]), axis=0)

    def _passage_starts(
        self,
        words: RaggedArray,
        item_idx: int,
        doc_indices: np.ndarray,
        block_starts: np.ndarray,
    ) -> np.ndarray:
        """Return (document, start position) rows for passages that can overlap a block and match enough item weight."""
        max_shingles = self.reaches[item_idx]
        _, match_weights = self._read(
            words, item_idx, doc_indices, block_starts - max_shingles, 3 * max_shingles
        )
        prefix_sums = match_weights.cumsum(axis=1) - match_weights
        min_weight = (
            self.matching.min_similarity * self.weights.row(item_idx).sum()
            - _ROUNDING_TOLERANCE
        )
        rows, offsets = np.nonzero(
            (match_weights[:, :-max_shingles] > 0)
            & (
                prefix_sums[:, max_shingles:] - prefix_sums[:, :-max_shingles]
                >= min_weight
            )
        )
        return np.column_stack(
            [doc_indices[rows], block_starts[rows] - max_shingles + offsets]
        )

    def _verify(
        self,
        words: RaggedArray,
        item_idx: int,
        doc_indices: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple]:
        """Score passages of every length from each start against the item, and yield the best match per document."""
        doc_shingles, match_weights = self._read(
            words, item_idx, doc_indices, starts, self.reaches[item_idx]
        )
        rows = np.arange(len(starts))[:, None]
        hash_order = np.argsort(doc_shingles, axis=1, kind="stable")
        is_first_occurrence = np.ones(doc_shingles.shape, bool)
        is_first_occurrence[rows, hash_order[:, 1:]] = (
            np.diff(doc_shingles[rows, hash_order]) != 0
        )
        union_weight = self.weights.row(item_idx).sum() + (
            is_first_occurrence & (match_weights == 0)
        ).cumsum(axis=1)
        similarity_by_length = np.round(
            (match_weights * is_first_occurrence).cumsum(axis=1) / union_weight, 12
        )

        similarity = similarity_by_length.max(axis=1)
        start_word = starts - words.offsets[doc_indices]
        n_words = similarity_by_length.argmax(axis=1) + self.matching.shingle_words
        order = np.lexsort((n_words, start_word, -similarity, doc_indices))
        for best in order[
            run_start_mask(doc_indices[order])
            & (similarity[order] >= self.matching.min_similarity)
        ]:
            yield doc_indices[best], item_idx, start_word[best], n_words[
                best
            ], similarity[best]

    def _read(
        self,
        words: RaggedArray,
        item_idx: int,
        doc_indices: np.ndarray,
        starts: np.ndarray,
        n_shingles: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``n_shingles`` shingles from each start and their item weights (0 if unmatched or outside the document)."""
        width = self.matching.shingle_words
        item_shingles = self.shingles.row(item_idx)
        n_words = n_shingles + width - 1
        positions = starts[:, None] + np.arange(n_words)
        windows = RaggedArray.of_lengths(
            words.values.take(positions.ravel(), mode="clip"),
            np.full(len(starts), n_words),
        )
        positions = positions[:, :n_shingles]
        doc_shingles = (
            shingles(windows, width).values.view(np.int64).reshape(positions.shape)
        )
        in_bounds = (positions >= words.offsets[doc_indices, None]) & (
            positions + width <= words.offsets[doc_indices + 1, None]
        )
        lookup_indices = np.minimum(
            np.searchsorted(item_shingles, doc_shingles), len(item_shingles) - 1
        )
        return doc_shingles, np.where(
            in_bounds & (item_shingles[lookup_indices] == doc_shingles),
            self.weights.row(item_idx)[lookup_indices],
            0,
        )
