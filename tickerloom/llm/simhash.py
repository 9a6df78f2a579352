"""SimHash fingerprints of sliding windows (Charikar, 2002), and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickerloom.llm.arrays import split_by_size, concat_ranges

NUM_BLOCKS = 4

_VALUES_PER_BLOCK = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 20


class BitPrefixSums:
    """Per-bit prefix sums over feature hashes; the difference of two sums gives any window's fingerprint.

    Counts are packed into 64-bit words. They may overflow into adjacent counters, but the overflow cancels
    in the difference as long as the counts within the window fit the counter type.
    """

    def __init__(self, feature_hashes: np.ndarray, max_window_size: int) -> None:
        self._type = np.min_scalar_type(max_window_size)
        bits = np.zeros((len(feature_hashes) + 1, 64), self._type)
        bits[1:] = np.unpackbits(feature_hashes.view(np.uint8)).reshape(-1, 64)
        self._before = np.cumsum(bits.view(np.uint64), axis=0)

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every ``window_size`` consecutive features, by per-bit majority vote."""
        return self._majority(
            self._before[window_size:] - self._before[:-window_size], window_size // 2
        )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._majority(
            self._before[stops] - self._before[starts], (stops - starts)[:, None] // 2
        )

    def _majority(self, counts: np.ndarray, threshold: int | np.ndarray) -> np.ndarray:
        return np.packbits(counts.view(self._type) > threshold).view(np.uint64)


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within the radius differ by at most ``radius // NUM_BLOCKS`` bits in at least one
    block. Each block's table indexes a fingerprint under every key within that distance, so one lookup
    per block finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(_VALUES_PER_BLOCK, dtype=np.uint16)
        flip_masks = block_values[
            np.bitwise_count(block_values) <= radius // NUM_BLOCKS
        ]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_VALUES_PER_BLOCK).astype(
                np.int32
            )
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    bucket_sizes > 0,
                    np.cumsum(bucket_sizes, dtype=np.int32) - bucket_sizes,
                    bucket_sizes,
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and entry indices of all pairs within the radius. Results may contain duplicates."""
        for block, (is_occupied, bucket_starts, bucket_sizes, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            candidate_queries = np.flatnonzero(is_occupied.take(block))
            keys = block.take(candidate_queries)
            counts = bucket_sizes.take(keys)
            for start, stop in split_by_size(counts, _COMPARISONS_PER_BATCH):
                query_indices = np.repeat(
                    candidate_queries[start:stop], counts[start:stop]
                )
                entry_indices = entries.take(
                    concat_ranges(
                        bucket_starts.take(keys[start:stop]), counts[start:stop]
                    )
                )
                is_match = (
                    np.bitwise_count(
                        queries.take(query_indices)
                        ^ self._fingerprints.take(entry_indices)
                    )
                    <= self._radius
                )
                if is_match.any():
                    yield query_indices[is_match], entry_indices[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T)
