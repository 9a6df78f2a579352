"""Suffix array and longest common prefix (LCP) construction for a shard of bytes, and merging across shards."""

from __future__ import annotations

from itertools import batched

import numpy as np

from tickerloom.llm.arrays import run_start_mask

_KASAI_STEPS = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first ``depth`` bytes form a group, ranked by its first position in the array.
    Sorting each group by the ranks ``depth`` bytes ahead doubles the depth. Singleton groups are already
    sorted and are skipped in later passes, so the working set shrinks quickly.
    """
    size = len(text)
    index_bits = size.bit_length()
    depth = (64 - index_bits) // 8
    suffix_array, keys = _sort_with_indices(
        to_uint64_windows(text).byteswap() >> np.uint64(64 - 8 * depth), 8 * depth
    )
    suffixes = suffix_array.copy()
    positions = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    while len(positions):
        is_group_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        # Within a group, suffixes of at most `depth` bytes sort before all longer ones, shortest first.
        next_offsets = suffixes + depth
        next_ranks = np.where(
            next_offsets < size,
            ranks.take(next_offsets, mode="clip") + size,
            size - 1 - suffixes,
        )
        keys = group_ids << np.uint64(index_bits + 1) | next_ranks.astype(np.uint64)
        permutation, keys = _sort_with_indices(
            keys, int(keys.max(initial=0)).bit_length()
        )
        suffix_array[positions] = suffixes = suffixes[permutation]
        depth *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at ``limit`` bytes.

    Uses Kasai et al. (2001): in text order, the LCP decreases by at most one per step, so comparison
    resumes from there. The text is split into lanes that advance in lockstep for vectorization.
    """
    size, words = len(text), to_uint64_windows(text)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array])[:-1]
    permuted_lcp = np.empty(size, np.int32)
    lane_lcp = np.zeros(-(-size // _KASAI_STEPS), np.int32)
    for step in range(min(_KASAI_STEPS, size)):
        offsets = np.arange(step, size, _KASAI_STEPS)
        prev_offsets = predecessors[step::_KASAI_STEPS]
        max_lcp = np.minimum(size - np.maximum(offsets, prev_offsets), limit)
        lane_lcp = np.clip(lane_lcp[: len(offsets)] - 1, 0, max_lcp)
        active_lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(active_lanes):
            match_lengths = lane_lcp[active_lanes]
            diff_bits = (
                words[offsets[active_lanes] + match_lengths]
                ^ words[prev_offsets[active_lanes] + match_lengths]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lane_lcp[active_lanes] = match_lengths = np.minimum(
                match_lengths + equal_bytes, max_lcp[active_lanes]
            )
            active_lanes = active_lanes[
                (diff_bits == 0) & (match_lengths < max_lcp[active_lanes])
            ]
        permuted_lcp[step::_KASAI_STEPS] = lane_lcp
    return permuted_lcp[suffix_array]


def mark_shared_strings(runs: list[np.ndarray]) -> np.ndarray:
    """Return a mask over the concatenated runs that marks strings occurring in more than one run.

    Each run must be sorted and deduplicated. Runs are merged pairwise, level by level, using binary search
    to find each string's insertion point in the other run and detect duplicates.
    """
    run_ends = np.cumsum([len(run) for run in runs])
    is_shared = np.zeros(run_ends[-1], bool)

    def merge_runs(left: tuple, right: tuple | None = None) -> tuple:
        if right is None:
            return left
        positions = np.searchsorted(left[0], right[0])
        is_duplicate = left[0].take(positions, mode="clip") == right[0]
        is_shared[right[1][is_duplicate]] = is_shared[
            left[1][positions[is_duplicate]]
        ] = True
        return tuple(
            np.insert(left_array, positions[~is_duplicate], right_array[~is_duplicate])
            for left_array, right_array in zip(left, right)
        )

    level = [(run, np.arange(end - len(run), end)) for run, end in zip(runs, run_ends)]
    while len(level) > 1:
        level = [merge_runs(*pair) for pair in batched(level, 2)]
    return is_shared


def to_uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(text), "<u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing indices into the keys is much faster than argsort."""
    index_bits = np.uint64(len(keys).bit_length())
    if key_bits + index_bits > 64:
        order = np.argsort(keys)
        return order.astype(np.int32), keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((np.uint64(1) << index_bits) - np.uint64(1))).astype(
        np.int32
    ), packed >> index_bits
