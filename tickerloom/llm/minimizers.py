"""Split texts into passages so that identical windows fall in passages with the same anchor.

A *window* is a fixed-length substring. Its *anchor* is its minimizer (Roberts et al., 2004), the
smallest hash among its shorter substrings. The anchor depends only on the window's bytes, and
adjacent windows usually share it. A *passage* is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import RaggedArray, run_start_mask
from tickerloom.llm.suffix_arrays import to_uint64_windows

_POSITION_BITS = 24
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The anchor never changes in periodic text, so passages are split after about this many windows.
_MAX_RUN_LENGTH = 1024

MAX_WINDOW_BYTES = (1 << _POSITION_BITS) - _WINDOWS_PER_BATCH


class Passages(NamedTuple):
    """Passages as parallel arrays. ``sightings`` is the number of distinct anchor positions in each passage."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def as_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(np.frombuffer(data or b"", np.uint8), offsets).rows(
        0, len(texts)
    )


def split_into_passages(texts: RaggedArray, window_bytes: int) -> Passages:
    """Return the passages of all texts in order. Each window belongs to exactly one passage."""
    eligible_indices = np.flatnonzero(texts.lengths >= window_bytes)
    if not len(eligible_indices):
        return Passages(*[np.empty(0, np.int64)] * 5)
    change_points, minimizers = _find_minimizer_changes(texts.values, window_bytes)
    starts = np.sort(np.concatenate([change_points, texts.offsets[eligible_indices]]))
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    is_valid_start = run_start_mask(starts) & (
        starts + window_bytes <= texts.offsets[text_indices + 1]
    )
    starts = starts[is_valid_start]
    text_indices = text_indices[is_valid_start]
    anchors = minimizers[np.searchsorted(change_points, starts, "right") - 1]
    offsets = starts - texts.offsets[text_indices]
    is_passage_start = (
        run_start_mask(anchors)
        | run_start_mask(text_indices)
        | run_start_mask(offsets // _MAX_RUN_LENGTH)
    )
    first_indices = np.flatnonzero(is_passage_start)
    starts = starts[first_indices]
    text_indices = text_indices[first_indices]
    stops = np.minimum(
        np.append(starts[1:], len(texts.values)),
        texts.offsets[text_indices + 1] - window_bytes + 1,
    )
    anchor_counts = np.diff(first_indices, append=len(is_passage_start))
    return Passages(
        text_indices,
        offsets[first_indices],
        stops - starts,
        anchors[first_indices].view(np.int64),
        anchor_counts,
    )


def _find_minimizer_changes(
    data: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the leftmost minimizer changes position, and the minimizer hashes."""
    anchor_bytes = 1 << (max(window_bytes // 3, 1).bit_length() - 1)
    hashes_per_window = window_bytes - anchor_bytes + 1
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    change_points = []
    minimizers = []
    last_position = -1
    for start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH):
        hashes = hash_substrings(
            data[start : start + _WINDOWS_PER_BATCH + window_bytes - 1], anchor_bytes
        )
        rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(rolling_min))
        positions = (rolling_min[run_starts] & position_mask).astype(np.int64)
        is_new = start + positions != last_position
        change_points.append(start + run_starts[is_new])
        minimizers.append(hashes[positions[is_new]])
        last_position = start + positions[-1]
    return np.concatenate(change_points), np.concatenate(minimizers)


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    width = min(length, 8)
    hashes = (
        to_uint64_windows(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    ) * _HASH_MULTIPLIER
    while width < length:
        step = min(width, length - width)
        hashes = (
            (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * _HASH_MULTIPLIER
        ) + hashes[step:]
        width += step
    return hashes
