"""Ragged arrays, and helpers for splitting a task's input into size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: list[np.ndarray], dtype: type) -> RaggedArray:
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *rows]),
            np.array([len(row) for row in rows]),
        )

    @classmethod
    def of_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list array with no null elements. A null list becomes an empty row."""
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls.of_lengths(
            pc.list_flatten(list_array).to_numpy(zero_copy_only=False), lengths
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self, dtype: type | None = None) -> pa.ListArray:
        values = self.values.astype(dtype or self.values.dtype, copy=False)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(
        np.sum(lengths, dtype=np.int64)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into contiguous index ranges whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(run_start_mask(offsets // limit)).tolist(), len(sizes)]
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of the ``text`` column each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values, so that each input bit affects all output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
