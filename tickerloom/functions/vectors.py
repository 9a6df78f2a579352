"""Vector validation expressions, and conversions between Arrow columns and NumPy matrices.

A vector is *usable* if it has the expected width, is finite and is not all zero; cosine
similarity is undefined otherwise. Vectors are either arrays or *packed*: L2-normalized and
serialized as float32 bytes, which Spark stores, shuffles and passes to Python as a single value.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_PACKED_DTYPE = np.dtype("<f4")


def is_finite_vector(vector: Column | str, width: int) -> Column:
    """Check that the array contains exactly ``width`` finite numbers. A null array returns false."""
    # array_contains returns null, not false, when there is no match and the array has a null element.
    has_no_nan_or_null = ~F.array_contains(vector, math.nan)
    return F.coalesce(
        (F.array_size(vector) == width)
        & has_no_nan_or_null
        & (F.array_max(vector) < math.inf)
        & (F.array_min(vector) > -math.inf),
        F.lit(False),
    )


def is_usable_vector(vector: Column | str, width: int) -> Column:
    is_nonzero = (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
    return is_finite_vector(vector, width) & is_nonzero


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the cosine similarity of two array columns, or null if either is all zero."""

    def dot(a: Column | str, b: Column | str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return 1 - F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike a matrix product, equal rows give bit-identical results."""
    return np.einsum("ij,ij->i", left, right)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.sqrt(rowwise_dot(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def normalize_usable_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a column's usable vectors and a matrix of those vectors, L2-normalized."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_nested(vectors.type):
        return np.arange(len(vectors)), unpack(vectors, width).astype(np.float64)

    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(0).to_numpy() == width
    )
    if len(indices) < len(vectors):
        vectors = vectors.take(indices)
    matrix = to_matrix(vectors, width).astype(np.float64)
    squared_norms = rowwise_dot(matrix, matrix)
    # Squaring extreme values overflows or underflows, so first divide those rows by their max absolute value.
    # This turns all-zero rows and rows containing infinity into NaN.
    needs_rescaling = ~((squared_norms > 1e-200) & (squared_norms < 1e200))
    with np.errstate(invalid="ignore"):
        matrix[needs_rescaling] /= np.abs(matrix[needs_rescaling]).max(
            axis=1, keepdims=True
        )
        squared_norms[needs_rescaling] = rowwise_dot(
            matrix[needs_rescaling], matrix[needs_rescaling]
        )
        matrix /= np.sqrt(squared_norms)[:, None]
    is_usable = np.isfinite(squared_norms)
    return (
        (indices, matrix)
        if is_usable.all()
        else (indices[is_usable], matrix[is_usable])
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-width arrays to a matrix. Null elements become NaN."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def pack(matrix: np.ndarray) -> pa.BinaryArray:
    n_rows, width = matrix.shape
    buffer = pa.py_buffer(matrix.astype(_PACKED_DTYPE).tobytes())
    fixed_size_array = pa.Array.from_buffers(
        pa.binary(width * _PACKED_DTYPE.itemsize), n_rows, [None, buffer]
    )
    return fixed_size_array.cast(pa.binary())


def unpack(packed: pa.Array, width: int) -> np.ndarray:
    row_bytes = width * _PACKED_DTYPE.itemsize
    fixed_size_array = packed.cast(pa.binary(row_bytes))
    buffer = fixed_size_array.buffers()[1] or b""
    values = np.frombuffer(
        buffer,
        _PACKED_DTYPE,
        len(fixed_size_array) * width,
        fixed_size_array.offset * row_bytes,
    )
    return values.reshape(-1, width)
