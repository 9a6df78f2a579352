"""Cluster vectors into cells by cosine similarity, using distributed spherical k-means.

Vectors are shuffled once, by their initial cell. Each iteration then costs one matrix product per vector,
and each task covers few cells, so it emits few partial sums. Only the centroids are collected and
broadcast. For n vectors they take 4 * width * sqrt(n) bytes: 240 MB for 25 billion of width 384. Tasks
score the centroids one block at a time.

Vectors and centroids are quantized to multiples of 2^-26. Their products and sums are exact in double
precision, so results do not depend on summation order: identical vectors share a cell, and the
clustering is deterministic under any partitioning.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.functions.vectors import (
    from_matrix,
    pack,
    rowwise_dot,
    l2_normalize,
    to_matrix,
    normalize_usable_vectors,
)
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

# Clustering has converged once an iteration reassigns at most this fraction of the vectors.
CONVERGENCE_THRESHOLD = 0.09

_QUANTIZATION_SCALE = float(1 << 26)
_ROWS_PER_BATCH = 1024
_CENTROIDS_PER_BLOCK = 2048
_POWER_ITERATIONS = 16


@dataclass(frozen=True)
class Cells:
    """Non-empty k-means cells. A cell's id is its row index in these arrays.

    Attributes:
        centres: The mean of each cell's unit vectors.
        sizes: The number of vectors in each cell.
    """

    centres: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.centres)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def candidates(self, share: float | None) -> int:
        """Return the number of candidates to scan to cover the fraction ``share`` of all vectors.

        The default fraction is 1 / sqrt(number of cells), so it shrinks as the corpus grows: 10% of
        10,000 vectors, and 1% of 100 million.
        """
        if share is not None and not 0 < share <= 1:
            raise ValueError(
                f"The share searched must be above 0 and at most 1, not {share}"
            )
        if share == 1:
            # Cell sizes do not include vectors added since the build.
            return sys.maxsize
        return math.ceil(
            (share or 1 / math.sqrt(len(self) or 1)) * int(self.sizes.sum())
        )

    def bundles(self, num_bundles: int) -> np.ndarray:
        """Assign each cell to one of ``num_bundles`` groups of neighbouring cells, balanced by vector count.

        The cells are recursively bisected along their first principal axis.
        """
        directions = l2_normalize(self.centres)
        bundle_ids = np.zeros(len(self), np.int32)
        stack = [(np.arange(len(self)), 0, num_bundles)]
        while stack:
            members, first_id, num_groups = stack.pop()
            bundle_ids[members] = first_id
            if min(num_groups, len(members)) > 1:
                members = members[
                    np.argsort(
                        _project_on_principal_axis(directions[members]), kind="stable"
                    )
                ]
                cumulative_sizes = np.cumsum(self.sizes[members])
                half = num_groups // 2
                split = (
                    1
                    + np.abs(
                        cumulative_sizes[:-1] - cumulative_sizes[-1] * half / num_groups
                    ).argmin()
                )
                stack += [
                    (members[:split], first_id, half),
                    (members[split:], first_id + half, num_groups - half),
                ]
        return bundle_ids


def pack_vectors(df: DataFrame, width: int) -> DataFrame:
    """Keep rows with a valid ``embedding``, which is normalized, packed as binary and moved to the last column."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_idx, vectors = normalize_usable_vectors(batch["embedding"], width)
            valid_rows = batch.take(valid_idx).drop_columns("embedding")
            # Adding zero turns -0.0 into 0.0, so equal vectors have identical bytes.
            yield valid_rows.append_column("embedding", pack(vectors + 0.0))

    return map_batches(
        df, pack_partition, _extend_schema(df.drop("embedding"), "embedding binary")
    )


def cluster(vectors: DataFrame, width: int) -> tuple[Cells, DataFrame]:
    """Cluster n packed vectors into about sqrt(n) cells.

    Returns the cells, and the vectors with their ``cell`` and ``centre_distance``. The input is
    read several times and should be materialized.
    """
    num_vectors = vectors.count()
    seeds = _sample_initial_centroids(vectors, get_cell_count(num_vectors), width)
    assigned = materialize(
        _with_nearest_centroid(vectors, seeds)
        .hint("rebalance", "nearest")
        .sortWithinPartitions("nearest")
    )
    sums, sizes, _ = _aggregate_cluster_stats(assigned, *seeds.shape)
    # Every iteration increases the total similarity, so the loop terminates.
    while True:
        is_nonempty = sizes > 0
        cells = Cells(
            sums[is_nonempty] / (_QUANTIZATION_SCALE * sizes[is_nonempty, None]),
            sizes[is_nonempty],
        )
        members = assigned.select(*vectors.columns, F.col("nearest").alias("cell"))
        assigned = materialize(
            _with_nearest_centroid(
                members,
                _quantize_centroids(cells),
                numbering=np.cumsum(is_nonempty) - 1,
            )
        )
        sums, sizes, num_reassigned = _aggregate_cluster_stats(
            assigned, len(cells), width
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * num_vectors:
            return cells, assigned.drop("nearest")


def get_cell_count(vector_count: int) -> int:
    """Return the square root of ``vector_count``, rounded up."""
    return math.isqrt(vector_count - 1) + 1 if vector_count else 0


def assign_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Assign packed vectors to their nearest centroid, adding ``cell`` and ``centre_distance``."""
    return _with_nearest_centroid(vectors, _quantize_centroids(cells)).drop("nearest")


def rank_cells(queries: DataFrame, cells: Cells, num_candidates: int) -> DataFrame:
    """Select each query's nearest cells until they cover ``num_candidates`` vectors.

    An optional ``holdings`` column, a list of ``cell`` and ``size``, restricts each query to those cells
    and overrides their sizes. Returns ``query_id``, ``cell``, a 1-based ``cell_rank`` and ``cell_size``.
    """
    width = cells.width
    centroids_bc = queries.sparkSession.sparkContext.broadcast(
        (_quantize_centroids(cells), cells.sizes)
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, sizes = centroids_bc.value
        for batch in _slice_batches(
            batches,
            max(_ROWS_PER_BATCH * _CENTROIDS_PER_BLOCK // (len(centroids) + width), 1),
        ):
            valid_idx, vectors = normalize_usable_vectors(batch["embedding"], width)
            batch = batch.take(valid_idx)
            vectors = _quantize(vectors)
            if "holdings" in batch.column_names:
                for row, allowed_cells in enumerate(batch["holdings"]):
                    cell_ids, cell_sizes = (
                        field.to_numpy() for field in allowed_cells.values.flatten()
                    )
                    yield _select_probe_cells(
                        batch["query_id"][row:],
                        vectors[[row]],
                        centroids[cell_ids],
                        cell_ids,
                        cell_sizes,
                        num_candidates,
                    )
            else:
                yield _select_probe_cells(
                    batch["query_id"],
                    vectors,
                    centroids,
                    np.arange(len(centroids)),
                    sizes,
                    num_candidates,
                )

    schema = _extend_schema(
        queries.select("query_id"), "cell int, cell_rank int, cell_size bigint"
    )
    input_cols = [
        name
        for name in queries.columns
        if name in ("query_id", "embedding", "holdings")
    ]
    return map_batches(queries.select(*input_cols), rank_partition, schema)


def _select_probe_cells(
    query_ids: pa.Array,
    vectors: np.ndarray,
    centroids: np.ndarray,
    cell_ids: np.ndarray,
    sizes: np.ndarray,
    num_candidates: int,
) -> pa.RecordBatch:
    blocks = [
        similarities for _, similarities in _iter_similarity_blocks(vectors, centroids)
    ]
    order = np.argsort(
        -np.hstack([np.empty((len(vectors), 0)), *blocks]), axis=1, kind="stable"
    )
    rows, ranks = np.nonzero(
        np.cumsum(sizes[order], axis=1) - sizes[order] < num_candidates
    )
    selected = order[rows, ranks]
    return pa.record_batch(
        {
            "query_id": query_ids.take(rows),
            "cell": cell_ids[selected].astype(np.int32),
            "cell_rank": (ranks + 1).astype(np.int32),
            "cell_size": sizes[selected],
        }
    )


def _iter_similarity_blocks(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index of each centroid block and the quantized vectors' similarities to that block."""
    for start in range(0, len(centroids), _CENTROIDS_PER_BLOCK):
        yield start, vectors @ centroids[start : start + _CENTROIDS_PER_BLOCK].astype(
            np.float64
        ).T


def _project_on_principal_axis(points: np.ndarray) -> np.ndarray:
    """Project points onto their first principal axis, found by power iteration from the outermost point."""
    centred = points - points.mean(axis=0)
    axis = centred[[rowwise_dot(centred, centred).argmax()]]
    for _ in range(_POWER_ITERATIONS):
        axis = l2_normalize(axis @ centred.T @ centred)
    return centred @ axis[0]


def _quantize_centroids(cells: Cells) -> np.ndarray:
    return _quantize(l2_normalize(cells.centres)).astype(np.int32)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    """Scale and round unit vectors to integer-valued fixed-point components."""
    return np.rint(unit_vectors * _QUANTIZATION_SCALE)


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = _ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _sample_initial_centroids(
    vectors: DataFrame, num_centroids: int, width: int
) -> np.ndarray:
    """Sample distinct vectors deterministically by taking those with the smallest hashes."""
    hashed = vectors.select(F.xxhash64("embedding").alias("draw"), "embedding")
    sampled_hashes = F.broadcast(
        hashed.select("draw").distinct().orderBy("draw").limit(num_centroids)
    )
    seeds = (
        hashed.join(sampled_hashes, "draw")
        .groupBy("draw")
        .agg(F.min("embedding").alias("embedding"))
    )
    return _quantize(
        normalize_usable_vectors(seeds.toArrow().sort_by("draw")["embedding"], width)[1]
    ).astype(np.int32)


def _with_nearest_centroid(
    vectors: DataFrame, centroids: np.ndarray, numbering: np.ndarray | None = None
) -> DataFrame:
    """Add ``nearest`` (the closest centroid), ``cell`` and the ``centre_distance`` to that cell's centroid.

    If ``numbering`` is given, it remaps each vector's existing ``cell`` id. Otherwise ``cell`` equals ``nearest``.
    """
    centroids_bc = vectors.sparkSession.sparkContext.broadcast((centroids, numbering))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_matrix, cell_id_map = centroids_bc.value
        for batch in _slice_batches(batches):
            quantized = _quantize(
                normalize_usable_vectors(batch["embedding"], centroid_matrix.shape[1])[
                    1
                ]
            )
            nearest = np.zeros(len(batch), np.int32)
            best_similarity = np.full(len(batch), -np.inf)
            for start, similarities in _iter_similarity_blocks(
                quantized, centroid_matrix
            ):
                is_better = similarities.max(axis=1) > best_similarity
                nearest[is_better] = start + similarities[is_better].argmax(axis=1)
                best_similarity = np.maximum(best_similarity, similarities.max(axis=1))
            cell_ids = nearest
            if cell_id_map is not None:
                cell_ids = cell_id_map[batch["cell"].to_numpy()].astype(np.int32)
                batch = batch.drop_columns("cell")
            distance = np.clip(
                1
                - rowwise_dot(quantized, centroid_matrix[cell_ids])
                / _QUANTIZATION_SCALE**2,
                0,
                2,
            )
            column_names = [*batch.column_names, "cell", "centre_distance", "nearest"]
            yield pa.record_batch(
                [*batch.columns, cell_ids, distance, nearest], column_names
            )

    schema = _extend_schema(
        vectors.drop("cell"), "cell int, centre_distance double, nearest int"
    )
    return map_batches(vectors, assign_partition, schema)


def _aggregate_cluster_stats(
    assigned: DataFrame, num_cells: int, width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sum and count of the vectors nearest to each centroid, and the total number that change cell."""

    def sum_by_cell(cell_ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(cell_ids)
        unique_ids, starts = np.unique(cell_ids[order], return_index=True)
        totals = np.add.reduceat(rows[order], starts).astype(np.int64)
        return pa.record_batch({"cell": unique_ids, "totals": from_matrix(totals)})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 4 * _ROWS_PER_BATCH):
            nearest = batch["nearest"].to_numpy()
            quantized = _quantize(
                normalize_usable_vectors(batch["embedding"], width)[1]
            )
            yield sum_by_cell(
                nearest,
                np.column_stack(
                    [
                        quantized,
                        np.ones(len(batch)),
                        nearest != batch["cell"].to_numpy(),
                    ]
                ),
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            sum_by_cell(batch["cell"].to_numpy(), to_matrix(batch["totals"], width + 2))
            for batch in batches
        )

    schema = "cell int, totals array<bigint>"
    partial_sums = map_batches(
        assigned.select("embedding", "cell", "nearest"), compute_partial_sums, schema
    )
    collected = map_batches(
        partial_sums.repartition("cell").sortWithinPartitions("cell"),
        merge_partial_sums,
        schema,
    ).toArrow()
    totals = np.zeros((num_cells, width + 2), np.int64)
    np.add.at(
        totals, collected["cell"].to_numpy(), to_matrix(collected["totals"], width + 2)
    )
    return (
        totals[:, :width].astype(np.float64),
        totals[:, width],
        int(totals[:, width + 1].sum()),
    )
