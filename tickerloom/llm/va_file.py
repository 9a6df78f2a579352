"""Exact top-k search using vector-approximation (VA) files (Weber, Schek and Blott, 1998).

A VA-file splits each dimension into equal-frequency cells and quantizes each vector to a few bits per
dimension. A search scans the approximations to get lower and upper bounds on every distance. It then
reads exact vectors in lower-bound order until no remaining candidate can beat the k-th result.

Each file has its own grid, so building needs no shuffle and new vectors are appended as new files.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerloom.llm.arrays import RaggedArray, concat_ranges
from tickerloom.operators.ranking import top_k
from tickerloom.workers import map_batches, ship_package

CELL_BITS = 6
FILE_BYTES = 2 << 20
TILE_BYTES = 32 << 20

Metric = Literal["inner_product", "squared_euclidean"]

_FILES_SCHEMA = "width int, bits int, ids binary, norms binary, marks binary, cells binary, vectors binary"
_MAX_BOUNDS_PER_BATCH = 1 << 20
_SENTINEL_ID = np.iinfo(np.int64).max


def build_files(
    vectors: DataFrame, bits: int = CELL_BITS, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Build VA-files, one per output row, from ``vec_id`` and ``vector``. Persist them before searching.

    Rows with a null id, a null vector, or null or non-finite components are dropped.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits")

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]).to_pylist():
                ids, matrix = _to_ids_and_matrix(
                    batch.filter(pc.field("width") == width), width
                )
                step = max(file_bytes // (8 * width + 8), 1)
                for start in range(0, len(ids), step):
                    yield _build_approximation_file(
                        ids[start : start + step], matrix[start : start + step], bits
                    )

    return map_batches(_filter_valid_vectors(vectors), build_partition, _FILES_SCHEMA)


def search(
    files: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    *,
    exclude_own_id: bool = False,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the exact top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same schema and validation as the input of ``build_files``. Hits are ranked by
    highest inner product or lowest squared distance, with ties broken by the smaller ``vec_id``. Scores
    of integer vectors are exact up to 2**53. A query only matches vectors of the same width, and returns
    all of them if there are fewer than ``k``. Duplicate vectors are separate hits, queries with the same
    id share one result list, and duplicate queries are deduplicated.

    Files are hash-partitioned into shards and queries into blocks, each of about ``tile_bytes``. A task
    searches one shard for one block. Nothing is broadcast, so both inputs can be of any size.
    """
    if metric not in ("inner_product", "squared_euclidean"):
        raise ValueError(f"Unknown metric {metric!r}")
    spark = files.sparkSession
    queries = _filter_valid_vectors(queries).distinct()
    num_files, stored_bytes = files.selectExpr(
        "count(*)", "sum(octet_length(ids) * (width + 1L))"
    ).first()
    query_bytes = queries.selectExpr(f"sum(8L * width + 16L * {k})").first()[0]
    num_blocks = (query_bytes or 0) // tile_bytes + 1
    num_shards = max(
        (stored_bytes or 0) // tile_bytes + 1,
        min(num_files, spark.sparkContext.defaultParallelism // num_blocks),
    )

    def search_tile(tile_files: pa.Table, tile_queries: pa.Table) -> pa.Table:
        width = tile_queries["width"][0].as_py() if len(tile_queries) else 0
        top_hits = TopKHits(
            *_to_ids_and_matrix(tile_queries, width), k, metric, exclude_own_id
        )
        for i in range(len(tile_files) if len(tile_queries) else 0):
            top_hits.search(
                ApproximationFile.decode(
                    **tile_files.slice(i, 1).drop(["shard", "block"]).to_pylist()[0]
                )
            )
        return top_hits.to_arrow()

    ship_package(spark)
    file_tiles = _group_into_tiles(
        files, "ids", ("shard", num_shards), ("block", num_blocks)
    )
    query_tiles = _group_into_tiles(
        queries, "vec_id", ("block", num_blocks), ("shard", num_shards)
    )
    hits = file_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, distance double"
    )
    score = 0.0 - F.col("distance") if metric == "inner_product" else F.col("distance")
    ranked = top_k(hits, ["query_id"], ["distance", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


class ApproximationFile(NamedTuple):
    """A decoded VA-file: the exact vectors and the bounding box of each vector's cell."""

    ids: np.ndarray
    norms: np.ndarray
    centres: np.ndarray
    half_widths: np.ndarray
    vectors: np.ndarray

    @classmethod
    def decode(
        cls,
        width: int,
        bits: int,
        ids: bytes,
        norms: bytes,
        marks: bytes,
        cells: bytes,
        vectors: bytes,
    ) -> ApproximationFile:
        shape = len(ids) // 8, width
        bit_planes = np.unpackbits(
            np.frombuffer(cells, np.uint8), count=bits * shape[0] * width
        ).reshape(bits, *shape)
        cell_ids = sum(
            plane.astype(np.int64) << bit for bit, plane in enumerate(bit_planes)
        )
        grid = np.frombuffer(marks).reshape(2**bits + 1, width)
        low, high = (
            np.take_along_axis(grid, cell_ids + side, axis=0) for side in (0, 1)
        )
        # The margin covers floating-point rounding error in any sum over the dimensions.
        margin = 4 * (width + 2) * np.finfo(float).eps * np.abs(grid).max(axis=0)
        boxes = (low + high) / 2, (high - low) / 2 + margin
        return cls(
            np.frombuffer(ids, np.int64),
            np.frombuffer(norms),
            *boxes,
            np.frombuffer(vectors).reshape(shape),
        )


class TopKHits:
    """Running top-k hits for a batch of queries. Inner products are negated to act as distances."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        exclude_own_id: bool,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.is_euclidean = metric == "squared_euclidean"
        self.exclude_own_id = exclude_own_id
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.full((len(queries), k), _SENTINEL_ID)
        self.exact_reads = 0

    def search(self, file: ApproximationFile) -> None:
        step = max(_MAX_BOUNDS_PER_BATCH // len(file.ids), 1)
        for start in range(0, len(self.queries), step):
            query_idx = np.arange(start, min(start + step, len(self.queries)))
            self._refine(file, query_idx, *self._scan(file, query_idx))

    def _scan(
        self, file: ApproximationFile, query_idx: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each query's candidates and their lower bounds, nearest first, using only the approximations."""
        queries = self.queries[query_idx]
        estimate = -queries @ file.centres.T
        max_error = np.abs(queries) @ file.half_widths.T
        if self.is_euclidean:
            norms = file.norms + (queries**2).sum(axis=1, keepdims=True)
            estimate = norms + 2 * estimate
            max_error = (
                2 * max_error + 4 * (queries.shape[1] + 2) * np.finfo(float).eps * norms
            )
        if self.exclude_own_id:
            estimate[self.query_ids[query_idx, None] == file.ids] = np.inf
        lower = estimate - max_error
        threshold = self.distances[query_idx, -1]
        is_unbounded = np.isinf(threshold)
        if len(file.ids) >= self.k and is_unbounded.any():
            threshold[is_unbounded] = np.partition(
                (estimate + max_error)[is_unbounded], self.k - 1, axis=1
            )[:, self.k - 1]
        query, row = np.nonzero((lower <= threshold[:, None]) & (lower < np.inf))
        order = np.lexsort((lower[query, row], query))
        return (
            RaggedArray.of_lengths(
                row[order], np.bincount(query, minlength=len(query_idx))
            ),
            lower[query, row][order],
        )

    def _refine(
        self,
        file: ApproximationFile,
        query_idx: np.ndarray,
        candidates: RaggedArray,
        lower: np.ndarray,
    ) -> None:
        """Score each query's candidates exactly, ``k`` at a time, until the next lower bound exceeds its k-th distance."""
        position = candidates.offsets[:-1]
        end = candidates.offsets[1:]
        while True:
            is_active = position < end
            is_active[is_active] = (
                lower[position[is_active]] <= self.distances[query_idx[is_active], -1]
            )
            query_idx = query_idx[is_active]
            position = position[is_active]
            end = end[is_active]
            if not len(query_idx):
                return
            counts = np.minimum(end - position, self.k)
            rows = candidates.values[concat_ranges(position, counts)]
            vectors = file.vectors[rows]
            queries = np.repeat(self.queries[query_idx], counts, axis=0)
            terms = (
                (vectors - queries) ** 2 if self.is_euclidean else -vectors * queries
            )
            self._offer(query_idx, counts, terms.sum(axis=1), file.ids[rows])
            self.exact_reads += len(rows)
            position = position + counts

    def _offer(
        self,
        query_idx: np.ndarray,
        counts: np.ndarray,
        distances: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        has_candidate = np.arange(self.k) < counts[:, None]
        new_distances = np.full(has_candidate.shape, np.inf)
        new_ids = np.full(has_candidate.shape, _SENTINEL_ID)
        new_distances[has_candidate], new_ids[has_candidate] = distances, ids
        distances = np.hstack([self.distances[query_idx], new_distances])
        ids = np.hstack([self.ids[query_idx], new_ids])
        top_idx = np.lexsort((ids, distances))[:, : self.k]
        self.distances[query_idx] = np.take_along_axis(distances, top_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_idx, axis=1)

    def to_arrow(self) -> pa.Table:
        is_hit = self.distances < np.inf
        query_ids = np.repeat(self.query_ids, is_hit.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_hit],
                "distance": self.distances[is_hit],
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return typed.filter(f"vec_id IS NOT NULL AND {is_finite}").withColumn(
        "width", F.size("vector")
    )


def _group_into_tiles(
    df: DataFrame,
    hash_col: str,
    split_axis: tuple[str, int],
    replica_axis: tuple[str, int],
) -> GroupedData:
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    partition_id = F.pmod(F.xxhash64(hash_col), F.lit(split_axis[1])).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
    return df.select(
        "*", partition_id.alias(split_axis[0]), replica_id.alias(replica_axis[0])
    ).groupBy("width", "shard", "block")


def _to_ids_and_matrix(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), RaggedArray.of_arrow(
        rows["vector"]
    ).values.reshape(len(rows), width)


def _build_approximation_file(
    ids: np.ndarray, matrix: np.ndarray, bits: int
) -> pa.RecordBatch:
    marks = np.quantile(
        matrix, np.linspace(0, 1, 2**bits + 1), axis=0, method="nearest"
    )
    cells = np.zeros(matrix.shape, np.uint8)
    for dimension in range(matrix.shape[1]):
        cells[:, dimension] = np.searchsorted(
            marks[1:-1, dimension], matrix[:, dimension]
        )
    bit_planes = np.packbits([(cells >> bit) & 1 for bit in range(bits)])
    arrays = {
        "ids": ids,
        "norms": (matrix**2).sum(axis=1),
        "marks": marks,
        "cells": bit_planes,
        "vectors": matrix,
    }
    metadata = {
        "width": pa.array([matrix.shape[1]], pa.int32()),
        "bits": pa.array([bits], pa.int32()),
    }
    return pa.record_batch(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )
