"""Task-local nearest-neighbour search: scores a block of queries against batches of corpus rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.vectors import rowwise_dot, normalize_usable_vectors

# Distances are rounded to this many decimals so that vectors with the same direction tie.
DISTANCE_DECIMALS = 12

# Corpus columns used only for scoring and filtering, and excluded from the hits.
SEARCH_INPUT_COLUMNS = ("embedding", "part", "moment")

_MAX_MATRIX_CELLS = 1 << 20
_MAX_BATCH_ROWS = 2048
_PAIRS_PER_BATCH = 512
_MATMUL_TOLERANCE = 1e-9

# Parallel arrays of query indices, corpus row indices and cosine distances.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class CorpusBlock:
    """An in-memory block of the corpus rows that have a valid embedding."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        valid_indices, self.vectors = normalize_usable_vectors(
            batch["embedding"], width
        )
        self.rows = batch.drop_columns("embedding").take(valid_indices)
        self.carried = self.rows.drop_columns(
            set(SEARCH_INPUT_COLUMNS).intersection(self.rows.column_names)
        )

    @cached_property
    def id_ranks(self) -> np.ndarray:
        return (
            pc.rank(self.carried["id"], tiebreaker="dense").to_numpy().astype(np.int64)
        )

    @cached_property
    def tie_ranks(self) -> np.ndarray:
        order = pc.sort_indices(
            self.carried, [(name, "ascending") for name in self.carried.column_names]
        )
        return np.argsort(order.to_numpy())


class QueryBlock:
    """An in-memory block of queries with their scope and time-range filters.

    See ``operators.nearest`` for the schemas of ``queries``, ``scope`` and the corpus.
    """

    def __init__(
        self, queries: pa.Table, width: int, scope: pa.Table | None = None
    ) -> None:
        valid_indices, self._vectors = normalize_usable_vectors(
            queries["embedding"], width
        )
        queries = queries.drop_columns("embedding").take(valid_indices)
        self._width = width
        self._ids = queries["query_id"].combine_chunks()
        self._k = queries["k"].to_numpy()
        self._step_rows = int(
            np.clip(
                _MAX_MATRIX_CELLS // max(len(valid_indices), 1), 256, _MAX_BATCH_ROWS
            )
        )
        self._bounds = [
            (*_to_numpy_with_validity(queries[name]), compare)
            for name, compare in (
                ("earliest", np.greater_equal),
                ("latest", np.less_equal),
            )
            if name in queries.column_names
        ]
        self._unscoped = np.full(len(valid_indices), scope is None)
        self._scope_parts = self._scope_queries = np.empty(0, np.int64)
        if scope is not None:
            scope = scope.append_column(
                "query", pc.index_in(scope["query_id"], self._ids)
            )
            scope = scope.filter(pc.is_valid(scope["query"])).sort_by("part")
            parts, is_scoped = _to_numpy_with_validity(scope["part"])
            query_idx = scope["query"].to_numpy()
            self._unscoped[query_idx[~is_scoped]] = True
            self._scope_parts = parts[is_scoped]
            self._scope_queries = query_idx[is_scoped]

    def best_hits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a superset of each query's ``k`` nearest ids, with at most ``k`` hits per query and slice.

        Each query's cutoff (the distance to its k-th nearest id so far) carries over between
        slices, so more rows are pruned as the task progresses.
        """
        if not len(self._k):
            return
        cutoffs = np.full(len(self._k), np.finfo(np.float64).max)
        for batch in batches:
            for start in range(0, len(batch), self._step_rows):
                block = CorpusBlock(batch.slice(start, self._step_rows), self._width)
                yield from self._hits(block, [slice(0, len(block.rows))], cutoffs)

    def hits_in(self, block: CorpusBlock) -> Iterator[pa.RecordBatch]:
        """Return only each query's ``k`` nearest ids from a block of any size.

        Slices never cross a ``part`` boundary, so the block should be sorted by ``part``.
        """
        parts = block.rows["part"].to_numpy()
        row_slices = [
            slice(start, min(start + self._step_rows, part_end))
            for part_start, part_end in pairwise(
                [0, *np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts)]
            )
            for start in range(part_start, part_end, self._step_rows)
        ]
        return self._hits(
            block, row_slices, np.full(len(self._k), np.finfo(np.float64).max)
        )

    def _hits(
        self, block: CorpusBlock, row_slices: list[slice], cutoffs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        candidates: list[ScoredPairs] = []
        for row_slice in row_slices:
            candidates.extend(self._shortlist(block, row_slice, cutoffs))
            if len(candidates) > 1 and sum(
                len(query_idx) for query_idx, _, _ in candidates
            ) > 2 * len(candidates[0][0]):
                candidates = [self._winners(block, candidates, cutoffs)]
        if candidates:
            query_idx, row_idx, distances = self._winners(block, candidates, cutoffs)
            yield pa.record_batch(
                [
                    self._ids.take(query_idx),
                    self._k[query_idx],
                    distances,
                    *block.carried.take(row_idx).columns,
                ],
                names=["query_id", "k", "distance", *block.carried.column_names],
            )

    def _shortlist(
        self, block: CorpusBlock, row_slice: slice, cutoffs: np.ndarray
    ) -> Iterator[ScoredPairs]:
        """Yield the candidate pairs in a slice that fall within their query's cutoff, if any."""
        mask = self._allowed(block.rows[row_slice])
        active = np.flatnonzero(mask.any(axis=1))
        if not len(active):
            return
        id_ranks = np.unique(block.id_ranks[row_slice], return_inverse=True)[1] + 1

        # Matrix multiplication is fast, but its rounding error depends on a row's position in the matrix.
        # Use it only to select candidates, then rescore each pair for deterministic distances.
        approx_distances = 1 - self._vectors[active] @ block.vectors[row_slice].T
        np.putmask(approx_distances, ~mask[active], np.inf)
        cutoffs[active] = np.minimum(
            cutoffs[active],
            _kth_nearest_distance(approx_distances, id_ranks, self._k[active]),
        )
        query_idx, row_idx = np.nonzero(
            approx_distances <= cutoffs[active, None] + _MATMUL_TOLERANCE
        )
        if len(row_idx):
            query_idx = active[query_idx]
            row_idx = row_slice.start + row_idx
            yield query_idx, row_idx, self._distances(query_idx, block.vectors, row_idx)

    def _winners(
        self, block: CorpusBlock, candidates: list[ScoredPairs], cutoffs: np.ndarray
    ) -> ScoredPairs:
        """Return each query's top ``k`` pairs, deduplicated by id, and lower its cutoff to the k-th distance."""
        query_idx, row_idx, distances = map(np.concatenate, zip(*candidates))
        selected = np.lexsort((block.tie_ranks[row_idx], distances, query_idx))
        dedup_keys = (
            query_idx[selected] * (len(block.rows) + 1)
            + block.id_ranks[row_idx[selected]]
        )
        selected = selected[np.sort(np.unique(dedup_keys, return_index=True)[1])]
        ranks = np.arange(1, len(selected) + 1) - np.searchsorted(
            query_idx[selected], query_idx[selected]
        )
        kth_idx = selected[ranks == self._k[query_idx[selected]]]
        cutoffs[query_idx[kth_idx]] = np.minimum(
            cutoffs[query_idx[kth_idx]], distances[kth_idx]
        )
        selected = selected[ranks <= self._k[query_idx[selected]]]
        return query_idx[selected], row_idx[selected], distances[selected]

    def _allowed(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-row mask of the rows that pass each query's scope and time-range filters."""
        if self._unscoped.all():
            mask = np.ones((len(self._k), len(batch)), bool)
        else:
            parts, row_to_part = np.unique(
                batch["part"].to_numpy(), return_inverse=True
            )
            part_mask = np.repeat(self._unscoped[:, None], len(parts), axis=1)
            starts = np.searchsorted(self._scope_parts, parts, "left")
            ends = np.searchsorted(self._scope_parts, parts, "right")
            for part_idx in np.flatnonzero(ends > starts):
                part_mask[
                    self._scope_queries[starts[part_idx] : ends[part_idx]], part_idx
                ] = True
            mask = part_mask.take(row_to_part, axis=1)
        for bounds, has_bound, compare in self._bounds:
            timestamps, has_timestamp = _to_numpy_with_validity(batch["moment"])
            mask[has_bound] &= (
                compare(timestamps, bounds[has_bound, None]) & has_timestamp
            )
        return mask

    def _distances(
        self, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        similarities = np.empty(len(row_idx))
        for start in range(0, len(row_idx), _PAIRS_PER_BATCH):
            pair_slice = slice(start, start + _PAIRS_PER_BATCH)
            similarities[pair_slice] = rowwise_dot(
                self._vectors[query_idx[pair_slice]], vectors[row_idx[pair_slice]]
            )
        return np.round(np.clip(1 - similarities, 0, 2), DISTANCE_DECIMALS)


def _kth_nearest_distance(
    distances: np.ndarray, id_ranks: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return each query's distance to its k-th nearest distinct id, or infinity if there are fewer than k."""
    id_count = id_ranks.max()
    if id_count < len(id_ranks):
        id_order = np.argsort(id_ranks)
        group_starts = np.flatnonzero(np.diff(id_ranks[id_order], prepend=0))
        distances = np.minimum.reduceat(
            distances.take(id_order, axis=1), group_starts, axis=1
        )
    max_k = min(k.max(), id_count)
    top_distances = np.sort(
        np.partition(distances, max_k - 1, axis=1)[:, :max_k], axis=1
    )
    return np.where(
        k <= max_k, top_distances[np.arange(len(k)), np.minimum(k, max_k) - 1], np.inf
    )


def _to_numpy_with_validity(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    is_valid = pc.is_valid(values).to_numpy(zero_copy_only=False)
    return values.fill_null(0).to_numpy(), is_valid
