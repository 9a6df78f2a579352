"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import salted_join
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

_BATCHES_PER_CONTRACTION = 100


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. A path graph takes a logarithmic number of iterations. Between
    iterations, each task contracts its edges locally, which usually eliminates most iterations.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    for star_step in cycle([_large_star, _small_star]):
        distinct_edges = edges.filter("node != root").distinct()
        edges = materialize(
            map_batches(distinct_edges, _contract_edges, distinct_edges.schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = star_step(edges)


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], "left", salt_by=["node"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(edges, _get_min_roots(edges), ["node"], salt_by=["root"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = roles.groupBy("node").agg(
        F.expr("sum(has_root) + max(is_root) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded group of edge batches into stars with the same connectivity."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        node_ids = (
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        src, dst = (
            pc.index_in(column, node_ids).to_numpy() for column in edges.columns
        )
        roots = find_local_roots(src, dst, len(node_ids))
        leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(roots[leaves])}
        )


def find_local_roots(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with 0-based node ids."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
