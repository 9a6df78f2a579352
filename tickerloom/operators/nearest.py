"""Exact batch k-nearest-neighbour search by cosine distance.

Query-corpus pairs are only computed inside a task, as a matrix product of bounded size, and each
task emits only its top hits per query. If the query table is under the size limit, it is broadcast
and the corpus is scored without a shuffle. Otherwise both sides are split into blocks, and each pair
of blocks forms a tile. A task buffers a tile's corpus rows and streams its queries against them.

``queries`` has the columns

* ``query_id``: unique, of a fixed-size type
* ``embedding``: a valid vector
* ``k``: the number of hits to return, at least 1
* ``earliest`` and ``latest`` (optional, bigint): inclusive bounds on ``moment``; null means unbounded

``corpus`` has the columns

* ``id``: ties are broken by ascending id
* ``embedding``: rows with an invalid vector are skipped
* ``moment`` (required with bounds, bigint): null never satisfies a bound
* ``part`` (required with a scope): see :func:`part_of`
* any other flat columns, which are passed through to the hits

``scope`` has one ``(query_id, part)`` row for each part that a query may match. A null part matches
the whole corpus, and a query with no scope rows matches nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.functions.scoring import SEARCH_INPUT_COLUMNS, CorpusBlock, QueryBlock
from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.partitioning import MAX_BROADCAST_BYTES, broadcast_if_small
from tickerloom.operators.ranking import MAX_PARTIAL_TOP_K, top_k
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

MAX_BROADCAST_SCOPE_ROWS = 2_000_000
BLOCK_BYTES = 64 << 20
QUERIES_PER_STEP = 4096

# Queries are streamed rather than buffered, so a query block can be this many times the corpus block size.
_QUERIES_PER_ROW = 8


def part_of(*columns: Column | str) -> Column:
    """Hash the given columns into a fixed-size key that identifies a part of the corpus."""
    return F.xxhash64(*columns)


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    width: int,
    scope: DataFrame | None = None,
    repeated_ids: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's ``k`` nearest ids as ``query_id``, ``rank``, ``distance`` and the corpus columns.

    Args:
        repeated_ids: Whether an id can appear in multiple corpus rows. If so, only its nearest row
            is ranked, with ties broken by the pass-through columns in ascending order.
    """
    local_queries = _collect_up_to(queries, max_broadcast_bytes // (8 * width))
    local_scope = None
    if local_queries is not None and scope is not None:
        local_scope = _collect_up_to(scope, MAX_BROADCAST_SCOPE_ROWS)
    if local_queries is None or (scope is not None and local_scope is None):
        return nearest_in_blocks(
            queries, corpus, width=width, scope=scope, repeated_ids=repeated_ids
        )

    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
        QueryBlock(local_queries, width, local_scope)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return broadcast_queries.value.best_hits(batches)

    hits = map_batches(corpus, score_batches, _build_hit_schema(queries, corpus))
    return _rank(hits, pc.max(local_queries["k"]).as_py() or 1, repeated_ids)


def nearest_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    width: int,
    scope: DataFrame | None = None,
    repeated_ids: bool = False,
    block_rows: int | None = None,
    bundle_of: Callable[[Column], Column] = part_of,
) -> DataFrame:
    """Compute the same result as :func:`nearest` with a block nested loop join, for any number of queries.

    Parts are grouped into bundles, and each bundle's corpus rows are hashed into blocks of about
    ``block_rows``. The default is the most a task can buffer, because a query is shuffled once per block
    and produces ``k`` hits from each. Queries are hashed into enough blocks to use all cores. A bundle
    that is skewed on either side is simply split into more tiles.

    Args:
        bundle_of: Maps a part to its bundle key using :func:`part_of`. Defaults to one bundle per part.
            If queries span many small parts, those that are queried together should share a bundle.
    """
    schema = _build_hit_schema(queries, corpus)
    max_k = queries.agg(F.max("k")).first()[0] or 1
    block_rows = block_rows or rows_per_block(corpus, width)

    wildcard_key = F.lit(0).cast("bigint")
    if scope is None:
        query_bundles = queries = queries.withColumn("_bundle", wildcard_key)
        corpus = corpus.withColumns({"part": wildcard_key, "_bundle": wildcard_key})
    else:
        part = F.col("part")
        bundle = F.when(part.isNull(), wildcard_key).otherwise(bundle_of(part))
        bundle_cols = {"_bundle": bundle, "part": F.coalesce(part, wildcard_key)}
        grouped_scope = scope.withColumns(bundle_cols).groupBy("query_id", "_bundle")
        query_bundles = materialize(
            grouped_scope.agg(F.collect_set("part").alias("_parts"))
        )
        queries = queries.join(query_bundles, "query_id")
        corpus = corpus.withColumn(
            "part", F.explode(F.array(part, F.lit(None)))
        ).withColumns(bundle_cols)

    grid, num_partitions = _plan_tile_grid(query_bundles, corpus, block_rows)
    if repeated_ids:
        # Drop exact duplicates, which would all hash to the same block.
        corpus = corpus.join(grid, "_bundle", "left_semi").distinct()

    def assign_tiles(
        df: DataFrame,
        side: str,
        block_col: str,
        other_block_col: str,
        hash_cols: list[str],
    ) -> DataFrame:
        return (
            df.join(grid, "_bundle")
            .withColumn(
                block_col, F.pmod(F.xxhash64(*hash_cols), F.col(f"{block_col}s"))
            )
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
            )
            .select(
                part_of("_bundle", "_query_block", "_corpus_block").alias("tile"),
                F.struct(*df.drop("_bundle").columns).alias(side),
            )
        )

    query_tiles = assign_tiles(
        queries, "query", "_query_block", "_corpus_block", ["query_id"]
    )
    corpus_tiles = assign_tiles(
        corpus, "corpus", "_corpus_block", "_query_block", ["id", "embedding"]
    )
    tiles = query_tiles.unionByName(corpus_tiles, allowMissingColumns=True).repartition(
        num_partitions, "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("tile", F.isnull("corpus"), "corpus.part")
    hits = map_batches(sorted_tiles, partial(_score_tiles, width=width), schema)
    return _rank(hits, max_k, repeated_ids)


def rows_per_block(corpus: DataFrame, width: int) -> int:
    """Estimate how many corpus rows a task can buffer within ``BLOCK_BYTES``."""
    is_packed = dict(corpus.dtypes)["embedding"] == "binary"
    return BLOCK_BYTES // (width * (4 if is_packed else 8) + 64 * len(corpus.columns))


def _plan_tile_grid(
    query_bundles: DataFrame, corpus: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the block counts for each bundle present on both sides, and the total partition count."""
    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    queries_per_task = math.ceil(query_bundles.count() / (2 * num_cores))
    query_block_rows = min(
        max(queries_per_task, min(QUERIES_PER_STEP, block_rows)),
        _QUERIES_PER_ROW * block_rows,
    )
    query_counts = query_bundles.groupBy("_bundle").agg(F.count("*").alias("asked"))
    corpus_counts = corpus.groupBy("_bundle").agg(F.count("*").alias("held"))
    block_exprs = (
        f"ceil(asked / {query_block_rows}) AS _query_blocks",
        f"ceil(held / {block_rows}) AS _corpus_blocks",
    )
    grid = materialize(
        query_counts.join(corpus_counts, "_bundle").selectExpr("*", *block_exprs)
    )
    num_tiles, num_rows = grid.selectExpr(
        "nvl(sum(_query_blocks * _corpus_blocks), 1)",
        "nvl(sum(asked * _corpus_blocks + held * _query_blocks), 1)",
    ).first()
    # Using more partitions than tiles makes large tiles less likely to hash to the same partition.
    return broadcast_if_small(grid.drop("asked", "held")), min(
        2 * num_tiles, math.ceil(num_rows / QUERIES_PER_STEP)
    )


def _score_tiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hits for each tile. Input must be grouped by tile, with corpus rows before query rows."""
    for _, tile_slices in groupby(_iter_tile_slices(batches), itemgetter(0)):
        corpus_block = None
        for side, slices in groupby(tile_slices, itemgetter(1)):
            if side == "corpus":
                corpus_block = CorpusBlock(
                    pa.record_batch(pa.concat_arrays([rows for _, _, rows in slices])),
                    width,
                )
            elif corpus_block is not None:
                for _, _, rows in slices:
                    yield from _query_block(
                        pa.Table.from_struct_array(rows), width
                    ).hits_in(corpus_block)


def _query_block(queries: pa.Table, width: int) -> QueryBlock:
    if "_parts" not in queries.column_names:
        return QueryBlock(queries, width)
    parts = queries["_parts"].combine_chunks()
    query_indices = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
    return QueryBlock(
        queries,
        width,
        pa.table(
            {
                "query_id": queries["query_id"].take(query_indices),
                "part": parts.flatten(),
            }
        ),
    )


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, pa.StructArray]]:
    """Split batches into bounded slices of a single tile and side, yielding ``(tile, side, rows)``."""
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        is_query = batch["query"].is_valid().to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero(
                (tile_ids[1:] != tile_ids[:-1]) | (is_query[1:] != is_query[:-1])
            )
            + 1
        )
        for start, end in pairwise(
            sorted({*range(0, len(batch), QUERIES_PER_STEP), *boundaries, len(batch)})
        ):
            side = "query" if is_query[start] else "corpus"
            yield tile_ids[start], side, batch[side][start:end]


def _collect_up_to(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if len(head) <= max_rows else None


def _build_hit_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    passthrough_fields = [
        field for field in corpus.schema if field.name not in SEARCH_INPUT_COLUMNS
    ]
    query_schema = queries.select("query_id", "k").schema
    return StructType(
        [*query_schema, StructField("distance", DoubleType()), *passthrough_fields]
    ).toNullable()


def _rank(hits: DataFrame, max_k: int, repeated_ids: bool) -> DataFrame:
    if repeated_ids:
        order_by = hits.drop("query_id", "k", "id").columns
        hits = dedupe_by_key(hits, ["query_id", "id"], order_by, "first")
    if max_k >= MAX_PARTIAL_TOP_K:
        # For large k, top_k samples its input first. Materialize to avoid scoring the corpus twice.
        hits = materialize(hits)
    ranked = top_k(hits, ["query_id"], ["distance", "id"], max_k, "rank")
    return ranked.filter("rank <= k").drop("k")
