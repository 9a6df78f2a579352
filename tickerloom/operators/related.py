"""Find related articles with an approximate nearest-neighbour self-join."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.cells import Cells, cluster, pack_vectors, rank_cells
from tickerloom.operators.nearest import nearest_in_blocks, part_of, rows_per_block
from tickerloom.operators.partitioning import salted_join
from tickerloom.operators.ranking import top_k
from tickerloom.runtime import materialize
from tickerloom.schemas import EMBEDDING_DIM

# Queries with too few hits are retried with the candidate count multiplied by this factor.
_CANDIDATE_EXPANSION_FACTOR = 4

_MIN_BUNDLES = 32
# Bundles consist of whole cells and so vary in size. Leave headroom so larger ones fit in one block.
_BUNDLE_FILL_RATIO = 0.85


def related_articles(
    article_vectors: DataFrame,
    k: int = 5,
    share: float | None = None,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return the ``k`` nearest other IDs for each ID, by minimum distance between their vectors.

    Each vector is compared only with those in its nearest cells, which cover a fraction ``share`` of
    the corpus (see ``Cells.candidates``); 1 gives an exact search. A vector shared by many IDs is
    queried once and indexed only under its ``k + 1`` smallest IDs, since the rest always lose the
    tiebreak.
    """
    packed = pack_vectors(article_vectors.select("id", "embedding"), width)
    # Each distinct vector becomes one query, keyed by its hash.
    vectors = materialize(
        packed.distinct().withColumn("query_id", F.unhex(F.md5("embedding")))
    )
    indexed_vectors = materialize(
        top_k(vectors, ["query_id"], ["id"], k + 1, "owner_rank")
    )
    # Fetch one extra hit to allow for the self-match.
    hits = _find_nearest_ids(indexed_vectors, k + 1, share, width)
    neighbours = hits.select("query_id", F.col("id").alias("related_id"), "distance")
    pairs = salted_join(
        vectors.select("id", "query_id"), neighbours, ["query_id"], salt_by=["id"]
    )
    top_pairs = materialize(
        _top_k_related(pairs.filter("id != related_id"), k).drop("neighbour_rank")
    )
    return _top_k_related(
        top_pairs.unionByName(_rescore_multi_vector_pairs(top_pairs, vectors, width)), k
    )


def _top_k_related(pairs: DataFrame, k: int) -> DataFrame:
    min_distances = pairs.groupBy("id", "related_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = top_k(
        min_distances, ["id"], ["distance", "related_id"], k, "neighbour_rank"
    )
    return ranked.select("id", "neighbour_rank", "related_id", "distance")


def _find_nearest_ids(
    indexed_vectors: DataFrame, num_hits: int, share: float | None, width: int
) -> DataFrame:
    """Find the approximate ``num_hits`` nearest IDs for each distinct vector."""
    cells, assignments = cluster(indexed_vectors, width)
    corpus = assignments.select("id", "embedding", F.col("cell").alias("part"))
    bundle_mapper = _make_bundle_mapper(cells, rows_per_block(corpus, width))
    search = partial(
        nearest_in_blocks, width=width, repeated_ids=True, bundle_of=bundle_mapper
    )
    pending = assignments.filter("owner_rank = 1")
    num_candidates = max(cells.candidates(share), num_hits)
    results = []
    while True:
        queries = pending.select("query_id", "embedding", F.lit(num_hits).alias("k"))
        probes = rank_cells(queries, cells, num_candidates).select("query_id", "cell")
        scope = probes.union(pending.select("query_id", "cell")).toDF(
            "query_id", "part"
        )
        results.append(materialize(search(queries, corpus, scope=scope)))
        # A query can return too few hits when its probed cells contain very few distinct IDs.
        incomplete = (
            results[-1].groupBy("query_id").count().filter(F.col("count") < num_hits)
        )
        if num_candidates >= cells.sizes.sum() or incomplete.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending = materialize(pending.join(incomplete, "query_id", "left_semi"))
        num_candidates = num_candidates * _CANDIDATE_EXPANSION_FACTOR


def _make_bundle_mapper(cells: Cells, block_rows: int) -> Callable[[Column], Column]:
    """Return a function that maps a cell to its bundle.

    A vector's nearest cells span only a few bundles, and the vector is shuffled once per bundle.
    """
    num_bundles = max(
        math.ceil(cells.sizes.sum() / (_BUNDLE_FILL_RATIO * block_rows)), _MIN_BUNDLES
    )
    # Pass the list as a single JSON string so it reaches the JVM in one call.
    bundle_ids = F.from_json(
        F.lit(str(cells.bundles(num_bundles).tolist())), "array<int>"
    )
    return lambda cell: part_of(F.get(bundle_ids, cell))


def _rescore_multi_vector_pairs(
    pairs: DataFrame, vectors: DataFrame, width: int
) -> DataFrame:
    """Compute additional distances for pairs in which either ID has multiple vectors.

    The vectors that produced the match may not be the pair's closest, so each vector of one ID is
    queried against all vectors of the other.
    """
    multi_vector_ids = vectors.groupBy("id").count().filter("`count` > 1").select("id")
    pairs_to_rescore = pairs.join(multi_vector_ids, "id", "left_semi").unionByName(
        pairs.join(multi_vector_ids.toDF("related_id"), "related_id", "left_semi")
    )
    queries = materialize(
        salted_join(
            vectors, pairs_to_rescore.distinct(), ["id"], salt_by=["query_id"]
        ).select(
            "id",
            F.unhex(F.md5(F.to_json(F.struct("id", "related_id", "query_id")))).alias(
                "query_id"
            ),
            "embedding",
            part_of("related_id").alias("part"),
        )
    )
    hits = nearest_in_blocks(
        queries.select("query_id", "embedding", F.lit(1).alias("k")),
        vectors.select("id", "embedding", part_of("id").alias("part")),
        width=width,
        scope=queries.select("query_id", "part"),
    )
    neighbours = hits.select("query_id", F.col("id").alias("related_id"), "distance")
    return queries.join(neighbours, "query_id").select("id", "related_id", "distance")
