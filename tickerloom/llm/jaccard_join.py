"""Exact Jaccard self-join of documents using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are grouped, and the matrix records the tokens in each group's union. A document's
overlap with the union is an upper bound on its overlap with any member, so most groups are pruned
without comparing their members. The bound is applied twice:

1. Across the cluster, on the matrix of each set's prefix tokens (see ``shingle_sets``). The matrix is
   keyed by token, so a document is only joined to groups with which it shares a prefix token.
2. Within the task that processes a group, on its full union. Only documents that pass are compared
   with the group's members, in a single matrix product.

Dense clusters of duplicates take linear work. Identical sets are reduced to one representative. A large
group is first probed at a core of its most central members, and documents connected through that core
are not compared with each other. The rest are compared with the group block by block, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.arrays import RaggedArray, split_text_batches
from tickerloom.llm.frames import select_doc_texts
from tickerloom.llm.shingle_sets import (
    COUNTER_BITS,
    SimilarityConfig,
    hash_token_sets,
    profile_sets,
)
from tickerloom.operators.components import connected_components, find_local_roots
from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.partitioning import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    repartition_small_input,
)
from tickerloom.operators.ranking import top_k
from tickerloom.runtime import materialize
from tickerloom.workers import map_batches

BLOCK_TOKENS = 1 << 19

# Each document weighs at least 1/N of a block, which bounds the number of pairs between two blocks.
_MAX_BLOCK_DOCUMENTS = 1024
# A core is 1/N of a block. This is also the minimum size of a group with a core and of a dense cluster.
_CORES_PER_BLOCK = 4
_COLUMNS_AT_ONCE = 4096
_SET = ["doc_id", "digest"]
_LINKS = pa.schema(dict.fromkeys(["node", "root", "partners"], pa.int64()))


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
    block_tokens: int = BLOCK_TOKENS,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    the shingle size yields a single shingle of all its words. A null or blank text has no shingles and
    no links. Shingles are compared by their 64-bit hashes.

    Rows with a null id are dropped. Rows with the same id each produce an output row, but form a single
    node with the links of all their texts.

    Args:
        count_links: Add ``n_links``, the number of other rows directly linked to the document.
            This requires comparing near-duplicates with each other block by block, but emits no pairs.
        block_tokens: Approximate maximum tokens per task, for each of the build (group) and probe sides.
        counter_bits: Size of the table that separates boilerplate from rare shingles; increase it for large corpora.
    """
    texts = repartition_small_input(select_doc_texts(docs))
    profiles = materialize(profile_sets(texts, similarity, counter_bits))
    digest_counts = (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(F.expr("min(doc_id) node"), F.expr("count(*) n"))
    )
    profiles = lookup_join(
        profiles,
        materialize(digest_counts.where("n > 1")),
        ["digest"],
        "left",
        salt_by=["doc_id"],
    )
    profiles = profiles.withColumns(
        {"node": F.coalesce("node", "doc_id"), "copies": F.coalesce("n", F.lit(1))}
    )

    candidates = materialize(
        _find_candidate_groups(profiles.where("doc_id = node AND size > 0"), similarity)
    )
    sets = _build_candidate_token_sets(texts, candidates, similarity, block_tokens)
    empty_clusters = sets.selectExpr("doc_id", "doc_id AS crowd").limit(0)
    dense_clusters = materialize(
        empty_clusters
        if count_links
        else _find_dense_clusters(sets, candidates, similarity, block_tokens)
    )
    probes, members = _plan_visits(sets, candidates, dense_clusters, block_tokens)
    links = materialize(
        _compare_blocks(sets, probes, members, similarity, block_tokens)
    )

    roots = connected_components(links.select("node", "root").union(dense_clusters))
    result = lookup_join(profiles, roots, ["node"], "left", salt_by=["doc_id"])
    columns = ["doc_id", "size AS n_shingles", "coalesce(root, node) AS component_id"]
    if count_links:
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        result = lookup_join(result, link_counts, ["node"], "left", salt_by=["doc_id"])
        columns.append("coalesce(partners, 0) + copies - 1 AS n_links")
    return result.selectExpr(*columns)


def _find_candidate_groups(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with every ``target`` group, including its own, that the matrix cannot prune.

    The group must contain enough of the document's prefix tokens. Tokens before the first shared one
    cannot add to the overlap, so the remainder must suffice for a link with the group's smallest set.
    """
    postings = profiles.select(
        "doc_id", F.posexplode("leading").alias("place", "token")
    )
    shared_tokens = materialize(
        postings.groupBy("token").count().where("count > 1").select("token")
    )
    # Both sides are materialized, so adaptive execution can split the skewed partition of a hot token.
    shared_postings = postings.join(shared_tokens, "token", "left_semi")
    entries = materialize(
        shared_postings.join(
            profiles.select("doc_id", "size", "needed", "group"), "doc_id"
        )
    )
    matrix = entries.groupBy("token", F.col("group").alias("target")).agg(
        F.expr("IF(min(doc_id) = max(doc_id), min(doc_id), NULL) AS only_holder"),
        F.min("size").alias("least_size"),
        F.max("size").alias("most_size"),
    )
    size, percent = F.col("size"), similarity.percent
    return (
        salted_join(entries, matrix, ["token"], salt_by=["doc_id"])
        .where("only_holder IS DISTINCT FROM doc_id")
        .where(
            (percent * F.col("least_size") <= 100 * size)
            & (percent * size <= 100 * F.col("most_size"))
        )
        .groupBy("doc_id", "size", "needed", "target")
        .agg(
            F.expr("count(*) AS overlap"),
            F.expr("max(size - place) AS reach"),
            F.expr("min(least_size) AS least"),
        )
        .where("overlap >= needed")
        .where(similarity.links(F.col("reach"), size, F.col("least")))
        .join(
            profiles.select(*_SET, "size", "copies", "group").distinct(),
            ["doc_id", "size"],
        )
    )


def _build_candidate_token_sets(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_tokens: int,
) -> DataFrame:
    """Compute ``tokens`` for the documents that have a candidate group; no others can be linked."""
    candidate_docs = candidates.groupBy(
        "doc_id", "digest", "size", "copies", "group"
    ).agg(F.expr("max(overlap / size) AS centrality"))
    candidate_docs = materialize(
        candidate_docs.withColumn(
            "weight", F.col("size") + block_tokens // _MAX_BLOCK_DOCUMENTS
        )
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = similarity.sets_of(batch["text"])
            digest_matches = [
                expected == actual
                for expected, actual in zip(
                    batch["digest"].to_pylist(), hash_token_sets(sets)
                )
            ]
            yield batch.drop_columns("text").append_column(
                "tokens", sets.to_arrow()
            ).filter(pa.array(digest_matches))

    joined = texts.join(broadcast_if_small(candidate_docs), "doc_id")
    sets = materialize(
        map_batches(
            joined,
            tokenize,
            f"{joined.drop('text').schema.toDDL()}, tokens array<long>",
        )
    )
    has_duplicates = sets.count() > candidate_docs.count()
    return (
        materialize(dedupe_by_key(sets, _SET, ["size"], "first"))
        if has_duplicates
        else sets
    )


def _find_dense_clusters(
    sets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_tokens: int,
) -> DataFrame:
    """Find dense clusters connected through the cores of large groups; ``crowd`` is each cluster's minimum id."""
    core_weight = block_tokens // _CORES_PER_BLOCK
    group_weights = sets.groupBy(F.col("group").alias("block")).agg(
        F.sum("weight").alias("total")
    )
    large_groups = materialize(group_weights.where(F.col("total") > core_weight))
    if large_groups.isEmpty():
        return large_groups.toDF("doc_id", "crowd")
    large_groups = broadcast_if_small(large_groups)
    weights = sets.select(*_SET, "weight")

    large_group_docs = sets.select(
        *_SET, "weight", "centrality", F.col("group").alias("block")
    ).join(large_groups, "block")
    max_core_docs = _MAX_BLOCK_DOCUMENTS // _CORES_PER_BLOCK
    central_docs = top_k(
        large_group_docs,
        ["block"],
        [F.desc("centrality"), *_SET],
        max_core_docs,
        "rank",
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("block").orderBy("rank")
    ) - F.col("weight")
    cores = central_docs.withColumn("before", preceding_weight).where(
        F.col("before") < core_weight
    )
    candidates_by_set = candidates.join(large_groups, F.expr("target = block")).groupBy(
        *_SET
    )
    probes = materialize(
        candidates_by_set.agg(
            F.expr("max_by(block, struct(total, block)) AS block")
        ).join(weights, _SET)
    )

    links = _compare_blocks(sets, probes, cores, similarity, block_tokens).select(
        "node", "root"
    )
    roots = connected_components(links)
    members = roots.selectExpr(
        "explode(array(node, root)) AS doc_id", "root AS crowd"
    ).distinct()
    clusters = (
        members.join(weights, "doc_id")
        .groupBy("crowd")
        .agg(F.sum("weight").alias("total"))
    )
    clusters = materialize(clusters.where(F.col("total") > core_weight))
    return lookup_join(
        members, clusters, ["crowd"], "left_semi", salt_by=["doc_id"]
    ).select("doc_id", "crowd")


def _plan_visits(
    sets: DataFrame, candidates: DataFrame, crowds: DataFrame, block_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks each document must probe for its target groups, and the ``block`` it belongs to.

    Groups are split into sections by dense cluster, and sections into blocks. Two linked documents are
    each a candidate for the other's group, so only the one in the smaller section needs to probe.
    """
    sectioned = sets.select(*_SET, "group", "weight").join(crowds, "doc_id", "left")
    sectioned = sectioned.withColumn("section", F.xxhash64("group", "crowd"))
    sections = sectioned.groupBy("group", "crowd", "section").agg(
        F.sum("weight").alias("total")
    )
    sections = materialize(
        sections.withColumn("blocks", F.ceil(F.col("total") / block_tokens))
    )
    assignments = lookup_join(
        sectioned,
        sections.select("section", "total", "blocks"),
        ["section"],
        salt_by=["doc_id"],
    )
    assignments = materialize(
        assignments.withColumn(
            "home", F.xxhash64("section", F.pmod(F.xxhash64("doc_id"), "blocks"))
        )
    )

    target_sections = sections.toDF(
        "target", "their_crowd", "their_section", "their_total", "their_blocks"
    )
    probes = (
        lookup_join(
            candidates.select(*_SET, "target").join(assignments, _SET),
            target_sections,
            ["target"],
            salt_by=["doc_id"],
        )
        .where("nvl(crowd != their_crowd, true) AND total <= their_total")
        .withColumn("number", F.expr("explode(sequence(0, their_blocks - 1))"))
        .withColumn("block", F.xxhash64("their_section", "number"))
        .where("total < their_total OR home <= block")
    )
    return materialize(
        probes.select(*_SET, "weight", "block")
    ), assignments.withColumnRenamed("home", "block")


def _compare_blocks(
    sets: DataFrame,
    probes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_tokens: int,
) -> DataFrame:
    """Find the links between each block's probes and members, salting blocks that have many probes."""
    salt_counts = materialize(
        probes.groupBy("block").agg(
            F.ceil(F.sum("weight") / block_tokens).alias("shifts")
        )
    )
    salt = F.pmod(F.xxhash64("block", "doc_id"), "shifts").alias("shift")
    probe_side = lookup_join(probes, salt_counts, ["block"], salt_by=["doc_id"]).select(
        *_SET, "block", salt
    )
    build_side = members.join(salt_counts, "block").selectExpr(
        *_SET, "block", "explode(sequence(0, shifts - 1)) AS shift"
    )

    def compare_block(block_probes: pa.Table, block_members: pa.Table) -> pa.Table:
        return _link_similar_sets(block_probes, block_members, similarity)

    token_sets = sets.select(*_SET, "copies", "tokens")
    sides_with_tokens = (
        token_sets.join(broadcast_if_small(materialize(side)), _SET)
        for side in (probe_side, build_side)
    )
    left, right = (
        df.toDF(*df.columns).groupBy("block", "shift") for df in sides_with_tokens
    )
    return left.cogroup(right).applyInArrow(compare_block, from_arrow_schema(_LINKS))


def _link_similar_sets(
    probes: pa.Table, members: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return each linked ``node`` with the minimum id in its local component and its count of linked rows."""
    if not len(members):
        return _LINKS.empty_table()
    probe_sets = RaggedArray.of_arrow(probes["tokens"])
    member_sets = RaggedArray.of_arrow(members["tokens"])
    union, member_columns, doc_freqs = np.unique(
        member_sets.values, return_inverse=True, return_counts=True
    )
    columns = np.minimum(np.searchsorted(union, probe_sets.values), len(union) - 1)
    probe_ids = probes["doc_id"].to_numpy()
    member_ids = members["doc_id"].to_numpy()
    is_member = pc.is_in(probes["digest"], members["digest"]).to_numpy()
    rows = probe_sets.owners
    in_union = (union[columns] == probe_sets.values) & (
        doc_freqs[columns] > is_member[rows]
    )
    max_overlap = np.bincount(rows[in_union], minlength=len(probe_sets))
    keep = (
        in_union & similarity.links(max_overlap, probe_sets.lengths, max_overlap)[rows]
    )
    overlaps = _count_intersections(
        (rows[keep], columns[keep]),
        (member_sets.owners, member_columns),
        (len(probe_sets), len(member_sets)),
    )

    is_new_pair = np.where(
        is_member[:, None],
        probe_ids[:, None] < member_ids,
        probe_ids[:, None] != member_ids,
    )
    is_linked = is_new_pair & similarity.links(
        overlaps, probe_sets.lengths[:, None], member_sets.lengths
    )
    nodes, node_indices = np.unique(
        np.concatenate([probe_ids, member_ids]), return_inverse=True
    )
    left, right = np.nonzero(is_linked)
    roots = nodes[
        find_local_roots(
            node_indices[left], node_indices[len(probe_sets) + right], len(nodes)
        )
    ]
    row_link_counts = np.concatenate(
        [
            is_linked @ members["copies"].to_numpy(),
            probes["copies"].to_numpy() @ is_linked,
        ]
    )
    link_counts = np.bincount(node_indices, row_link_counts).astype(np.int64)
    return pa.table([nodes, roots, link_counts], schema=_LINKS).filter(link_counts > 0)


def _count_intersections(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], shape: tuple[int, int]
) -> np.ndarray:
    """Count the columns shared by each pair of rows of two sparse binary matrices in (rows, columns) form."""
    used_columns = np.unique(left[1])
    counts = np.zeros(shape, np.int64)
    for start in range(0, len(used_columns), _COLUMNS_AT_ONCE):
        chunk = used_columns[start : start + _COLUMNS_AT_ONCE]
        dense = [np.zeros((num_rows, len(chunk)), np.float32) for num_rows in shape]
        for matrix, (rows, columns) in zip(dense, (left, right)):
            in_chunk = np.isin(columns, chunk, kind="table")
            matrix[rows[in_chunk], np.searchsorted(chunk, columns[in_chunk])] = 1
        counts += (dense[0] @ dense[1].T).astype(np.int64)
    return counts
