"""Streaming job that updates standing query results as new chunks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.keyed import dedupe_by_key, filter_new_rows
from tickerloom.operators.nearest import nearest
from tickerloom.operators.ranking import top_k
from tickerloom.operators.search import (
    DEFAULT_HITS,
    filter_valid_questions,
    to_hits,
    to_knn_queries,
)
from tickerloom.schemas import EMBEDDING_DIM, TableSpec
from tickerloom.sources.lake import Table
from tickerloom.streaming.runner import StreamRun

STANDING_QUERY_HITS = TableSpec(
    "standing_hits",
    {
        "question_id": "bigint",
        "hit_rank": "int",
        "chunk_id": "string",
        "article_id": "string",
        "distance": "double",
    },
    key=("question_id", "hit_rank"),
    required=("chunk_id", "distance"),
)


def stream_standing_query_hits(
    chunks: DataFrame,
    questions: DataFrame,
    hits: Table,
    config: StreamRun,
    *,
    k: int = DEFAULT_HITS,
    width: int = EMBEDDING_DIM,
) -> StreamingQuery:
    """Maintain the ``k`` nearest chunks for each question, writing only the ranks that change.

    The global top k is a subset of the existing top k and the new batch's top k, so the hits
    table is the only state, and no chunk is scored twice.
    """
    queries = to_knn_queries(filter_valid_questions(questions, width), k)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_hits = hits.read()
        candidates = existing_hits.unionByName(
            to_hits(nearest(queries, batch_df, width=width))
        )
        deduped = dedupe_by_key(
            candidates, ["question_id", "chunk_id"], ["distance"], "first"
        )
        top_hits = top_k(
            deduped, ["question_id"], ["distance", "chunk_id"], k, "hit_rank"
        )
        hits.merge(filter_new_rows(top_hits, existing_hits, existing_hits.columns))

    return config.start(
        chunks.select("id", "embedding", "article_id"), process_batch, hits
    )
