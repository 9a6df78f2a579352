"""Reconcile the vector tables with changes to the news table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.encoders import Encoder
from tickerloom.functions.vectors import is_usable_vector
from tickerloom.operators.corpus import embed_articles, embed_chunks
from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.partitioning import filter_by_keys, lookup_join
from tickerloom.runtime import materialize
from tickerloom.schemas import ARTICLE_VECTORS, CHUNK_VECTORS
from tickerloom.sources.lake import DELETED_COLUMN, Table


def repair_article_vectors(
    vectors: Table, news: DataFrame, encoder: Encoder, now: datetime
) -> DataFrame:
    """Ensure one valid vector per previously embedded article; return ``id``, ``action``, ``rows_before``.

    An id is 'deleted' if its article no longer exists. It is 'kept' if any row has a usable embedding of
    the current title, retaining the latest such row. Otherwise it is 'reembedded'. Ticker and publication
    time are synced from the article. Only changed ids are written, so a rerun writes no rows.
    """
    articles = news.withColumn("article_id", F.col("id"))
    stored_vectors = vectors.read().withColumn("article_id", F.col("id"))
    repair_plan = _check_vector_integrity(
        stored_vectors,
        articles,
        encoder.width,
        must_match=["title"],
        follows=["ticker", "published_utc"],
    )
    reembedded = embed_articles(
        filter_by_keys(news, repair_plan.filter("action = 'reembedded'"), ["id"]),
        encoder,
        now,
    )
    is_valid = is_usable_vector("embedding", encoder.width) & F.expr(
        "title = article.title"
    )
    return _apply_repairs(vectors, repair_plan, reembedded, is_valid)


def repair_chunk_vectors(
    vectors: Table, news: DataFrame, encoder: Encoder, now: datetime
) -> DataFrame:
    """Repair chunk vectors like ``repair_article_vectors``, but skip the title check and sync only the ticker."""
    stored_vectors = vectors.read()
    repair_plan = _check_vector_integrity(
        stored_vectors,
        news.withColumnRenamed("id", "article_id"),
        encoder.width,
        [],
        follows=["ticker"],
    )
    chunks_to_reembed = _get_latest_eligible_rows(
        stored_vectors.drop("embedding"),
        repair_plan.filter("action = 'reembedded'"),
        F.lit(True),
    )
    return _apply_repairs(
        vectors,
        repair_plan,
        embed_chunks(chunks_to_reembed, encoder, now),
        is_usable_vector("embedding", encoder.width),
    )


REPAIRS = (
    (ARTICLE_VECTORS, repair_article_vectors),
    (CHUNK_VECTORS, repair_chunk_vectors),
)


def _check_vector_integrity(
    stored_vectors: DataFrame,
    articles: DataFrame,
    width: int,
    must_match: Sequence[str],
    follows: Sequence[str],
) -> DataFrame:
    """Return each id's repair ``action``, ``article`` and ``is_intact`` flag, without shuffling embeddings."""
    metadata_columns = [*must_match, *follows]
    vector_metadata = stored_vectors.select(
        "id",
        "article_id",
        is_usable_vector("embedding", width).alias("is_usable"),
        *metadata_columns,
    )
    current_articles = articles.select(
        "article_id", F.lit(True).alias("is_stored"), *metadata_columns
    )
    current_articles = current_articles.withColumnsRenamed(
        {name: f"now_{name}" for name in metadata_columns}
    )

    def build_match_condition(columns: Sequence[str]) -> str:
        return " AND ".join(
            ["is_usable", *(f"{name} <=> now_{name}" for name in columns)]
        )

    action = f"""CASE WHEN count(is_stored) = 0 THEN 'deleted'
                      WHEN bool_or({build_match_condition(must_match)}) THEN 'kept' ELSE 'reembedded' END"""
    return materialize(
        lookup_join(
            vector_metadata, current_articles, ["article_id"], "left", salt_by=["id"]
        )
        .groupBy("id")
        .agg(
            F.expr(action).alias("action"),
            F.count("*").alias("rows_before"),
            F.expr(
                f"count(*) = 1 AND bool_and({build_match_condition(metadata_columns)})"
            ).alias("is_intact"),
            F.struct(
                *(F.max(f"now_{name}").alias(name) for name in metadata_columns)
            ).alias("article"),
        )
    )


def _get_latest_eligible_rows(
    stored_vectors: DataFrame, repair_plan: DataFrame, is_eligible: Column
) -> DataFrame:
    """Return the latest eligible row for each id in ``repair_plan``, with current article metadata."""
    eligible_rows = (
        filter_by_keys(stored_vectors, repair_plan, ["id"])
        .join(repair_plan.select("id", "article"), "id")
        .filter(is_eligible)
    )
    article_metadata = {
        name: F.col("article")[name]
        for name in repair_plan.schema["article"].dataType.names
    }
    order_by = [
        name
        for name in ("embedded_at", "model_name", "embedding")
        if name in stored_vectors.columns
    ]
    return (
        dedupe_by_key(eligible_rows, ["id"], order_by, "last")
        .withColumns(article_metadata)
        .drop("article")
    )


def _apply_repairs(
    vectors: Table, repair_plan: DataFrame, reembedded: DataFrame, is_valid: Column
) -> DataFrame:
    """Apply all upserts and deletes in a single merge."""
    columns = list(vectors.spec.columns)
    retained_rows = _get_latest_eligible_rows(
        vectors.read(),
        repair_plan.filter("action = 'kept' AND NOT is_intact"),
        is_valid,
    )
    upserts = (
        retained_rows.select(*columns)
        .union(reembedded.select(*columns))
        .withColumn(DELETED_COLUMN, F.lit(False))
    )
    deletes = repair_plan.filter("action = 'deleted'").select(
        "id", F.lit(True).alias(DELETED_COLUMN)
    )
    vectors.write("merge", upserts.unionByName(deletes, allowMissingColumns=True))
    return repair_plan.select("id", "action", "rows_before")
