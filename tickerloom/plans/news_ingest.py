"""News ingestion jobs that turn raw responses into articles and embeddings.

Each stage compares stored tables to find missing rows instead of receiving them from the previous
stage. An interrupted job can therefore be rerun safely, and rerunning a completed job adds nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import timestamp_literal
from tickerloom.functions.encoders import DEFAULT_ENCODER, Encoder
from tickerloom.functions.html import main_text
from tickerloom.functions.text import is_ticker, normalize_symbol
from tickerloom.operators import corpus
from tickerloom.operators.corpus import DEFAULT_CHUNKING, ChunkingConfig, Extractor
from tickerloom.operators.keyed import dedupe_by_key, filter_new_rows
from tickerloom.operators.partitioning import (
    filter_by_keys,
    lookup_join,
    repartition_small_input,
)
from tickerloom.operators.watchlists import filter_watched_tickers
from tickerloom.plans.serving import publish_rows
from tickerloom.runtime import materialize
from tickerloom.schemas import ARTICLE_VECTORS, CHUNK_VECTORS, NEWS, TableSpec
from tickerloom.sources.lake import Lake, Table
from tickerloom.sources.models import lake_encoder
from tickerloom.sources.news_feed import scan_articles_with_id, to_news_rows
from tickerloom.sources.responses import is_successful
from tickerloom.sources.serving import ServingStore

PROCESSED_FETCHES = TableSpec(
    "handled_fetches",
    {"id": "string", "fetch_id": "bigint", "vector_batch": "bigint"},
    key=("id", "fetch_id"),
)

log = logging.getLogger(__name__)


def get_new_articles(
    existing_news: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    """Return the first delivered version of each new article, in the news table schema."""
    first_versions = dedupe_by_key(
        scan_articles_with_id(responses), ["id"], ["delivery"], "first"
    )
    return to_news_rows(
        filter_new_rows(first_versions, existing_news, ["id"]), timestamp_literal(now)
    )


def append_new_news(news: Table, responses: DataFrame, now: datetime) -> DataFrame:
    """Append new articles and return the added rows."""
    return news.append(get_new_articles(news.read(), responses, now))


def sync_news(news: Table, responses: DataFrame, now: datetime) -> int:
    """Upsert the latest version of each article, including its ticker, skipping malformed tickers.

    Returns the number of article versions applied, including those superseded by a later one.
    """
    valid_responses = responses.filter(is_ticker(normalize_symbol("ticker")))
    versions = materialize(
        scan_articles_with_id(valid_responses.dropDuplicates(["response_id"]))
    )
    news.merge(
        to_news_rows(
            dedupe_by_key(versions, ["id"], ["delivery"], "last"),
            timestamp_literal(now),
        )
    )
    applied_count = versions.count()
    log.info("Applied %d deliveries to %s", applied_count, news.spec.name)
    return applied_count


def append_article_vectors(
    vectors: Table, news: DataFrame, encoder: Encoder, now: datetime
) -> DataFrame:
    """Embed articles that have no vector yet and return the added rows."""
    backlog = filter_new_rows(
        repartition_small_input(news), vectors.read().select("id").distinct(), ["id"]
    )
    table_with_text = vectors.with_columns(embedding_text="string")
    return table_with_text.append(corpus.embed_articles(backlog, encoder, now))


def append_chunk_vectors(
    vectors: Table,
    news: DataFrame,
    pages: DataFrame,
    encoder: Encoder,
    now: datetime,
    *,
    extractor: Extractor = main_text,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Embed new chunks from article pages and return the added rows.

    Processed (article, fetch) pairs are checkpointed so they are not extracted again. A page with
    added content arrives as a new fetch. A checkpoint is valid only while its vector batch exists.
    """
    checkpoints = vectors.beside(PROCESSED_FETCHES)
    processed = checkpoints.read().filter(
        F.col("vector_batch").isin(
            [batch.number for batch in vectors.finished_batches()]
        )
    )
    fetches = (
        pages.filter(is_successful())
        .selectExpr("url AS article_url", "fetch_id")
        .distinct()
    )
    article_fetches = lookup_join(
        corpus.filter_fetchable_articles(news), fetches, ["article_url"], salt_by=["id"]
    )
    backlog = materialize(
        filter_new_rows(article_fetches, processed, PROCESSED_FETCHES.key)
    )

    articles = backlog.drop("fetch_id").distinct()
    new_pages = filter_by_keys(pages, backlog, ["fetch_id"])
    chunks = corpus.build_article_chunks(articles, new_pages, extractor, chunking)
    batch = vectors.write(
        "append",
        corpus.embed_chunks(
            filter_new_rows(chunks, vectors.read(), ["id"]), encoder, now
        ),
    )
    checkpoints.write("append", backlog.withColumn("vector_batch", F.lit(batch.number)))
    return vectors.rows_of([batch])


def require_single_model(vectors: Table, encoder: Encoder) -> None:
    """Raise ``ValueError`` if the table has another model's vectors, as the embedding spaces differ."""
    mismatch = (
        vectors.read()
        .select("model_name")
        .filter(F.col("model_name") != encoder.name)
        .first()
    )
    if mismatch:
        raise ValueError(
            f"{vectors.spec.name} holds vectors of {mismatch[0]}, not of {encoder.name}"
        )


def reembed_chunks(
    lake: Lake,
    encoder_name: str,
    now: datetime,
    *,
    target_table: str,
    source_table: str = CHUNK_VECTORS.name,
    model_folder: str | None = None,
) -> Table:
    """Re-embed all stored chunks into the target table and return it. The source table is unchanged."""
    encoder = lake_encoder(lake, encoder_name, model_folder)
    target = lake.table(CHUNK_VECTORS.with_width(encoder.width), target_table)
    require_single_model(target, encoder)
    chunks = repartition_small_input(
        lake.table(CHUNK_VECTORS, source_table).read().drop("embedding")
    )
    target.append(
        corpus.embed_chunks(
            filter_new_rows(chunks, target.read(), ["id"]), encoder, now
        )
    )
    return target


@dataclass(frozen=True)
class CorpusSettings:
    """Configuration for the daily ingestion job.

    Attributes:
        allow_mixed_models: Whether to append to vector tables that hold another model's vectors.
    """

    news_table: str = NEWS.name
    article_vector_table: str = ARTICLE_VECTORS.name
    chunk_vector_table: str = CHUNK_VECTORS.name
    encoder_name: str = DEFAULT_ENCODER
    model_folder: str | None = None
    chunk_size: int = DEFAULT_CHUNKING.size
    chunk_overlap: int = DEFAULT_CHUNKING.overlap
    allow_mixed_models: bool = False


@dataclass(frozen=True)
class CorpusRun:
    """Rows added by one run of the daily job, with row counts by table name."""

    news: DataFrame
    article_vectors: DataFrame
    chunk_vectors: DataFrame
    counts: dict[str, int]


def ingest_news_corpus(
    lake: Lake,
    watchlist: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    now: datetime,
    settings: CorpusSettings,
    store: ServingStore | None = None,
) -> CorpusRun:
    """Run the daily job: append news for watchlist tickers, then backfill all missing vectors.

    If a serving store is given, rows timestamped ``now`` are also published to it, including those
    written by an interrupted run with the same ``now``. Rows the store would reject are quarantined.
    """
    encoder = lake_encoder(lake, settings.encoder_name, settings.model_folder)
    chunking = ChunkingConfig(settings.chunk_size, settings.chunk_overlap)
    news = lake.table(NEWS, settings.news_table)
    article_vectors = lake.table(
        ARTICLE_VECTORS.with_width(encoder.width), settings.article_vector_table
    )
    chunk_vectors = lake.table(
        CHUNK_VECTORS.with_width(encoder.width), settings.chunk_vector_table
    )
    if not settings.allow_mixed_models:
        require_single_model(article_vectors, encoder)
        require_single_model(chunk_vectors, encoder)

    added_dfs = [
        append_new_news(
            news,
            filter_watched_tickers(repartition_small_input(responses), watchlist),
            now,
        ),
        append_article_vectors(article_vectors, news.read(), encoder, now),
        append_chunk_vectors(
            chunk_vectors, news.read(), pages, encoder, now, chunking=chunking
        ),
    ]
    tables = (news, article_vectors, chunk_vectors)
    if store:
        rows_to_publish = [
            (
                t.spec,
                t.read().filter(F.col(t.spec.written_at) == timestamp_literal(now)),
            )
            for t in tables
        ]
        publish_rows(lake, store, rows_to_publish)

    counts = {
        table.spec.name: df.count() for table, df in zip(tables, added_dfs, strict=True)
    }
    log.info("Rows added: %s", counts)
    return CorpusRun(*added_dfs, counts)
