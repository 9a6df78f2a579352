"""Streaming jobs for news responses and article pages.

Rows written by a stream record their source ``delivery``. A late-arriving record that was fetched
earlier overwrites such a row, but never a row written outside a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import utc_date
from tickerloom.functions.encoders import Encoder
from tickerloom.functions.html import main_text
from tickerloom.operators.corpus import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    Extractor,
    build_article_chunks,
    embed,
    filter_fetchable_articles,
)
from tickerloom.operators.keyed import upsert, get_rows_to_upsert
from tickerloom.operators.news import daily_sentiment
from tickerloom.operators.partitioning import filter_by_keys
from tickerloom.operators.watchlists import filter_watched_tickers
from tickerloom.plans.news_ingest import require_single_model
from tickerloom.runtime import materialize
from tickerloom.schemas import DELIVERY_TYPE, SENTIMENTS, TableSpec
from tickerloom.sources.lake import DELETED_COLUMN, Table
from tickerloom.sources.news_feed import (
    flatten_news,
    scan_articles_with_id,
    scan_news_feed,
    to_news_rows,
)
from tickerloom.streaming.runner import StreamRun

SENTIMENT_COUNTS = TableSpec(
    "daily_sentiment",
    {
        "ticker": "string",
        "news_date": "date",
        "article_count": "bigint",
        **{f"{label}_count": "bigint" for label in SENTIMENTS},
    },
    key=("ticker", "news_date"),
)

COUNTED_ARTICLES = TableSpec(
    "counted_articles",
    {
        "ticker": "string",
        "id": "string",
        "published_utc": "timestamp",
        "sentiment": "string",
        "delivery": DELIVERY_TYPE,
    },
    key=("ticker", "id"),
)


def stream_news(
    responses: DataFrame, watchlist: Table, news: Table, config: StreamRun
) -> StreamingQuery:
    """Upsert articles for watched tickers into the news table, keeping the earliest fetched version."""
    news = news.with_columns(delivery=DELIVERY_TYPE)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming = scan_articles_with_id(
            filter_watched_tickers(batch_df, watchlist.read())
        )
        earliest = get_rows_to_upsert(
            incoming, news.read(), ["id"], ["delivery"], "first"
        )
        news.merge(to_news_rows(earliest, synced_at=F.col("fetched_at")))

    return config.start(responses, process_batch, news)


def stream_chunks(
    pages: DataFrame,
    news: Table,
    vectors: Table,
    encoder: Encoder,
    config: StreamRun,
    *,
    extractor: Extractor = main_text,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    allow_mixed_models: bool = False,
) -> StreamingQuery:
    """Extract, chunk and embed the pages of stored articles. Only new chunks are embedded."""
    if not allow_mixed_models:
        require_single_model(vectors, encoder)
    vectors = vectors.with_columns(delivery=DELIVERY_TYPE)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        articles = filter_by_keys(
            filter_fetchable_articles(news.read()),
            batch_df.selectExpr("url AS article_url"),
            ["article_url"],
        )
        chunks = build_article_chunks(
            materialize(articles), batch_df, extractor, chunking
        )
        earliest = get_rows_to_upsert(
            chunks, vectors.read(), ["id"], ["delivery"], "first"
        )
        metadata_cols = {
            "model_name": F.lit(encoder.name),
            "embedded_at": F.current_timestamp(),
        }
        vectors.merge(embed(earliest, "chunk_text", encoder).withColumns(metadata_cols))

    return config.start(pages, process_batch, vectors)


def stream_sentiment_counts(
    responses: DataFrame,
    counted_articles: Table,
    sentiment_counts: Table,
    config: StreamRun,
) -> StreamingQuery:
    """Maintain daily sentiment counts per ticker over deduplicated articles.

    ``counted_articles`` holds the earliest delivery per ticker and article. Each batch recomputes
    only the affected days. Counts are written first: if the job fails before recording the
    articles, the replayed batch finds the same days and writes the same counts.
    """
    article_key = list(COUNTED_ARTICLES.key)
    day_key = list(SENTIMENT_COUNTS.key)
    news_date = utc_date("published_utc")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing = counted_articles.read()
        articles = flatten_news(scan_news_feed(batch_df)).filter("id IS NOT NULL")
        incoming = articles.select(*existing.columns)
        earliest = materialize(
            get_rows_to_upsert(incoming, existing, article_key, ["delivery"], "first")
        )

        affected_articles = earliest.unionByName(
            filter_by_keys(existing, earliest, article_key)
        ).withColumn("news_date", news_date)
        affected_days = materialize(
            affected_articles.filter("news_date IS NOT NULL")
            .select(*day_key)
            .distinct()
        )
        articles_to_recount = filter_by_keys(
            existing.withColumn("news_date", news_date), affected_days, day_key
        ).drop("news_date")
        changes = affected_days.join(
            daily_sentiment(upsert(articles_to_recount, earliest, article_key)),
            day_key,
            "left",
        )
        sentiment_counts.merge(
            changes.withColumn(DELETED_COLUMN, F.isnull("article_count"))
        )
        counted_articles.merge(earliest)

    return config.start(responses, process_batch, sentiment_counts, counted_articles)
