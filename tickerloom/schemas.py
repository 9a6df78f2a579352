"""Schemas, primary keys and constraints for the lake tables and raw logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

EMBEDDING_DIM = 384

MEASURES = ("open_price", "high_price", "low_price", "close_price", "volume", "vwap")

SENTIMENTS = ("positive", "neutral", "negative")

# Orders records with the same key by fetch time, then response ID, then position in the response.
DELIVERY_TYPE = "struct<fetched_at: timestamp, source_id: bigint, item_index: int>"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Attributes:
        name: Default table name.
        columns: Mapping of column name to Spark SQL type, in schema order.
        key: Primary key columns, which are non-nullable.
        required: Additional non-nullable columns.
        written_at: Column holding each row's write timestamp.
        vector_width: Dimension of the ``embedding`` column, if the table has one.
        partition_by: Partition columns, which must come last in the schema.
        month_of: Date column used to partition by month, so that date filters can skip most files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    written_at: str | None = None
    vector_width: int | None = None
    partition_by: tuple[str, ...] = ()
    month_of: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.key + self.required

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy with additional nullable columns, read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})

    def with_width(self, vector_width: int) -> TableSpec:
        return replace(self, vector_width=vector_width)


WATCHLIST = TableSpec(
    "watchlist",
    {
        "symbol": "string",
        "email": "string",
        "latest_price": "decimal(38,10)",
        "updated_at": "timestamp",
    },
    key=("symbol", "email"),
    required=("updated_at",),
    written_at="updated_at",
)

NEWS = TableSpec(
    "news_articles",
    {
        "id": "string",
        "ticker": "string",
        "title": "string",
        "description": "string",
        "author": "string",
        "article_url": "string",
        "publisher_name": "string",
        "keywords": "string",
        "sentiment": "string",
        "sentiment_reasoning": "string",
        "published_utc": "timestamp",
        "payload": "string",
        "synced_at": "timestamp",
    },
    key=("id",),
    required=("ticker", "title", "payload", "synced_at"),
    written_at="synced_at",
)

ARTICLE_VECTORS = TableSpec(
    "article_vectors",
    {
        "id": "string",
        "ticker": "string",
        "title": "string",
        "published_utc": "timestamp",
        "embedding": "array<double>",
        "model_name": "string",
        "embedded_at": "timestamp",
    },
    key=("id",),
    required=("ticker", "title", "embedding", "model_name", "embedded_at"),
    written_at="embedded_at",
    vector_width=EMBEDDING_DIM,
)

CHUNK_VECTORS = TableSpec(
    "chunk_vectors",
    {
        "id": "string",
        "article_id": "string",
        "ticker": "string",
        "chunk_index": "int",
        "chunk_text": "string",
        "embedding": "array<double>",
        "model_name": "string",
        "embedded_at": "timestamp",
    },
    key=("id",),
    required=(
        "article_id",
        "ticker",
        "chunk_index",
        "chunk_text",
        "embedding",
        "model_name",
        "embedded_at",
    ),
    written_at="embedded_at",
    vector_width=EMBEDDING_DIM,
)

PRICES = TableSpec(
    "daily_prices",
    {
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(MEASURES, "double"),
        "updated_at": "timestamp",
    },
    key=("ticker", "trade_date"),
    written_at="updated_at",
    month_of="trade_date",
)

RESEARCH_ENTRIES = TableSpec(
    "research_entries",
    {
        "entry_id": "bigint",
        "kind": "string",
        "email": "string",
        "symbol": "string",
        "title": "string",
        "body": "string",
        "created_at": "timestamp",
        "request_id": "bigint",
    },
    key=("kind", "entry_id"),
    required=("email", "title", "body", "created_at"),
    written_at="created_at",
)

RECORDS = TableSpec(
    "records",
    {
        "id": "string",
        "page_id": "bigint",
        "item_index": "int",
        "payload": "string",
        "synced_at": "timestamp",
    },
    key=("id",),
    required=("payload", "synced_at"),
    written_at="synced_at",
)

SENTENCE_MODELS = TableSpec(
    "sentence_models",
    {"model_name": "string", "token": "string", "embedding": "array<float>"},
    key=("model_name", "token"),
    required=("embedding",),
)

DOCUMENTS = TableSpec(
    "documents", {"doc_id": "bigint", "text": "string"}, key=("doc_id",)
)

# The logs below are in arrival order. Rows may arrive late; rows sharing a key are exact duplicates.

NEWS_RESPONSES = TableSpec(
    "news_responses",
    {
        "response_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
    written_at="fetched_at",
)

PRICE_RESPONSES = TableSpec(
    "price_responses",
    {
        "response_id": "bigint",
        "ticker": "string",
        "endpoint": "string",
        "from_date": "date",
        "to_date": "date",
        "attempt": "int",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
    written_at="fetched_at",
)

RECORD_PAGES = TableSpec(
    "record_pages",
    {
        "page_id": "bigint",
        "sync_id": "bigint",
        "page_cursor": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("page_id",),
    written_at="fetched_at",
)

ARTICLE_PAGES = TableSpec(
    "article_pages",
    {
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "html": "string",
    },
    key=("fetch_id",),
    written_at="fetched_at",
)

USER_REQUESTS = TableSpec(
    "user_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "channel": "string",
        "operation": "string",
        "email": "string",
        "symbol": "string",
        "history_days": "int",
        "from_text": "string",
        "to_text": "string",
        "latest_price": "double",
        "title": "string",
        "body": "string",
    },
    key=("request_id",),
    written_at="requested_at",
)

QUESTIONS = TableSpec(
    "search_questions",
    {
        "question_id": "bigint",
        "asked_at": "timestamp",
        "email": "string",
        "question": "string",
        "embedding": "array<float>",
        "ticker": "string",
        "published_after": "timestamp",
        "published_before": "timestamp",
        "top_k": "int",
    },
    key=("question_id",),
)

REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    {
        "request_id": "bigint",
        "operation": "string",
        "symbol": "string",
        "reason": "string",
    },
    key=("request_id",),
    required=("operation", "reason"),
)
