"""Text extraction, chunking and embedding for article pages and headlines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import timestamp_literal
from tickerloom.functions.encoders import Encoder
from tickerloom.functions.html import main_text
from tickerloom.functions.text import WHITESPACE, null_to_empty, strip
from tickerloom.functions.vectors import from_matrix
from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.operators.partitioning import salted_join, repartition_small_input
from tickerloom.sources.responses import delivery, is_successful
from tickerloom.workers import map_with_prefetch, map_batches, ship_package

Extractor = Callable[[str], str | None]

# Strip the four ASCII information separators from chunks, in addition to whitespace.
_CHUNK_STRIP_CHARS = WHITESPACE + "\x1c\x1d\x1e\x1f"

_WINDOWS_PER_SECTION = 32
_TEXTS_PER_CALL = 1024

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and overlap between consecutive chunks, in code points."""

    size: int = 800
    overlap: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"Overlap {self.overlap} must be from 0 to below size {self.size}"
            )

    @property
    def step(self) -> int:
        return self.size - self.overlap


DEFAULT_CHUNKING = ChunkingConfig()


def embedding_text() -> Column:
    """Concatenate the title and description into the input text for an article's embedding."""
    return F.trim(
        F.concat(null_to_empty("title"), F.lit(". "), null_to_empty("description"))
    )


def filter_fetchable_articles(news: DataFrame) -> DataFrame:
    """Return the articles that have a non-empty URL."""
    return news.filter("article_url != ''").select("id", "ticker", "article_url")


def embedding_backlog(
    news: DataFrame, article_vectors: DataFrame, chunk_vectors: DataFrame
) -> DataFrame:
    """Return the articles that have no headline embedding, or have a URL but no chunks."""
    embedded = article_vectors.selectExpr(
        "id", "true AS has_vector", "false AS has_chunks"
    )
    chunked = chunk_vectors.selectExpr("article_id", "false", "true")
    embedding_status = (
        embedded.union(chunked)
        .groupBy("id")
        .agg(
            F.max("has_vector").alias("has_vector"),
            F.max("has_chunks").alias("has_chunks"),
        )
    )
    return (
        news.join(embedding_status, "id", "left")
        .selectExpr(
            "id",
            "ticker",
            "synced_at",
            "has_vector IS NOT TRUE AS needs_vector",
            "has_chunks IS NOT TRUE AND coalesce(article_url, '') != '' AS needs_chunks",
        )
        .filter("needs_vector OR needs_chunks")
    )


def extract_main_text(pages: DataFrame, extractor: Extractor = main_text) -> DataFrame:
    """Replace ``html`` with the extracted ``main_text``, keeping only successful fetches with text.

    Pages on which the extractor raises are logged and skipped.
    """
    ship_package(pages.sparkSession)
    fetched = repartition_small_input(
        pages.filter(is_successful() & (F.col("html") != "")).drop("http_status")
    )
    schema = StructType(
        [*fetched.drop("html").schema, StructField("main_text", StringType())]
    )

    def try_extract(html: str) -> str | None:
        try:
            return extractor(html) or None
        except Exception as error:
            log.warning("Skipped a page that could not be read: %r", error)
            return None

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_html = batch["html"].dictionary_encode()
            page_texts = [try_extract(html.as_py()) for html in encoded_html.dictionary]
            texts = pa.array(page_texts, batch["html"].type).take(encoded_html.indices)
            extracted = batch.drop_columns("html").append_column("main_text", texts)
            yield extracted.filter(texts.is_valid())

    return map_batches(fetched, extract_batches, schema)


def chunk_text(
    documents: DataFrame, text_col: str, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Split ``text_col`` into overlapping windows, replacing it with ``chunk_index`` and ``chunk_text``.

    Chunking stops at the first window that reaches the end of the text. Windows are stripped, and
    empty ones are dropped, leaving gaps in ``chunk_index``.

    Seeking to an offset in UTF-8 requires a scan from the start, so long texts are first split
    into sections of many windows, and each window is then sliced from its section.
    """
    passthrough_cols = [name for name in documents.columns if name != text_col]
    section_step = _WINDOWS_PER_SECTION * chunking.step

    def explode_indices(source_col: str, step: int) -> Column:
        last_index = (
            F.ceil((F.length(source_col) - chunking.overlap) / step).cast("int") - 1
        )
        return F.explode(F.sequence(F.lit(0), F.greatest(last_index, F.lit(0))))

    def slice_text(source_col: str, index_col: str, step: int) -> Column:
        return F.substr(
            source_col, F.col(index_col) * step + 1, F.lit(step + chunking.overlap)
        )

    section = slice_text(text_col, "_section", section_step)
    window = strip(slice_text("_text", "_window", chunking.step), _CHUNK_STRIP_CHARS)
    chunk_index = F.col("_section") * _WINDOWS_PER_SECTION + F.col("_window")
    return (
        documents.select(
            *passthrough_cols,
            text_col,
            explode_indices(text_col, section_step).alias("_section"),
        )
        .select(*passthrough_cols, "_section", section.alias("_text"))
        .select("*", explode_indices("_text", chunking.step).alias("_window"))
        .select(
            *passthrough_cols,
            chunk_index.alias("chunk_index"),
            evaluate_once(window).alias("chunk_text"),
        )
        .filter("chunk_text != ''")
    )


def chunk_id(parent_id_col: str) -> Column:
    return F.concat_ws("_", parent_id_col, "chunk_index")


def build_article_chunks(
    news: DataFrame,
    pages: DataFrame,
    extractor: Extractor = main_text,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Chunk each article's page, keeping the earliest fetch for each URL and chunk index.

    Pages are chunked before deduplication and the join, so neither shuffles raw HTML and a page
    is extracted only once even if several articles share it.
    """
    fetches = pages.select("url", "http_status", "html", "fetch_id", "fetched_at")
    page_chunks = chunk_text(
        extract_main_text(fetches, extractor), "main_text", chunking
    ).select(
        "url", "chunk_index", "chunk_text", delivery("fetch_id", F.col("chunk_index"))
    )
    deduped_chunks = dedupe_by_key(
        page_chunks, ["url", "chunk_index"], ["delivery"], "first"
    )
    articles = filter_fetchable_articles(news).toDF("article_id", "ticker", "url")
    chunks = salted_join(articles, deduped_chunks, ["url"], salt_by=["article_id"])
    return chunks.drop("url").withColumn("id", chunk_id("article_id"))


def embed(df: DataFrame, text_col: Column | str, encoder: Encoder) -> DataFrame:
    """Encode ``text_col`` as ``embedding``. Non-finite or wrongly shaped encoder output fails the job."""
    ship_package(df.sparkSession)

    def encode_and_validate(texts: pa.Array) -> np.ndarray:
        vectors = np.asarray(encoder.encode(texts), np.float64)
        if (
            vectors.shape != (len(texts), encoder.width)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"{encoder.name} must give {encoder.width} finite numbers per text"
            )
        return vectors

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start in range(0, len(texts), _TEXTS_PER_CALL):
                dict_array = (
                    texts[start : start + _TEXTS_PER_CALL]
                    .fill_null("")
                    .dictionary_encode()
                )
                yield from_matrix(
                    encode_and_validate(dict_array.dictionary)[
                        dict_array.indices.to_numpy()
                    ]
                )

    @F.arrow_udf(ArrayType(DoubleType()))
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_with_prefetch(encode_batches, batches)

    return df.withColumn("embedding", embed_udf(text_col))


def with_embedding_metadata(
    vectors: DataFrame, encoder: Encoder, now: datetime
) -> DataFrame:
    return vectors.withColumns(
        {"model_name": F.lit(encoder.name), "embedded_at": timestamp_literal(now)}
    )


def embed_articles(news: DataFrame, encoder: Encoder, now: datetime) -> DataFrame:
    """Build rows for the article vector table, including each vector's source ``embedding_text``."""
    headlines = news.select(
        "id",
        "ticker",
        "title",
        "published_utc",
        embedding_text().alias("embedding_text"),
    )
    return with_embedding_metadata(
        embed(headlines, "embedding_text", encoder), encoder, now
    )


def embed_chunks(chunks: DataFrame, encoder: Encoder, now: datetime) -> DataFrame:
    """Build rows for the chunk vector table by embedding each chunk's text."""
    return with_embedding_metadata(embed(chunks, "chunk_text", encoder), encoder, now)
