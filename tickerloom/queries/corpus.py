"""Queries that build the retrieval corpus: text extraction, chunking and embedding.

The model that produced a snapshot's vectors may be unavailable, so these queries append vectors
from the offline encoder. The ``model_name`` column distinguishes the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.encoders import Encoder, get_encoder
from tickerloom.functions.text import is_not_blank
from tickerloom.operators import corpus, search
from tickerloom.operators.audits import stack_labelled
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.plans import news_ingest
from tickerloom.plans.corpus_repair import REPAIRS
from tickerloom.queries import NOW
from tickerloom.queries import sql_parts as sql
from tickerloom.schemas import (
    ARTICLE_PAGES,
    ARTICLE_VECTORS,
    CHUNK_VECTORS,
    DOCUMENTS,
    NEWS,
    NEWS_RESPONSES,
    QUESTIONS,
    SENTENCE_MODELS,
    WATCHLIST,
)
from tickerloom.sources.lake import Snapshot
from tickerloom.sources.models import DEFAULT_MODEL, load_model
from tickerloom.sources.serving import get_session_store

MODEL_NAME_SETTING = "spark.tickerloom.model.name"
MODEL_FOLDER_SETTING = "spark.tickerloom.model.folder"
DEFAULT_PRETRAINED_MODEL = "sentence-transformers/all-MiniLM-L6-v2"

WIDE_ENCODER = "hashed-words-768"


def news_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingestion job end to end and return a summary of each added row.

    Rows are also published to the session's serving store. On a cluster with no store configured,
    the query fails before writing anything.
    """
    snapshot = Snapshot(spark, data_dir)
    run = news_ingest.ingest_news_corpus(
        snapshot.branch(),
        snapshot[WATCHLIST],
        snapshot[NEWS_RESPONSES],
        snapshot[ARTICLE_PAGES],
        NOW,
        news_ingest.CorpusSettings(allow_mixed_models=True),
        get_session_store(spark),
    )

    def select_summary(
        df: DataFrame, article_id_col: str, content_col: str, dim_expr: str
    ) -> DataFrame:
        selected = df.selectExpr("id", article_id_col, "ticker", content_col, dim_expr)
        return selected.toDF("id", "article_id", "ticker", "content", "vector_width")

    dim_expr = "size(embedding)"
    return stack_labelled(
        {
            NEWS.name: select_summary(run.news, "id", "title", "CAST(NULL AS int)"),
            ARTICLE_VECTORS.name: select_summary(
                run.article_vectors, "id", "embedding_text", dim_expr
            ),
            CHUNK_VECTORS.name: select_summary(
                run.chunk_vectors, "article_id", "chunk_text", dim_expr
            ),
        }
    )


def article_vector_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the title and description of articles that have no vector and return the added rows."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.branch().table(ARTICLE_VECTORS)
    new_vectors = news_ingest.append_article_vectors(
        table, snapshot[NEWS], get_encoder(), NOW
    )
    article_columns = ["id", "ticker", "title", "published_utc"]
    return new_vectors.select(
        *article_columns, "embedding_text", "embedding", "model_name", "embedded_at"
    )


def chunk_vector_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split article pages into chunks, embed the new ones and return the added rows."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.branch().table(CHUNK_VECTORS)
    pages = snapshot[ARTICLE_PAGES]
    return news_ingest.append_chunk_vectors(
        table, snapshot[NEWS], pages, get_encoder(), NOW
    )


def reembed_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed all stored chunks into a new table with a higher-dimensional encoder and return its rows."""
    lake = Snapshot(spark, data_dir).branch()
    table = news_ingest.reembed_chunks(
        lake, WIDE_ENCODER, NOW, target_table="chunk_vectors_wide"
    )
    chunk_columns = ["id", "article_id", "ticker", "chunk_index", "chunk_text"]
    embedding_dim = F.size("embedding").alias("vector_width")
    return table.read().select(
        *chunk_columns, "embedding", embedding_dim, "model_name", "embedded_at"
    )


def load_session_model(snapshot: Snapshot) -> Encoder:
    """Load the pretrained model configured for the session, raising an error if it is missing.

    Uses an ONNX export if a model folder is configured, and the sentence models table otherwise.
    """
    conf = snapshot.spark.conf
    if model_folder := conf.get(MODEL_FOLDER_SETTING, None):
        return get_encoder(
            conf.get(MODEL_NAME_SETTING, DEFAULT_PRETRAINED_MODEL), model_folder
        )
    return load_model(
        snapshot[SENTENCE_MODELS], conf.get(MODEL_NAME_SETTING, DEFAULT_MODEL)
    )


def corpus_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both vector tables and return the action taken and resulting row for each ID."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch()
    encoder = load_session_model(snapshot)
    reports = {}
    for spec, repair in REPAIRS:
        table = lake.table(spec)
        actions = repair(table, snapshot[NEWS], encoder, NOW)
        title_expr = "title" if "title" in spec.columns else "string(NULL) AS title"
        repaired = table.read().selectExpr(
            "id", "ticker", title_expr, "embedding", "model_name", "embedded_at"
        )
        reports[spec.name] = actions.join(repaired, "id", "left")
    return stack_labelled(reports)


def embed_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all articles, chunks and questions with a single pretrained sentence model."""
    snapshot = Snapshot(spark, data_dir)
    encoder = load_session_model(snapshot)
    questions = snapshot[QUESTIONS].filter(is_not_blank("question"))
    texts = {
        "article": repartition_small_input(
            snapshot[NEWS].select("id", corpus.embedding_text().alias("text"))
        ),
        "passage": repartition_small_input(
            snapshot[CHUNK_VECTORS].selectExpr("id", "chunk_text AS text")
        ),
        "question": questions.selectExpr(
            "CAST(question_id AS string) AS id", "question AS text"
        ),
    }
    vectors = corpus.embed(stack_labelled(texts, "kind"), "text", encoder).drop("text")
    return vectors.withColumns(
        {"vector_width": F.lit(encoder.width), "model_name": F.lit(encoder.name)}
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every successful page fetch, excluding menus, ads and scripts."""
    pages = Snapshot(spark, data_dir)[ARTICLE_PAGES].drop("fetched_at")
    texts = corpus.extract_main_text(pages).dropDuplicates(["fetch_id"])
    return texts.withColumn("text_length", F.length("main_text"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into 800-character chunks with a 100-character overlap."""
    chunks = corpus.chunk_text(
        repartition_small_input(Snapshot(spark, data_dir)[DOCUMENTS]), "text"
    )
    chunk_id = corpus.chunk_id("doc_id").alias("chunk_id")
    return chunks.select("doc_id", "chunk_index", chunk_id, "chunk_text")


CHUNK_DOCUMENTS_SQL = r"""
SELECT doc_id, CAST(start // 700 AS INTEGER) AS chunk_index,
       doc_id || '_' || start // 700 AS chunk_id,
       regexp_replace(substr(text, start + 1, 800),
                      '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS chunk_text
FROM (SELECT doc_id, text, unnest(range(0, length(text), 700)) AS start FROM documents)
WHERE (start = 0 OR start - 700 + 800 < length(text)) AND chunk_text <> ''
"""


def embedding_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored articles that are missing an article vector or chunks."""
    snapshot = Snapshot(spark, data_dir)
    return corpus.embedding_backlog(
        snapshot[NEWS], snapshot[ARTICLE_VECTORS], snapshot[CHUNK_VECTORS]
    )


EMBEDDING_BACKLOG_SQL = f"""
SELECT * FROM (
    SELECT id, ticker, {sql.to_utc("synced_at")} AS synced_at,
           id NOT IN (SELECT id FROM article_vectors) AS needs_vector,
           coalesce(article_url, '') <> ''
               AND id NOT IN (SELECT article_id FROM chunk_vectors) AS needs_chunks
    FROM news_articles)
WHERE needs_vector OR needs_chunks
"""


def chunks_with_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chunk with its article's ticker, title, URL and publication time."""
    snapshot = Snapshot(spark, data_dir)
    chunks = search.chunks_with_articles(snapshot[CHUNK_VECTORS], snapshot[NEWS])
    return chunks.selectExpr(
        "id AS chunk_id",
        "article_id",
        "chunk_index",
        "chunk_text",
        *search.ARTICLE_DETAIL_COLUMNS,
    )


CHUNKS_WITH_ARTICLES_SQL = f"""
SELECT c.id AS chunk_id, article_id, chunk_index, chunk_text,
       n.ticker, title, article_url, {sql.to_utc("published_utc")} AS published_utc
FROM chunk_vectors c LEFT JOIN news_articles n ON n.id = article_id
"""
