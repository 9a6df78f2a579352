"""Exact and indexed semantic search."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import timestamp_literal
from tickerloom.functions.encoders import get_encoder
from tickerloom.operators import indexed_search as approximate
from tickerloom.operators import related, search
from tickerloom.plans.vector_index import VectorIndex
from tickerloom.queries import sql_parts as sql
from tickerloom.queries.corpus import load_session_model
from tickerloom.schemas import (
    ARTICLE_VECTORS,
    CHUNK_VECTORS,
    NEWS,
    PRICES,
    QUESTIONS,
    WATCHLIST,
)
from tickerloom.sources.lake import Snapshot

INDEX_BUILT_AT = datetime(2024, 1, 15, tzinfo=UTC)

_AGENT_TOP_K = "least(greatest(coalesce(q.top_k, 5), 1), 10)"
_TICKER_FILTER = "(q.ticker IS NULL OR q.ticker = n.ticker)"


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest news passages per question by cosine distance, with article metadata."""
    data = Snapshot(spark, data_dir)
    hits = search.semantic_search(data[QUESTIONS], data[CHUNK_VECTORS], data[NEWS])
    return hits.drop("published_utc")


SEMANTIC_SEARCH_SQL = f"""
SELECT * EXCLUDE (published_utc) FROM {sql.nearest_passages("coalesce(q.top_k, 5)")}
"""


def semantic_search_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest passages, filtering articles by the question's ticker if it has one."""
    data = Snapshot(spark, data_dir)
    questions = data[QUESTIONS]
    chunks = data[CHUNK_VECTORS]
    return search.filtered_search(questions, chunks, data[NEWS], apply_dates=False)


SEMANTIC_SEARCH_BY_TICKER_SQL = (
    f"SELECT * FROM {sql.nearest_passages(_AGENT_TOP_K, _TICKER_FILTER)}"
)


def semantic_search_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's nearest passages, filtered by publication date and optional ticker."""
    data = Snapshot(spark, data_dir)
    return search.filtered_search(data[QUESTIONS], data[CHUNK_VECTORS], data[NEWS])


_TICKER_AND_DATE_FILTER = f"""{_TICKER_FILTER}
    AND (q.published_after IS NULL OR n.published_utc >= q.published_after)
    AND (q.published_before IS NULL OR n.published_utc <= q.published_before)"""

SEMANTIC_SEARCH_BY_DATE_SQL = f"""
SELECT * FROM {sql.nearest_passages(_AGENT_TOP_K, _TICKER_AND_DATE_FILTER)}
"""


def watchlist_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's nearest passages, restricted to tickers on the user's watchlist."""
    data = Snapshot(spark, data_dir)
    questions = data[QUESTIONS]
    chunks = data[CHUNK_VECTORS]
    return search.watchlist_search(questions, data[WATCHLIST], chunks, data[NEWS])


_WATCHLIST_FILTER = f"""list_contains(
    (SELECT list(w.ticker) FROM {sql.WATCHLIST_ENTRIES} w WHERE w.email = {sql.strip_whitespace("q.email")}),
    n.ticker)"""

WATCHLIST_SEMANTIC_SEARCH_SQL = f"""
SELECT question_id, hit_rank, chunk_id, article_id, ticker, title, distance
FROM {sql.nearest_passages(_AGENT_TOP_K, _WATCHLIST_FILTER)}
"""


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest distinct articles per question, by headline and passage vectors."""
    data = Snapshot(spark, data_dir)
    headlines = data[ARTICLE_VECTORS]
    chunks = data[CHUNK_VECTORS]
    return search.article_search(data[QUESTIONS], headlines, chunks, data[NEWS])


ARTICLE_SEARCH_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT id, [x FOR x IN embedding] AS embedding, 'headline' AS kind
    FROM article_vectors WHERE {sql.is_valid_vector("embedding")}
    UNION ALL
    SELECT article_id, embedding, 'passage' FROM chunk_vectors WHERE {sql.is_valid_vector("embedding")}),
best AS (
    SELECT question_id, id,
           min({{'distance': {sql.distance("q.embedding", "v.embedding")}, 'kind': kind}}) AS hit
    FROM {sql.NORMALIZED_QUESTIONS} q JOIN vectors v ON true GROUP BY ALL)
SELECT question_id,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY hit.distance, id) AS INTEGER)
           AS hit_rank,
       id AS article_id, ticker, title, hit.kind AS matched_on, hit.distance AS distance
FROM best JOIN news_articles USING (id)
QUALIFY hit_rank <= 5
"""


def research_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest passages and recent price change for each question with a ticker."""
    data = Snapshot(spark, data_dir)
    return search.research_brief(
        data[QUESTIONS], data[CHUNK_VECTORS], data[NEWS], data[PRICES]
    )


RESEARCH_BRIEF_SQL = f"""
WITH passages AS (
    SELECT question_id, list(chunk_id ORDER BY hit_rank) AS chunk_ids,
           string_agg(chunk_text, chr(10) || chr(10) ORDER BY hit_rank) AS context
    FROM {sql.nearest_passages("5", "q.ticker = n.ticker")} GROUP BY ALL),
closes AS (
    SELECT question_id, arg_min(close_price, trade_date) AS first_close,
           arg_max(close_price, trade_date) AS last_close
    FROM {sql.NORMALIZED_QUESTIONS} JOIN daily_prices USING (ticker)
    WHERE close_price IS NOT NULL AND {sql.to_utc_date("asked_at")} - trade_date BETWEEN 0 AND 30
    GROUP BY ALL)
SELECT question_id, ticker, coalesce(chunk_ids, []) AS chunk_ids, coalesce(context, '') AS context,
       last_close, {sql.percent("first_close", "last_close")} AS change_percent
FROM {sql.NORMALIZED_QUESTIONS} LEFT JOIN passages USING (question_id) LEFT JOIN closes USING (question_id)
WHERE ticker IS NOT NULL
"""


def search_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode question and passage text and return the five nearest passages per question."""
    data = Snapshot(spark, data_dir)
    return search.search_from_text(data[QUESTIONS], data[CHUNK_VECTORS], get_encoder())


def typed_question_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each question's text with the pretrained model and search using its filters."""
    data = Snapshot(spark, data_dir)
    return search.encode_and_search(
        data[QUESTIONS], data[CHUNK_VECTORS], data[NEWS], load_session_model(data)
    )


def _build_index(data: Snapshot) -> VectorIndex:
    index = VectorIndex(data.branch())
    index.add(data[CHUNK_VECTORS])
    return index


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the vector index, returning each passage's cell and centroid distance."""
    members = _build_index(Snapshot(spark, data_dir)).members()
    return members.selectExpr("id AS chunk_id", "cell", "centre_distance")


def vector_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the passages embedded before ``INDEX_BUILT_AT``, then append the later ones."""
    data = Snapshot(spark, data_dir)
    index = VectorIndex(data.branch())
    chunks = data[CHUNK_VECTORS]
    is_appended = F.col("embedded_at") >= timestamp_literal(INDEX_BUILT_AT)
    index.add(chunks.filter(~is_appended))
    index.add(chunks.filter(is_appended))
    members = index.members().withColumn("appended", is_appended)
    return members.selectExpr("id AS chunk_id", "appended", "cell", "centre_distance")


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest passages per question by probing part of a stored index."""
    data = Snapshot(spark, data_dir)
    index = _build_index(data)
    return approximate.indexed_search(
        data[QUESTIONS], index.cells(), index.members(), data[NEWS]
    )


def indexed_search_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index for each question's five nearest passages, filtered by its ticker."""
    data = Snapshot(spark, data_dir)
    index = _build_index(data)
    cells, members = index.cells(), index.members()
    return approximate.indexed_search_by_ticker(
        data[QUESTIONS], cells, members, data[NEWS]
    )


def indexed_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index using each question's filters and return passage text and source URLs."""
    data = Snapshot(spark, data_dir)
    index = _build_index(data)
    cells, members = index.cells(), index.members()
    return approximate.indexed_passage_search(
        data[QUESTIONS], cells, members, data[NEWS], data[CHUNK_VECTORS]
    )


def index_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure nearest-neighbor recall against the fraction of the index scanned."""
    data = Snapshot(spark, data_dir)
    index = _build_index(data)
    return approximate.compute_recall_curve(
        data[QUESTIONS], index.cells(), index.members()
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar articles for each article, excluding self-matches."""
    return related.related_articles(Snapshot(spark, data_dir)[ARTICLE_VECTORS])
