"""Exact semantic search over the news, processing a batch of questions in a single corpus scan.

Results are ranked by cosine distance, with ties broken by ascending id. Filters apply before ranking
and always use current article metadata, not the metadata stored on a chunk when it was embedded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.functions.encoders import Encoder
from tickerloom.functions.numbers import clamp
from tickerloom.functions.text import is_not_blank, normalize_symbol, strip
from tickerloom.functions.vectors import is_usable_vector
from tickerloom.operators.article_filters import filtered_nearest
from tickerloom.operators.corpus import embed
from tickerloom.operators.nearest import nearest
from tickerloom.operators.partitioning import (
    filter_by_keys,
    is_small_input,
    repartition_small_input,
)
from tickerloom.operators.prices import filter_bars_to_date_span, close_change_aggs
from tickerloom.operators.watchlists import normalize_watchlist_entries
from tickerloom.runtime import materialize
from tickerloom.schemas import QUESTIONS, EMBEDDING_DIM

DEFAULT_HITS = 5
MAX_AGENT_HITS = 10

ARTICLE_DETAIL_COLUMNS = ("ticker", "title", "article_url", "published_utc")
HIT_COLUMNS = ("question_id", "hit_rank", "chunk_id", "article_id")

_PASSAGE_COLUMNS = ("id", "embedding", "article_id", "chunk_text")


def create_question_df(
    spark: SparkSession,
    question: str,
    embedding: Sequence[float] | None = None,
    **options: object,
) -> DataFrame:
    """Create a single-row questions DataFrame. ``options`` sets other columns, such as ``ticker``."""
    if not question.strip():
        raise ValueError("The question is blank")
    unknown_columns = options.keys() - QUESTIONS.columns.keys()
    if unknown_columns:
        raise ValueError(f"A question has no {', '.join(sorted(unknown_columns))}")
    vector = None if embedding is None else [float(value) for value in embedding]
    row = {
        "question_id": 1,
        "asked_at": datetime.now(UTC),
        "question": question,
        **options,
    }
    return spark.createDataFrame([{**row, "embedding": vector}], QUESTIONS.ddl)


def question_rejection_reason(width: int = EMBEDDING_DIM) -> Column:
    """Return the reason a question fails validation, or null if it is valid."""
    return F.when(~is_not_blank("question"), "blank_question").when(
        ~is_usable_vector("embedding", width), "unusable_vector"
    )


def filter_valid_questions(
    questions: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Keep non-blank questions with a valid embedding, and normalise ``ticker`` (null if unset)."""
    ticker = F.nullif(normalize_symbol("ticker"), F.lit(""))
    return questions.filter(question_rejection_reason(width).isNull()).withColumn(
        "ticker", ticker
    )


def to_knn_queries(
    questions: DataFrame, k: Column | int, *columns: Column
) -> DataFrame:
    """Convert questions to the query schema expected by the nearest-neighbour operators."""
    k_column = F.lit(k).alias("k")
    queries = questions.select(
        F.col("question_id").alias("query_id"), "embedding", k_column, *columns
    )
    return queries.filter("k >= 1")


def to_hits(neighbours: DataFrame) -> DataFrame:
    return neighbours.withColumnsRenamed(
        {"query_id": "question_id", "rank": "hit_rank", "id": "chunk_id"}
    )


def chunks_with_articles(chunks: DataFrame, news: DataFrame) -> DataFrame:
    """Left join article metadata onto each row. Rows without a matching article get nulls."""
    articles = news.select(F.col("id").alias("article_id"), *ARTICLE_DETAIL_COLUMNS)
    return chunks.drop("ticker").join(articles, "article_id", "left")


def join_hits_with_articles(hits: DataFrame, news: DataFrame) -> DataFrame:
    """Apply ``chunks_with_articles`` to a few hits, pre-filtering a large news table by article id."""
    if is_small_input(news):
        return chunks_with_articles(hits, news)
    hits = materialize(hits)
    return chunks_with_articles(
        hits, filter_by_keys(news, hits.selectExpr("article_id AS id"), ["id"])
    )


def to_passages(neighbours: DataFrame, news: DataFrame) -> DataFrame:
    """Convert neighbours that include ``chunk_text`` to search results with article metadata."""
    hits = join_hits_with_articles(to_hits(neighbours), news)
    return hits.select(*HIT_COLUMNS, *ARTICLE_DETAIL_COLUMNS, "chunk_text", "distance")


def agent_hit_limit() -> Column:
    """Return the maximum number of hits per question for an agent search."""
    return clamp("top_k", 1, MAX_AGENT_HITS, default=DEFAULT_HITS)


def publication_bounds() -> list[Column]:
    return [
        F.unix_micros("published_after").alias("earliest"),
        F.unix_micros("published_before").alias("latest"),
    ]


def semantic_search(
    questions: DataFrame, chunks: DataFrame, news: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Return the ``top_k`` nearest passages per question, with no filters or cap on ``top_k``.

    Vectors are scored map-side, and only the top-k hits are joined to their articles.
    """
    queries = to_knn_queries(
        filter_valid_questions(questions, width),
        F.coalesce("top_k", F.lit(DEFAULT_HITS)),
    )
    return to_passages(
        nearest(queries, chunks.select(*_PASSAGE_COLUMNS), width=width), news
    )


def filtered_search(
    questions: DataFrame,
    chunks: DataFrame,
    news: DataFrame,
    *,
    apply_dates: bool = True,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return up to ten passages per question for the agent, filtered by ticker and publication time.

    Orphaned passages fail any filter, and articles with a null publication time fail any date filter.
    """
    valid_questions = filter_valid_questions(questions, width)
    queries = to_knn_queries(
        valid_questions,
        agent_hit_limit(),
        *(publication_bounds() if apply_dates else []),
    )
    return to_passages(
        filtered_nearest(
            queries,
            _select_query_tickers(valid_questions),
            chunks.select(*_PASSAGE_COLUMNS),
            news,
            width=width,
        ),
        news,
    )


def encode_and_search(
    questions: DataFrame, chunks: DataFrame, news: DataFrame, encoder: Encoder
) -> DataFrame:
    """Embed the question text and run ``filtered_search``. Blank questions return no rows.

    The encoder must use the same embedding space as the stored vectors. Raises ``ValueError`` if
    there are passages but none matches the encoder's dimension.
    """
    dimensions = chunks.select(F.array_size("embedding").alias("width"))
    if (
        dimensions.filter(F.col("width") == encoder.width).isEmpty()
        and not dimensions.isEmpty()
    ):
        raise ValueError(f"{encoder.name} is {encoder.width} wide, and no passage is")
    embedded_questions = materialize(
        embed(questions.filter(is_not_blank("question")), "question", encoder)
    )
    return filtered_search(embedded_questions, chunks, news, width=encoder.width)


def watchlist_search(
    questions: DataFrame,
    watchlist: DataFrame,
    chunks: DataFrame,
    news: DataFrame,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return up to ten passages per question, restricted to tickers on the user's watchlist."""
    valid_questions = filter_valid_questions(questions, width)
    question_users = valid_questions.select(
        "question_id", strip("email").alias("email")
    )
    tickers = materialize(
        _select_query_tickers(
            question_users.join(normalize_watchlist_entries(watchlist), "email")
        ).distinct()
    )
    corpus = chunks.select("id", "embedding", "article_id")
    hits = filtered_nearest(
        to_knn_queries(valid_questions, agent_hit_limit()),
        tickers,
        corpus,
        news,
        width=width,
        needs_article=True,
    )
    return join_hits_with_articles(to_hits(hits), news).select(
        *HIT_COLUMNS, "ticker", "title", "distance"
    )


def article_search(
    questions: DataFrame,
    article_vectors: DataFrame,
    chunks: DataFrame,
    news: DataFrame,
    k: int = DEFAULT_HITS,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return the top ``k`` stored articles per question, ranked by closest headline or passage vector."""
    headlines = article_vectors.selectExpr(
        "id", "embedding", "'headline' AS matched_on"
    )
    passages = chunks.selectExpr(
        "article_id AS id", "embedding", "'passage' AS matched_on"
    )
    corpus = headlines.unionByName(passages).withColumn("article_id", F.col("id"))
    valid_questions = filter_valid_questions(questions, width).withColumn(
        "ticker", F.lit(None).cast("string")
    )
    hits = filtered_nearest(
        to_knn_queries(valid_questions, k),
        _select_query_tickers(valid_questions),
        corpus,
        news,
        width=width,
        needs_article=True,
        repeated_ids=True,
    )
    return join_hits_with_articles(to_hits(hits), news).select(
        "question_id",
        "hit_rank",
        "article_id",
        "ticker",
        "title",
        "matched_on",
        "distance",
    )


def search_from_text(
    questions: DataFrame, chunks: DataFrame, encoder: Encoder, k: int = DEFAULT_HITS
) -> DataFrame:
    """Search without stored vectors by embedding questions and passages with the same encoder."""
    embedded_questions = embed(
        questions.filter(is_not_blank("question")), "question", encoder
    )
    texts = repartition_small_input(chunks.select("id", "article_id", "chunk_text"))
    corpus = embed(texts, "chunk_text", encoder).drop("chunk_text")
    hits = to_hits(
        nearest(to_knn_queries(embedded_questions, k), corpus, width=encoder.width)
    )
    return hits.select(*HIT_COLUMNS, "distance")


def research_brief(
    questions: DataFrame,
    chunks: DataFrame,
    news: DataFrame,
    prices: DataFrame,
    *,
    k: int = DEFAULT_HITS,
    days: int = 30,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return the nearest passages as context, plus the price change, for each question with a ticker."""
    valid_questions = filter_valid_questions(questions, width).filter(
        "ticker IS NOT NULL"
    )
    corpus = chunks.select(*_PASSAGE_COLUMNS)
    hits = to_hits(
        filtered_nearest(
            to_knn_queries(valid_questions, k),
            _select_query_tickers(valid_questions),
            corpus,
            news,
            width=width,
            needs_article=True,
        )
    )
    passages = hits.groupBy("question_id").agg(
        F.sort_array(
            F.collect_list(F.struct("hit_rank", "chunk_id", "chunk_text"))
        ).alias("hits")
    )

    briefs = valid_questions.select(
        "question_id", "ticker", utc_date("asked_at").alias("asked_on")
    )
    recent_prices = filter_bars_to_date_span(
        prices, briefs.select(F.date_sub("asked_on", days), "asked_on")
    )
    price_changes = (
        briefs.join(recent_prices.filter("close_price IS NOT NULL"), "ticker")
        .filter(
            F.col("trade_date").between(F.date_sub("asked_on", days), F.col("asked_on"))
        )
        .groupBy("question_id")
        .agg(*close_change_aggs())
    )
    return (
        briefs.join(passages, "question_id", "left")
        .join(price_changes, "question_id", "left")
        .select(
            "question_id",
            "ticker",
            F.coalesce("hits.chunk_id", F.array()).alias("chunk_ids"),
            F.concat_ws("\n\n", "hits.chunk_text").alias("context"),
            "last_close",
            "change_percent",
        )
    )


def _select_query_tickers(questions: DataFrame) -> DataFrame:
    return questions.select(F.col("question_id").alias("query_id"), "ticker")
