"""Nearest-neighbour search with per-query filters on article metadata.

The filters apply to the news table, while the vectors are in a much larger table, so the goal is to
join the two without shuffling vectors. In addition to the inputs of ``operators.nearest``, ``tickers``
has one ``(query_id, ticker)`` row for each ticker a query may match. A null ticker matches any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.nearest import nearest, part_of
from tickerloom.operators.partitioning import (
    broadcast_if_small,
    filter_by_keys,
    fits_broadcast,
    is_small_input,
)
from tickerloom.operators.ranking import top_k
from tickerloom.runtime import materialize

# Shortlists over-fetch by this multiple of k, enough to post-filter when only a few percent of rows match.
SHORTLIST_FACTOR = 90


def filtered_nearest(
    queries: DataFrame,
    tickers: DataFrame,
    corpus: DataFrame,
    news: DataFrame,
    *,
    width: int,
    needs_article: bool = False,
    repeated_ids: bool = False,
) -> DataFrame:
    """Like ``nearest``, with filters, for a corpus with ``article_id``. A missing article fails any filter.

    The news is first prefiltered to the articles that some query could match. If the result can be
    broadcast, vectors are joined and scored without a shuffle. Otherwise each query gets an unfiltered
    shortlist, which gives its exact result if enough hits pass the filters. The news is then prefiltered
    again for the remaining, highly selective queries. Vectors are only shuffled, without their text,
    if it is still too large to broadcast.

    Args:
        needs_article: Whether to exclude vectors whose article is missing, even for unfiltered queries.
    """
    missing_bounds = {
        name: F.lit(None).cast("long")
        for name in ("earliest", "latest")
        if name not in queries.columns
    }
    queries = queries.withColumns(missing_bounds)

    def join_and_search(
        query_df: DataFrame, vectors: DataFrame, articles: DataFrame, how: str
    ) -> DataFrame:
        enriched = vectors.join(articles, "article_id", how).withColumn(
            "part", part_of("ticker")
        )
        scope = tickers.select(
            "query_id", F.when(F.isnotnull("ticker"), part_of("ticker")).alias("part")
        )
        return nearest(
            query_df,
            enriched.drop("ticker"),
            width=width,
            scope=scope,
            repeated_ids=repeated_ids,
        )

    articles = prefilter_articles(
        news, queries.join(tickers, "query_id"), needs_article
    )
    if fits_broadcast(articles):
        return join_and_search(
            queries, corpus, F.broadcast(articles), "inner" if needs_article else "left"
        )

    shortlist_queries = queries.select(
        "query_id", "embedding", (F.col("k") * SHORTLIST_FACTOR).alias("k")
    )
    shortlists = materialize(
        nearest(shortlist_queries, corpus, width=width, repeated_ids=repeated_ids)
    )
    resolved_hits = materialize(
        _finalize_shortlist_hits(shortlists, queries, tickers, articles, needs_article)
    )
    remaining_queries = materialize(
        queries.join(resolved_hits, "query_id", "left_anti")
    )
    if remaining_queries.isEmpty():
        return resolved_hits
    articles = prefilter_articles(
        news, remaining_queries.join(tickers, "query_id"), needs_article
    )
    if fits_broadcast(articles):
        return resolved_hits.unionByName(
            join_and_search(remaining_queries, corpus, F.broadcast(articles), "inner")
        )
    hits = join_and_search(
        remaining_queries, corpus.drop("chunk_text"), articles, "inner"
    )
    return resolved_hits.unionByName(
        with_chunk_text(materialize(hits), corpus)
        if "chunk_text" in corpus.columns
        else hits
    )


def prefilter_articles(
    news: DataFrame, filters: DataFrame, include_unfiltered: bool = False
) -> DataFrame:
    """Return ``article_id``, ``ticker`` and ``moment`` for a superset of the articles matching any filter.

    ``filters`` has ``ticker``, ``earliest`` and ``latest``. A row where all three are null selects no
    articles unless ``include_unfiltered`` is set.
    """
    articles = news.selectExpr(
        "id AS article_id", "ticker", "unix_micros(published_utc) AS moment"
    )
    wildcard_filters = filters.filter("ticker IS NULL")
    if is_small_input(news) or (include_unfiltered and not wildcard_filters.isEmpty()):
        return articles
    bounds = wildcard_filters.filter("coalesce(earliest, latest) IS NOT NULL")
    min_time, max_time = bounds.selectExpr(
        f"min(nvl(earliest, {-2**63}))", f"max(nvl(latest, {2**63 - 1}))"
    ).first()
    requested_tickers = (
        filters.filter("ticker IS NOT NULL")
        .select("ticker", F.lit(True).alias("is_named"))
        .distinct()
    )
    is_candidate = F.col("is_named") | F.col("moment").between(
        F.lit(min_time), F.lit(max_time)
    )
    return (
        articles.join(broadcast_if_small(requested_tickers), "ticker", "left")
        .filter(is_candidate)
        .drop("is_named")
    )


def with_chunk_text(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join ``chunk_text`` onto materialized hits by ``id``."""
    return hits.join(
        filter_by_keys(chunks.select("id", "chunk_text"), hits, ["id"]), "id", "left"
    )


def _finalize_shortlist_hits(
    shortlists: DataFrame,
    queries: DataFrame,
    tickers: DataFrame,
    articles: DataFrame,
    needs_article: bool,
) -> DataFrame:
    """Return the final hits for queries where all, or at least ``k``, shortlisted hits pass the filters."""
    shortlisted_articles = filter_by_keys(
        articles, shortlists, ["article_id"]
    ).withColumn("is_stored", F.lit(True))
    allowed_tickers = tickers.toDF("asker", "allowed")
    filtered_hits = materialize(
        shortlists.join(shortlisted_articles, "article_id", "left")
        .join(
            allowed_tickers,
            F.expr("asker = query_id AND (allowed IS NULL OR allowed = ticker)"),
            "left_semi",
        )
        .join(queries.drop("embedding"), "query_id")
        .filter(
            "(earliest IS NULL OR moment >= earliest) AND (latest IS NULL OR moment <= latest)"
        )
        .filter(F.col("is_stored") | F.lit(not needs_article))
    )
    hit_counts = filtered_hits.groupBy("query_id", "k").agg(
        F.count("*").alias("passed")
    )
    resolved_queries = hit_counts.join(
        shortlists.groupBy("query_id").count(), "query_id"
    ).filter("passed >= least(k, count)")
    max_k = queries.agg(F.max("k")).first()[0] or 1
    ranked = top_k(
        filtered_hits.join(resolved_queries, "query_id", "left_semi"),
        ["query_id"],
        ["rank"],
        max_k,
        "rank",
    )
    return ranked.filter("rank <= k").select(*shortlists.columns)
