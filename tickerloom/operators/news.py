"""Reports over the stored news articles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import timestamp_literal, utc_date
from tickerloom.functions.json import parse_json
from tickerloom.functions.text import strip
from tickerloom.operators.ranking import top_k
from tickerloom.schemas import SENTIMENTS
from tickerloom.sources.news_feed import INSIGHTS_FIELD, get_ticker_insight

NEWS_PER_TICKER = 50


def newest_first_order(id_col: str = "id") -> list[Column]:
    return [F.desc("published_utc"), F.asc(id_col)]


def latest_article_agg(*columns: str) -> Column:
    """Aggregate to a struct with the latest article's ``id`` and ``columns``, breaking ties by id."""
    return F.min(
        F.struct((-F.unix_micros("published_utc")).alias("age"), "id", *columns)
    )


def sentiment_count_aggs() -> list[Column]:
    """Return aggregates for the total article count and the count per sentiment label (exact match)."""
    label_counts = [
        F.count_if(F.col("sentiment") == label).alias(f"{label}_count")
        for label in SENTIMENTS
    ]
    return [F.count("*").alias("article_count"), *label_counts]


def daily_sentiment(articles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count articles and sentiment labels per ticker and UTC publication date."""
    return (
        articles.filter("published_utc IS NOT NULL")
        .groupBy("ticker", utc_date("published_utc").alias("news_date"))
        .agg(*sentiment_count_aggs(), *extra_aggs)
    )


def recent_news(
    news: DataFrame, limit: int = NEWS_PER_TICKER, since: datetime | None = None
) -> DataFrame:
    """Return the latest articles per ticker, ranked in ``news_rank``. Undated articles are excluded."""
    published_at = F.col("published_utc")
    dated_news = news.filter(
        published_at >= timestamp_literal(since) if since else published_at.isNotNull()
    )
    return top_k(dated_news, ["ticker"], newest_first_order(), limit, "news_rank")


def extract_article_tickers(news: DataFrame) -> DataFrame:
    """Extract the sorted, distinct tickers from each article's payload into ``members``."""
    raw_tickers = parse_json("payload", "tickers array<string>")["tickers"]
    tickers = F.sort_array(F.array_distinct(F.array_compact(raw_tickers)))
    return news.select(evaluate_once(tickers).alias("members")).filter(
        "size(members) > 0"
    )


def article_ticker_mentions(news: DataFrame) -> DataFrame:
    """Return one row per article and ticker it lists or is filed under, with that ticker's sentiment."""
    article = parse_json("payload", f"tickers array<string>, {INSIGHTS_FIELD}")
    tickers = F.array_union(
        F.array("filed_under"), F.coalesce("article.tickers", F.array())
    )
    insight = get_ticker_insight(F.col("article.insights"), F.col("ticker"))
    return (
        news.select(
            F.col("id").alias("article_id"),
            F.col("ticker").alias("filed_under"),
            "published_utc",
            evaluate_once(article).alias("article"),
        )
        .withColumn("ticker", F.explode(tickers))
        .filter("ticker IS NOT NULL")
        .select(
            "article_id",
            "ticker",
            F.expr("ticker = filed_under AS is_filed_under"),
            insight["sentiment"].alias("sentiment"),
            insight["sentiment_reasoning"].alias("sentiment_reasoning"),
            "published_utc",
        )
    )


def ticker_keywords(news: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top keywords by article count per ticker and UTC month, trimmed and lowercased."""
    raw_keywords = parse_json("keywords", "array<string>")
    keywords = F.array_distinct(
        F.transform(raw_keywords, lambda keyword: F.lower(strip(keyword)))
    )
    counts = (
        news.filter("published_utc IS NOT NULL")
        .select(
            "ticker",
            F.trunc(utc_date("published_utc"), "month").alias("month_start"),
            F.explode(keywords).alias("keyword"),
        )
        .filter("keyword != ''")
        .groupBy("ticker", "month_start", "keyword")
        .agg(F.count("*").alias("article_count"))
    )
    order_by = [F.desc("article_count"), "keyword"]
    ranked = top_k(counts, ["ticker", "month_start"], order_by, limit, "keyword_rank")
    return ranked.select(
        "ticker", "month_start", "keyword_rank", "keyword", "article_count"
    )
