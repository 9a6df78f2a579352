"""Parse news feed responses, each containing a list of articles for one ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import parse_instant
from tickerloom.functions.json import parse_json
from tickerloom.functions.text import normalize_symbol, null_to_empty
from tickerloom.sources.responses import (
    delivery,
    extract_json_field,
    extract_json_items,
    with_document,
)

INSIGHTS_FIELD = "insights array<struct<ticker: string, sentiment: string, sentiment_reasoning: string>>"

ARTICLE_FIELDS = (
    "id string, title string, description string, author string, article_url string, "
    "published_utc string, publisher struct<name: string>, keywords array<string>, "
    f"{INSIGHTS_FIELD}"
)


def scan_news_feed(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per article, normalizing each response's ticker.

    The article is kept as raw JSON in ``payload`` to preserve fields that are not in the schema.
    """
    articles = with_document(responses, "results array<string>").select(
        "response_id",
        normalize_symbol("ticker").alias("ticker"),
        "fetched_at",
        F.posexplode(extract_json_items("results")).alias("item_index", "payload"),
    )
    return articles.select("*", delivery("response_id"))


def scan_articles_with_id(responses: DataFrame) -> DataFrame:
    """Return the articles with a non-null ``id``, leaving their other fields unparsed."""
    article_id = evaluate_once(extract_json_field("payload", "id")).alias("id")
    return scan_news_feed(responses).select("*", article_id).filter("id IS NOT NULL")


def get_ticker_insight(insights: Column, ticker: Column) -> Column:
    """Return the first insight that exactly matches ``ticker``, or null if there is none."""
    return F.get(
        insights, (F.array_position(insights["ticker"], ticker) - 1).cast("int")
    )


def flatten_news(raw_articles: DataFrame) -> DataFrame:
    """Parse ``payload`` into typed columns, including the sentiment for the row's ``ticker``."""
    insight = get_ticker_insight(F.col("_article.insights"), F.col("ticker"))
    article = evaluate_once(parse_json("payload", ARTICLE_FIELDS))
    return raw_articles.select("*", article.alias("_article")).select(
        *(name for name in raw_articles.columns if name != "id"),
        "_article.id",
        null_to_empty("_article.title").alias("title"),
        "_article.description",
        "_article.author",
        "_article.article_url",
        F.col("_article.publisher.name").alias("publisher_name"),
        F.coalesce("_article.keywords", F.array()).alias("keywords"),
        insight["sentiment"].alias("sentiment"),
        insight["sentiment_reasoning"].alias("sentiment_reasoning"),
        parse_instant(F.col("_article.published_utc")).alias("published_utc"),
    )


def to_news_rows(raw_articles: DataFrame, synced_at: Column) -> DataFrame:
    """Convert raw articles to rows with all columns of the news table."""
    storage_columns = {"keywords": F.to_json("keywords"), "synced_at": synced_at}
    return flatten_news(raw_articles).withColumns(storage_columns)
