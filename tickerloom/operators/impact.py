"""Reports that relate news and research to price moves.

Articles are first aggregated to one row per ticker and day, so heavily covered tickers do not
skew joins or windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.text import normalize_symbol
from tickerloom.operators.news import daily_sentiment, latest_article_agg
from tickerloom.operators.partitioning import salted_join
from tickerloom.operators.prices import get_adjacent_closes, daily_returns

LARGE_MOVE_THRESHOLD = 0.05
MIN_CORRELATION_DAYS = 3


def _with_adjacent_closes(df: DataFrame, prices: DataFrame, id_col: str) -> DataFrame:
    closes = get_adjacent_closes(df, prices)
    return salted_join(df, closes, ["ticker", "day"], "left", salt_by=[id_col])


def news_price_reaction(news: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each dated article's price change from the last close before its date to the first after."""
    articles = news.filter("published_utc IS NOT NULL").select(
        "id", "ticker", "sentiment", utc_date("published_utc").alias("day")
    )
    before_close = F.col("before.close_price")
    after_close = F.col("after.close_price")
    return _with_adjacent_closes(articles, prices, "id").select(
        "id",
        "ticker",
        "sentiment",
        F.col("before.trade_date").alias("before_date"),
        before_close.alias("before_close"),
        F.col("after.trade_date").alias("after_date"),
        after_close.alias("after_close"),
        percent_change(before_close, after_close).alias("reaction_percent"),
    )


def note_performance(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the price change since the preceding close for each note or report with a symbol."""
    ticker_entries = entries.select(
        "kind",
        "entry_id",
        "email",
        normalize_symbol("symbol").alias("ticker"),
        utc_date("created_at").alias("day"),
    ).filter("ticker != ''")
    base_close = F.col("before.close_price")
    return _with_adjacent_closes(ticker_entries, prices, "entry_id").select(
        "kind",
        "entry_id",
        "email",
        "ticker",
        F.col("before.trade_date").alias("base_date"),
        base_close.alias("base_close"),
        "last_close",
        "peak_close",
        percent_change(base_close, F.col("last_close")).alias("change_percent"),
    )


def price_move_news(
    prices: DataFrame, news: DataFrame, threshold: float = LARGE_MOVE_THRESHOLD
) -> DataFrame:
    """Return daily moves of at least ``threshold``, with a summary of the news since the previous bar.

    Moves and daily news counts are unioned into one timeline per ticker, and a window backfills
    each day with the next move. This assigns weekend news to Monday's bar without a range join.
    """
    move = F.struct("trade_date", "previous_date", "daily_return").alias("move")
    moves = daily_returns(prices).filter(F.abs("daily_return") >= threshold)
    daily_news = daily_sentiment(news, latest_article_agg().alias("newest"))
    timeline = daily_news.unionByName(
        moves.select("ticker", F.col("trade_date").alias("news_date"), move),
        allowMissingColumns=True,
    )
    backfill_window = Window.partitionBy("ticker").orderBy(F.desc("news_date"))
    count_aggs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("article_count", "positive_count", "negative_count")
    ]
    return (
        timeline.withColumn("move", F.min("move").over(backfill_window))
        .filter("news_date > move.previous_date")
        .select("*", "move.*")
        .groupBy("ticker", "trade_date", "previous_date", "daily_return")
        .agg(*count_aggs, F.min("newest")["id"].alias("latest_article_id"))
    )


def sentiment_return_correlation(news: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between mean daily sentiment and daily return per ticker.

    Sentiment labels are scored 1, 0 or -1. The correlation is null if there are fewer than
    ``MIN_CORRELATION_DAYS`` days or either series is constant.
    """
    scores = (
        daily_sentiment(news)
        .withColumn(
            "article_count", F.expr("positive_count + neutral_count + negative_count")
        )
        .filter("article_count > 0")
        .withColumn(
            "score", F.expr("(positive_count - negative_count) / article_count")
        )
        .withColumnRenamed("news_date", "trade_date")
    )
    is_defined = (
        (F.count("*") >= MIN_CORRELATION_DAYS)
        & (F.min("score") < F.max("score"))
        & (F.min("daily_return") < F.max("daily_return"))
    )
    # In ANSI mode, corr() fails on a constant series even inside a conditional.
    correlation = F.try_divide(
        F.covar_pop("score", "daily_return"),
        F.stddev_pop("score") * F.stddev_pop("daily_return"),
    )
    return (
        scores.join(daily_returns(prices), ["ticker", "trade_date"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("article_count").alias("article_count"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )
