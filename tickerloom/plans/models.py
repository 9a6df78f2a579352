"""Jobs that fit a model, store its output and record evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import sentiment, suggestions
from tickerloom.operators.partitioning import repartition_small_input
from tickerloom.schemas import TableSpec
from tickerloom.sources.lake import Lake

MODEL_REPORTS = TableSpec(
    "model_reports",
    {
        "model": "string",
        "cases": "bigint",
        "hits": "bigint",
        "hit_rate": "double",
        "path": "string",
    },
    key=("model",),
)

log = logging.getLogger(__name__)


def fill_sentiment(lake: Lake, news: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled articles published before ``train_before`` and predict sentiment for all articles.

    The fitted model is stored as a table. ``MODEL_REPORTS`` records its ``path`` and its accuracy
    on the remaining labelled articles. The predictions are stored and returned.
    """
    articles = sentiment.label_articles(repartition_small_input(news), train_before)
    weights_table = lake.table(sentiment.WORD_WEIGHTS)
    model = weights_table.replace(
        sentiment.fit_sentiment_model(articles.filter("subset = 'train'"))
    )
    predictions = sentiment.predict_sentiment(model, articles)
    stored_predictions = lake.table_for(
        predictions, "sentiment_predictions", key=["id"]
    ).replace(predictions)
    _write_model_report(
        lake,
        "sentiment",
        sentiment.evaluate_test_accuracy(stored_predictions),
        weights_table.path,
    )
    return stored_predictions


def evaluate_suggestions(lake: Lake, watchlist: DataFrame, top_k: int = 5) -> DataFrame:
    """Report the hit rate of ticker suggestions, holding out each user's latest ticker.

    The suggestions are stored and returned with the user's ``withheld_ticker``.
    """
    train, holdout = suggestions.split_leave_last_out(watchlist)
    suggested_tickers = suggestions.suggest_tickers(train, top_k).join(
        holdout, "email", "left"
    )
    table = lake.table_for(
        suggested_tickers, "ticker_suggestions", key=["email", "suggestion_rank"]
    )
    stored_suggestions = table.replace(suggested_tickers)
    _write_model_report(
        lake, "suggestions", suggestions.hit_rate(stored_suggestions, holdout)
    )
    return stored_suggestions


def _write_model_report(
    lake: Lake, model_name: str, metrics: DataFrame, path: str | None = None
) -> None:
    hit_rate = F.try_divide("hits", "cases")
    report_columns = {
        "model": F.lit(model_name),
        "hit_rate": hit_rate,
        "path": F.lit(path),
    }
    report = (
        lake.table(MODEL_REPORTS).merge(metrics.withColumns(report_columns)).first()
    )
    log.info(
        "The %s model got %d of %d held-out cases right",
        model_name,
        report.hits,
        report.cases,
    )
