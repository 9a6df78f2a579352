"""A sentiment classifier trained on the labels provided by the news feed.

Uses naive Bayes with each word weighted by its chi-squared association with the labels, so names
and other rare words add no noise. The model is a table of any size with one row per word, applied
with a join. Weights are fixed-point integers, so training and scoring are deterministic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import timestamp_literal
from tickerloom.operators.partitioning import lookup_join
from tickerloom.runtime import materialize
from tickerloom.schemas import SENTIMENTS, TableSpec

# With three labels, a word that is independent of them exceeds this with probability about 1/150.
CHI_SQUARED_THRESHOLD = 10
SMOOTHING = 2

# Per-label log weights for each word, scaled by 1e6. The empty word holds the priors and is added to every text.
WORD_WEIGHTS = TableSpec(
    "sentiment_weights",
    {"word": "string", **dict.fromkeys(SENTIMENTS, "bigint")},
    key=("word",),
)

_FIXED_POINT_SCALE = 1e6


def label_articles(news: DataFrame, train_before: datetime) -> DataFrame:
    """Return each article's ``text``, ``label`` and ``subset`` ('train', 'test' or 'unlabelled')."""
    is_labelled = F.col("sentiment").isin(*SENTIMENTS)
    is_before_cutoff = F.col("published_utc") < timestamp_literal(train_before)
    subset = F.when(is_labelled & is_before_cutoff, "train").when(is_labelled, "test")
    return news.select(
        "id",
        subset.otherwise("unlabelled").alias("subset"),
        F.when(is_labelled, F.col("sentiment")).alias("label"),
        F.concat_ws(" ", "title", "description").alias("text"),
    )


def fit_sentiment_model(examples: DataFrame) -> DataFrame:
    """Fit ``WORD_WEIGHTS`` on the examples, deduplicated by ``text`` and ``label``."""
    training_data = materialize(examples.select("text", "label").distinct())
    label_counts = dict.fromkeys(SENTIMENTS, 0) | dict(
        training_data.groupBy("label").count().collect()
    )
    priors = {
        label: (count + 1) / (sum(label_counts.values()) + len(label_counts))
        for label, count in label_counts.items()
    }
    word_counts = (
        training_data.select("label", F.explode(_distinct_words()).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("texts"),
            *(F.count_if(F.col("label") == label).alias(label) for label in SENTIMENTS),
        )
    )
    expected_counts = {label: F.col("texts") * prior for label, prior in priors.items()}
    chi_squared = sum(
        (F.col(label) - expected) ** 2 / expected
        for label, expected in expected_counts.items()
    )

    def to_fixed_point(label: str, value: Column) -> Column:
        return F.round(value * _FIXED_POINT_SCALE).cast("bigint").alias(label)

    weight_columns = [
        to_fixed_point(
            label,
            (1 - CHI_SQUARED_THRESHOLD / chi_squared)
            * F.log((F.col(label) + SMOOTHING) / (expected + SMOOTHING)),
        )
        for label, expected in expected_counts.items()
    ]
    log_priors = [
        to_fixed_point(label, F.log(F.lit(prior))) for label, prior in priors.items()
    ]
    significant_words = word_counts.filter(chi_squared > CHI_SQUARED_THRESHOLD).select(
        "word", *weight_columns
    )
    return significant_words.union(
        examples.sparkSession.range(1, numPartitions=1).select(F.lit(""), *log_priors)
    )


def predict_sentiment(weights: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace each article's ``text`` with the ``predicted`` label and its probability, ``confidence``."""
    passthrough_columns = articles.drop("text").columns
    words = articles.select(
        *passthrough_columns,
        F.explode(F.array_append(_distinct_words(), "")).alias("word"),
    )
    log_scores = F.array(
        *(F.sum(label) / _FIXED_POINT_SCALE for label in SENTIMENTS)
    ).alias("totals")
    scored = (
        lookup_join(words, weights, ["word"], salt_by=["id"])
        .groupBy(*passthrough_columns)
        .agg(log_scores)
    )
    max_score = F.array_max("totals")
    return scored.select(
        *passthrough_columns,
        F.element_at(
            F.lit(list(SENTIMENTS)), F.array_position("totals", max_score).cast("int")
        ).alias("predicted"),
        (
            1
            / F.aggregate(
                "totals", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        ).alias("confidence"),
    )


def evaluate_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of 'test' articles and how many were predicted correctly."""
    test_predictions = predictions.filter("subset = 'test'")
    return test_predictions.selectExpr(
        "count(*) AS cases", "count_if(predicted = label) AS hits"
    )


def _distinct_words() -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
