from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from tests.builders import article, entry
from tests.support import at, frame, rows_of, read_table_rows, collect_tuples
from tickerloom.operators.nearest import nearest
from tickerloom.operators.sentiment import (
    WORD_WEIGHTS,
    fit_sentiment_model,
    label_articles,
    predict_sentiment,
)
from tickerloom.operators.suggestions import (
    NUM_FACTORS,
    rank_unwatched_tickers,
    suggest_tickers,
)
from tickerloom.plans.models import MODEL_REPORTS, evaluate_suggestions, fill_sentiment
from tickerloom.queries.news import TRAIN_BEFORE, sentiment_fill_model
from tickerloom.queries.watchlists import watchlist_suggestions
from tickerloom.schemas import NEWS, SENTIMENTS, WATCHLIST
from tickerloom.sources.lake import Snapshot


def test_sentiment_model_trained_on_1000_examples_beats_majority_baseline(
    spark, lake, data_root
):
    news_df = Snapshot(spark, str(data_root / "sf0.1"))[NEWS]
    excess_train_df = (
        label_articles(news_df, TRAIN_BEFORE)
        .filter("subset = 'train'")
        .orderBy("id")
        .offset(1000)
    )
    news_df = news_df.join(excess_train_df, "id", "left_anti")
    rows = rows_of(fill_sentiment(lake, news_df, TRAIN_BEFORE))
    majority_label = Counter(
        row["label"] for row in rows if row["subset"] == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row["subset"] == "test"]
    hits = sum(row["predicted"] == row["label"] for row in test_rows)
    assert hits - sum(
        row["label"] == majority_label for row in test_rows
    ) >= 0.35 * len(test_rows)

    (report,) = rows_of(lake.table(MODEL_REPORTS).read())
    assert (report["cases"], report["hits"]) == (len(test_rows), hits)
    rescored_df = predict_sentiment(
        lake.table(WORD_WEIGHTS).read(), label_articles(news_df, TRAIN_BEFORE)
    )
    assert collect_tuples(rescored_df, "id", "predicted") == sorted(
        (row["id"], row["predicted"]) for row in rows
    )


def test_every_article_gets_a_deterministic_prediction(spark, data_dir):
    rows = collect_tuples(sentiment_fill_model(spark, data_dir))
    assert rows == collect_tuples(sentiment_fill_model(spark, data_dir))
    articles = sorted(read_table_rows(data_dir, NEWS), key=lambda row: row["id"])
    for stored, (article_id, subset, label, predicted, confidence) in zip(
        articles, rows, strict=True
    ):
        is_before_cutoff = (
            stored["published_utc"] and stored["published_utc"] < TRAIN_BEFORE
        )
        assert (article_id, label) == (
            stored["id"],
            stored["sentiment"] if stored["sentiment"] in SENTIMENTS else None,
        )
        assert subset == (
            "unlabelled" if not label else "train" if is_before_cutoff else "test"
        )
        assert predicted in SENTIMENTS and 0.33 <= confidence <= 1


@pytest.mark.parametrize("trained", [0, 3])
def test_sentiment_handles_missing_classes_and_empty_text(spark, lake, trained):
    news = [
        article(str(n), sentiment="negative", published_utc=at(-1))
        for n in range(trained)
    ]
    predictions_df = fill_sentiment(
        lake, frame(spark, NEWS, [*news, article("empty", title="")]), at()
    )
    labels = {label for (label,) in collect_tuples(predictions_df, "predicted")}
    assert labels == {"negative"} if trained else labels <= set(SENTIMENTS)


def test_sentiment_model_learns_every_predictive_word_in_large_vocabulary(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase[:14], repeat=4)]
    label_words = {
        label: words[index :: len(SENTIMENTS)] for index, label in enumerate(SENTIMENTS)
    }
    examples = [
        (f"{n} {' '.join(label_words[label])}", label)
        for label in SENTIMENTS
        for n in range(12)
    ]
    model = fit_sentiment_model(frame(spark, "text string, label string", examples))
    test_df = frame(
        spark,
        "id string, label string, text string",
        [(w, label, w) for label in label_words for w in label_words[label]],
    )
    assert (
        predict_sentiment(model, test_df).filter("predicted = label").count()
        == len(words)
        > 30_000
    )


def validate_and_count_hits(entries, suggestions_df):
    """Validate each user's suggestions and return the hit counts of the model and the popularity baseline."""
    watchlists = defaultdict(dict)
    for row in sorted(entries, key=lambda row: row["updated_at"]):
        if ticker := row["symbol"].strip().upper():
            watchlists[row["email"]][ticker] = row["updated_at"]
    held_out = {
        user: max(sorted(watched), key=watched.get)
        for user, watched in watchlists.items()
        if len(watched) >= 3
    }
    train_tickers = {
        user: watched.keys() - {held_out.get(user)}
        for user, watched in watchlists.items()
    }
    watcher_counts = Counter(
        ticker for watched in train_tickers.values() for ticker in watched
    )
    popularity_ranking = [ticker for ticker, _ in watcher_counts.most_common()]

    user_suggestions = defaultdict(list)
    for user, rank, ticker, score, held_out_ticker in collect_tuples(suggestions_df):
        assert (rank, held_out_ticker) == (
            len(user_suggestions[user]) + 1,
            held_out.get(user),
        )
        user_suggestions[user].append((-score, ticker))
    hits = baseline_hits = 0
    for user, watched in train_tickers.items():
        candidates = [ticker for ticker in popularity_ranking if ticker not in watched]
        suggested = {ticker for _, ticker in user_suggestions[user]}
        assert user_suggestions[user] == sorted(user_suggestions[user])
        assert suggested <= set(candidates) and len(suggested) == min(
            5, len(candidates)
        )
        hits += held_out.get(user) in suggested
        baseline_hits += held_out.get(user) in candidates[:5]
    return hits, baseline_hits


def test_suggestions_beat_popularity_baseline(spark, lake, data_root):
    data_dir = str(data_root / "sf0.1")
    suggestions_df = evaluate_suggestions(lake, Snapshot(spark, data_dir)[WATCHLIST])
    hits, baseline_hits = validate_and_count_hits(
        read_table_rows(data_dir, WATCHLIST), suggestions_df
    )
    assert hits > 1.5 * baseline_hits
    assert collect_tuples(lake.table(MODEL_REPORTS).read(), "hits") == [(hits,)]


def test_suggestions_are_independent_of_partitioning(spark, lake, data_dir):
    suggestions_df = watchlist_suggestions(spark, data_dir)
    validate_and_count_hits(read_table_rows(data_dir, WATCHLIST), suggestions_df)
    repartitioned_df = evaluate_suggestions(
        lake, Snapshot(spark, data_dir)[WATCHLIST].repartition(5)
    )
    assert collect_tuples(repartitioned_df) == collect_tuples(suggestions_df)


def test_suggests_remaining_ticker_when_user_watches_almost_all(spark, lake):
    entries = [entry(f"T{n:03}", "desk@test.example") for n in range(200)]
    entries += [
        entry("t199"),
        entry("T199"),
        entry("RARE", "b@test.example"),
        entry(" ", "c@test.example"),
    ]
    suggestions_df = evaluate_suggestions(lake, frame(spark, WATCHLIST, entries))
    validate_and_count_hits(entries, suggestions_df)
    assert collect_tuples(
        suggestions_df.filter("email = 'desk@test.example'"), "ticker"
    ) == [("RARE",)]


def test_suggests_cooccurring_tickers_added_far_apart(spark):
    interactions = [("new", "FIRST", at())] + [
        (f"other{n}", "POPULAR", at()) for n in range(60)
    ]
    for n in range(40):
        tickers = ["FIRST", *(f"OWN{n}.{position}" for position in range(8)), "LAST"]
        interactions += [
            (f"user{n}", ticker, at(position))
            for position, ticker in enumerate(tickers)
        ]
    suggestions_df = suggest_tickers(
        frame(spark, "email string, ticker string, updated_at timestamp", interactions),
        1,
    )
    assert collect_tuples(suggestions_df.filter("email = 'new'"), "ticker") == [
        ("LAST",)
    ]


def test_pruning_low_norm_factors_matches_brute_force_ranking(spark, monkeypatch):
    rng = np.random.default_rng(3)
    item_factors = (
        rng.normal(size=(9000, NUM_FACTORS))
        * rng.permutation(0.999 ** np.arange(9000))[:, None]
    )
    user_factors = rng.normal(size=(40, NUM_FACTORS))
    # User 0 has a zero vector, and user 1 only weights a dimension unique to the lowest-norm items.
    item_factors[:, 0], item_factors[-3:], user_factors[:2] = 0, 0, 0
    item_factors[-3:, 0], user_factors[1, 0] = 1e-4, 1
    watchlists = [set(rng.choice(8000, 4).tolist()) | {1} for _ in user_factors]
    watchlists[2] = set(np.argsort(-item_factors @ user_factors[2])[:3000].tolist())
    comparison_counts = []

    def nearest_spy(queries, corpus, **kwargs):
        comparison_counts.append(queries.count() * corpus.count())
        return nearest(queries, corpus, **kwargs)

    monkeypatch.setattr("tickerloom.operators.suggestions.nearest", nearest_spy)
    users = [
        (f"u{n:02}", n, len(watchlists[n]), user_vector.tolist())
        for n, user_vector in enumerate(user_factors)
    ]
    tickers = [
        (f"T{n:04}", n + 1, item_vector.tolist())
        for n, item_vector in enumerate(item_factors)
    ]
    interactions = [
        (f"u{n:02}", f"T{item:04}")
        for n, watched in enumerate(watchlists)
        for item in watched
    ]
    suggestions_df = rank_unwatched_tickers(
        frame(
            spark, "email string, user long, count long, features array<double>", users
        ),
        frame(spark, "ticker string, item long, features array<double>", tickers),
        frame(spark, "email string, ticker string", interactions),
        5,
    )
    expected = []
    for n, user_vector in enumerate(user_factors):
        unwatched = [
            item
            for item in np.argsort(-item_factors @ user_vector, kind="stable")
            if item not in watchlists[n]
        ]
        expected += [
            (f"u{n:02}", rank, f"T{item:04}")
            for rank, item in enumerate(unwatched[:5], 1)
        ]
    assert (
        collect_tuples(suggestions_df, "email", "suggestion_rank", "ticker") == expected
    )
    assert sum(comparison_counts) < len(users) * len(tickers) / 3
