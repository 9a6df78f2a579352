import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, insulting, ordinary, stored
from tests.support import frame, get_physical_plan, rows_of, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
TRAINING_DOCS = [
    (n, (insulting if n % 5 == 0 else ordinary)(n, random.Random(n).randint(10, 400)))
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n, _ in TRAINING_DOCS),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (500, 0),
    ]
    docs_df = documents(spark, [*TRAINING_DOCS, (500, None)])
    return train_toxicity_model(
        docs_df, frame(spark, LABELS_SCHEMA, labels), sample_rows=60
    )


def test_classifies_unseen_texts_of_varying_length(spark, model):
    texts = [
        generate_text(1000 + num_words, num_words)
        for num_words in (12, 100, 1000, 50_000)
        for generate_text in (ordinary, insulting)
    ]
    scores = collect_tuples(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score >= 0.7 for _, score in scores] == [False, True] * 4


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        (1, ordinary(1, 32_000)),
        (2, f"{ordinary(1, 32_000)} {insulting(2, 32).upper()}"),
    ]
    result_df = score_toxicity(documents(spark, rows), model)
    assert collect_tuples(result_df, "doc_id", "n_windows", "toxic_windows") == [
        (1, 4000, 0),
        (2, 4004, 4),
    ]


def test_edge_case_rows_score_low_without_shuffle(spark, model):
    result_df = score_toxicity(
        frame(
            spark,
            "doc_id long, text string",
            [(None, text) for text in EDGE_CASE_TEXTS * 2],
        ),
        model,
    )
    assert [0 < row["score"] < 0.2 for row in rows_of(result_df)] == [True] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_near_duplicate_toxic_texts_do_not_bias_benign_words(spark):
    benign_text = " ".join(
        f"{letter}harmless" for letter in "abcdefghijklmnopqrstuvwxyz"
    )
    near_duplicates = [
        (1000 + 5 * n, f"{benign_text} {insulting(1, 60)} {n}") for n in range(50)
    ]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 5 == 0)) for n, _ in TRAINING_DOCS + near_duplicates],
    )
    model = train_toxicity_model(
        documents(spark, TRAINING_DOCS + near_duplicates), labels_df
    )
    assert collect_tuples(
        score_toxicity(documents(spark, [(1, benign_text)]), model), "toxic_windows"
    ) == [(0,)]


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(n, 0) for n in range(20)], 0, 0.1)]
)
def test_missing_label_class_yields_constant_score(spark, labels, low, high):
    docs_df = documents(spark, TRAINING_DOCS[:20])
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, labels))
    )
    [(score,)] = collect_tuples(scores_df.select("score").distinct())
    assert low <= score <= high


def test_query_meets_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(stored(data_dir, "labels", "doc_id", "toxic"))
    rows = rows_of(queries.toxicity_scores(spark, data_dir))
    assert sorted((row["doc_id"],) for row in rows) == sorted(
        stored(data_dir, "documents", "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    # The recall threshold is lower because about 5% of texts labelled toxic contain no toxic words.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
