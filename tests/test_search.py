import re
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import article, bar, chunk_row, entry, question
from tests.support import at, frame, rows_of, read_table_rows, collect_tuples
from tickerloom.functions.encoders import get_encoder
from tickerloom.operators import search
from tickerloom.queries.search import search_from_text
from tickerloom.schemas import (
    ARTICLE_VECTORS,
    CHUNK_VECTORS,
    NEWS,
    PRICES,
    QUESTIONS,
    WATCHLIST,
)

X_UNIT_VECTOR = [1.0, 0.0]


@pytest.fixture
def corpus(spark):
    """Return chunks at increasing angles from ``X_UNIT_VECTOR`` and their news; the nearest chunk has no article."""
    chunks = [
        chunk_row(article_id, 0, [1.0, slope])
        for slope, article_id in enumerate(["gone", "a", "b", "undated"])
    ]
    news = [
        article("a", "AAA", published_utc=at(10)),
        article("b", "BBB", published_utc=at(20)),
        article("undated", "AAA"),
    ]
    return frame(spark, CHUNK_VECTORS, [*chunks, chunk_row("a", 1, [0.0, 0.0])]), frame(
        spark, NEWS, news
    )


def collect_hit_articles(hits):
    articles = {}
    for question_id, _, article_id in collect_tuples(
        hits, "question_id", "hit_rank", "article_id"
    ):
        articles.setdefault(question_id, []).append(article_id)
    return articles


def test_semantic_search_returns_orphaned_chunks(spark, corpus):
    hits = search.semantic_search(
        search.create_question_df(spark, "Why?", X_UNIT_VECTOR, top_k=2),
        *corpus,
        width=2
    )
    assert collect_tuples(hits, "hit_rank", "chunk_id", "ticker") == [
        (1, "gone_0", None),
        (2, "a_0", "AAA"),
    ]


def test_rejects_invalid_questions_and_does_not_cap_top_k(spark, corpus):
    rows = [
        question(1, X_UNIT_VECTOR, question=" 　"),
        question(2, None),
        question(3, [0.0, 0.0]),
        question(4, X_UNIT_VECTOR, top_k=0),
        question(5, X_UNIT_VECTOR, top_k=2**31 - 1),
    ]
    questions = frame(spark, QUESTIONS, rows)
    hits = search.semantic_search(questions, *corpus, width=2)
    assert collect_hit_articles(hits) == {5: ["gone", "a", "b", "undated"]}
    reasons = [
        reason
        for _, reason in collect_tuples(
            questions.select("question_id", search.question_rejection_reason(2))
        )
    ]
    assert reasons == [
        "blank_question",
        "unusable_vector",
        "unusable_vector",
        None,
        None,
    ]


def test_filters_use_stored_article_metadata(spark, corpus):
    rows = [
        question(1, X_UNIT_VECTOR, ticker=" aaa "),
        question(2, X_UNIT_VECTOR, ticker="OLD"),
        question(3, X_UNIT_VECTOR, ticker="\t", top_k=-2),
        question(4, X_UNIT_VECTOR, published_after=at(10), published_before=at(10)),
        question(5, X_UNIT_VECTOR, published_after=at(11)),
        question(6, X_UNIT_VECTOR, published_after=at(20), published_before=at(10)),
    ]
    hits = search.filtered_search(frame(spark, QUESTIONS, rows), *corpus, width=2)
    assert collect_hit_articles(hits) == {
        1: ["a", "undated"],
        3: ["gone"],
        4: ["a"],
        5: ["b"],
    }


def test_watchlist_search_deduplicates_normalized_tickers(spark, corpus):
    watchlist = frame(
        spark, WATCHLIST, [entry("aaa"), entry("AAA "), entry("BBB", "A@test.example")]
    )
    questions = frame(
        spark,
        QUESTIONS,
        [
            question(1, X_UNIT_VECTOR, email=" a@test.example"),
            question(2, X_UNIT_VECTOR),
        ],
    )
    assert collect_hit_articles(
        search.watchlist_search(questions, watchlist, *corpus, width=2)
    ) == {1: ["a", "undated"]}


def test_article_search_deduplicates_and_prefers_headline_on_tie(spark, corpus):
    headlines = [{"id": "a", "embedding": [2.0, 2.0]}] * 2 + [
        {"id": "b", "embedding": [0.0, 1.0]}
    ]
    questions = frame(spark, QUESTIONS, [question(1, X_UNIT_VECTOR)])
    hits = search.article_search(
        questions, frame(spark, ARTICLE_VECTORS, headlines), *corpus, 2, 2
    )
    expected = [(1, "a", "headline"), (2, "b", "passage")]
    assert collect_tuples(hits, "hit_rank", "article_id", "matched_on") == expected


def test_returns_empty_brief_for_ticker_without_passages_or_bars(spark, corpus):
    rows = [
        question(1, X_UNIT_VECTOR, ticker="aaa"),
        question(2, X_UNIT_VECTOR, ticker="NONE"),
        question(3, X_UNIT_VECTOR),
    ]
    bars = [
        bar("AAA", 2, 10.0),
        bar("AAA", 23, 15.0),
        bar("AAA", 24, None),
        bar("AAA", 25, 99.0),
    ]
    briefs = search.research_brief(
        frame(spark, QUESTIONS, rows), *corpus, frame(spark, PRICES, bars), width=2
    )
    assert collect_tuples(briefs) == [
        (
            1,
            "AAA",
            ["a_0", "undated_0"],
            "Passage 0 of a\n\nPassage 0 of undated",
            15.0,
            50.0,
        ),
        (2, "NONE", [], "", None, None),
    ]


def test_search_from_text_matches_brute_force_and_favours_token_overlap(
    spark, data_dir
):
    def tokenize(text):
        return set(re.findall(r"[^\W\d_]+", text.lower()))

    chunks = dict(
        sorted(
            (r["id"], r["chunk_text"]) for r in read_table_rows(data_dir, CHUNK_VECTORS)
        )
    )
    chunk_tokens = {chunk_id: tokenize(text) for chunk_id, text in chunks.items()}
    vectors = get_encoder().encode(pa.array(chunks.values()))
    hits = rows_of(search_from_text(spark, data_dir).orderBy("hit_rank"))
    questions = [
        row
        for row in read_table_rows(data_dir, QUESTIONS)
        if (row["question"] or "").strip()
    ]
    assert len(hits) == 5 * len(questions)

    overlap_gains = []
    for row in questions:
        distances = np.round(
            1 - vectors @ get_encoder().encode(pa.array([row["question"]]))[0], 12
        )
        top_ids = [chunk_id for _, chunk_id in sorted(zip(distances, chunks))[:5]]
        assert [
            hit["chunk_id"] for hit in hits if hit["question_id"] == row["question_id"]
        ] == top_ids
        query_tokens = tokenize(row["question"])
        overlap = {
            chunk_id: len(query_tokens & tokens) / len(query_tokens)
            for chunk_id, tokens in chunk_tokens.items()
        }
        overlap_gains.append(mean(map(overlap.get, top_ids)) - mean(overlap.values()))
    assert mean(overlap_gains) >= 0.1


def test_encode_and_search_ignores_existing_embeddings_and_applies_filters(
    spark, corpus
):
    class KeywordCountEncoder:
        name, width = "compass", 2

        def encode(self, texts):
            return np.array(
                [
                    [text.count("east"), text.count("north")]
                    for text in texts.to_pylist()
                ],
                float,
            )

    cases = [("north", None), ("east", " aaa"), ("no direction", None), (" ", None)]
    rows = [
        question(n, X_UNIT_VECTOR, question=text, ticker=ticker, top_k=3)
        for n, (text, ticker) in enumerate(cases)
    ]
    questions = frame(spark, QUESTIONS, rows)
    assert collect_hit_articles(
        search.encode_and_search(questions, *corpus, KeywordCountEncoder())
    ) == {0: ["undated", "b", "a"], 1: ["a", "undated"]}
    with pytest.raises(ValueError, match="384 wide"):
        search.encode_and_search(questions, *corpus, get_encoder())
