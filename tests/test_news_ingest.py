import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import article, entry, news_response, page_row, response
from tests.support import at, frame, stopped_after_writing, collect_tuples
from tickerloom.functions.encoders import get_encoder
from tickerloom.operators.corpus import ChunkingConfig
from tickerloom.operators.news import article_ticker_mentions, ticker_keywords
from tickerloom.plans import daily_runs, news_ingest
from tickerloom.schemas import (
    ARTICLE_PAGES,
    ARTICLE_VECTORS,
    CHUNK_VECTORS,
    NEWS,
    NEWS_RESPONSES,
    WATCHLIST,
)
from tickerloom.sources.serving import create_embedded_store

CORPUS_TABLES = (NEWS, ARTICLE_VECTORS, CHUNK_VECTORS)
SETTINGS = news_ingest.CorpusSettings(chunk_size=8, chunk_overlap=2)

MULTI_TICKER_ARTICLE = {
    "id": 1,
    "title": "Deal",
    "article_url": "u",
    "insights": [
        {"ticker": "AAA", "sentiment": "positive"},
        {"ticker": "BBB", "sentiment": "negative"},
    ],
}
CALLS = [
    news_response(1, "bbb", MULTI_TICKER_ARTICLE, {"id": "stored"}, minute=5),
    news_response(2, "AAA", MULTI_TICKER_ARTICLE, {"title": "No id"}, minute=1),
    news_response(3, "A-A", {"id": "odd"}),
]


@pytest.fixture
def news(spark, lake):
    table = lake.table(NEWS)
    table.append(frame(spark, NEWS, [article("stored", author="Kept")]))
    return table


@pytest.fixture
def daily_job(spark, lake):
    def run(settings=SETTINGS, store=None):
        watchlist_df = frame(spark, WATCHLIST, [entry("aaa")])
        pages_df = frame(
            spark,
            ARTICLE_PAGES,
            [page_row(1, "u", "<article>terms run long</article>")],
        )
        responses_df = frame(spark, NEWS_RESPONSES, CALLS)
        return news_ingest.ingest_news_corpus(
            lake, watchlist_df, responses_df, pages_df, at(9), settings, store
        )

    return run


def test_daily_load_is_first_write_wins(spark, news):
    responses_df = frame(spark, NEWS_RESPONSES, CALLS * 2)
    news_ingest.append_new_news(news, responses_df, at(9))
    assert news_ingest.append_new_news(news, responses_df, at(10)).isEmpty()
    assert collect_tuples(
        news.read(), "id", "ticker", "sentiment", "author", "keywords"
    ) == [
        ("1", "AAA", "positive", None, "[]"),
        ("odd", "A-A", None, None, "[]"),
        ("stored", "AAA", None, "Kept", None),
    ]


def test_manual_sync_is_last_write_wins(spark, news):
    for _ in range(2):
        assert (
            news_ingest.sync_news(news, frame(spark, NEWS_RESPONSES, CALLS * 2), at(9))
            == 3
        )
        assert collect_tuples(
            news.read(), "id", "ticker", "sentiment", "author", "synced_at"
        ) == [
            ("1", "BBB", "negative", None, at(9)),
            ("stored", "BBB", None, None, at(9)),
        ]


def test_daily_job_creates_tables_and_is_idempotent(spark, daily_job):
    store = create_embedded_store(spark)
    assert list(daily_job(store=store).counts.values()) == [1, 1, 2]
    assert list(daily_job(store=store).counts.values()) == [0, 0, 0]
    assert [store.count(spec) for spec in CORPUS_TABLES] == [1, 1, 2]


def test_restart_recovers_uncommitted_write_and_backfills_serving_store(
    spark, lake, daily_job
):
    daily_job()
    Path(lake.table(CHUNK_VECTORS).path, "batch=1", "write=append", "_SUCCESS").unlink()
    store = create_embedded_store(spark)
    assert list(daily_job(store=store).counts.values()) == [0, 0, 2]
    chunks = collect_tuples(lake.table(CHUNK_VECTORS).read(), "id", "chunk_text")
    assert chunks == [("1_0", "terms ru"), ("1_1", "run long")]
    assert [store.count(spec) for spec in CORPUS_TABLES] == [1, 1, 2]


def test_extracts_only_unprocessed_fetches(spark, lake):
    extract_count = spark.sparkContext.accumulator(0)
    vectors_table = lake.table(CHUNK_VECTORS)

    def counting_extractor(html):
        extract_count.add(1)
        return html

    def run(article_ids, pages):
        count_before = extract_count.value
        articles_df = frame(
            spark,
            NEWS,
            [article(article_id, article_url="u") for article_id in article_ids],
        )
        settings = {"extractor": counting_extractor, "chunking": ChunkingConfig(4, 0)}
        pages = frame(spark, ARTICLE_PAGES, pages)
        appended_df = news_ingest.append_chunk_vectors(
            vectors_table, articles_df, pages, get_encoder(), at(), **settings
        )
        return extract_count.value - count_before, collect_tuples(
            appended_df, "id", "chunk_text"
        )

    pages = [page_row(1, "u", "\x1fab\x1c"), page_row(2, "of no article", "text")]
    assert run("a", pages) == (1, [("a_0", "ab")])
    assert run("a", pages) == (0, [])
    pages.append(page_row(3, "u", "longmore", minute=1))
    assert run("a", pages) == (1, [("a_1", "more")])
    assert run("ab", pages) == (2, [("b_0", "ab"), ("b_1", "more")])


@pytest.mark.parametrize("change", [{"encoder_name": "unknown"}, {"chunk_overlap": 8}])
def test_rejects_invalid_settings_before_any_write(lake, daily_job, change):
    with pytest.raises(ValueError):
        daily_job(replace(SETTINGS, **change))
    assert not Path(lake.root).exists()


def test_new_embedding_model_requires_separate_table(lake, daily_job):
    daily_job()
    with pytest.raises(ValueError, match="holds vectors of hashed-words-384"):
        daily_job(replace(SETTINGS, encoder_name="hashed-words-768"))
    with pytest.raises(ValueError, match="holds vectors of hashed-words-384"):
        news_ingest.reembed_chunks(
            lake, "hashed-words-768", at(), target_table=CHUNK_VECTORS.name
        )
    for _ in range(2):
        reembedded_table = news_ingest.reembed_chunks(
            lake, "hashed-words-768", at(), target_table="wide"
        )
    for table, embedding_dim in (
        (reembedded_table, 768),
        (lake.table(CHUNK_VECTORS), 384),
    ):
        assert [
            len(vector) for (vector,) in collect_tuples(table.read(), "embedding")
        ] == [embedding_dim] * 2


def test_daily_run_reads_only_unprocessed_files_in_its_window(
    spark, lake, news, tmp_path
):
    watchlist_df = frame(spark, WATCHLIST, [entry("AAA")])
    landing_dir = str(tmp_path / "landing")
    cutoff_minute = 6 * 60

    def write_to_landing(*responses):
        daily_runs.land_responses(frame(spark, NEWS_RESPONSES, responses), landing_dir)

    def run(day):
        daily_runs.run_news_load(
            lake, watchlist_df, landing_dir, at(cutoff_minute, day)
        )
        return collect_tuples(daily_runs.build_run_report(lake))

    before_cutoff = news_response(
        1,
        "AAA",
        {"id": "a"},
        {"id": "a"},
        {"id": "stored"},
        {},
        minute=cutoff_minute - 1e-7,
    )
    write_to_landing(
        before_cutoff,
        before_cutoff,
        response(2, "AAA", "{"),
        news_response(3, "AAA", {"id": "b"}, minute=cutoff_minute),
    )
    assert run(-1) == []
    assert run(0) == run(0) == [(at(cutoff_minute), 2, 1, 3, 1, 2)]
    write_to_landing(news_response(4, "AAA", {"id": "late"}))
    assert run(0) == [(at(cutoff_minute), 3, 1, 4, 2, 3)]
    assert run(1)[1] == (at(cutoff_minute, 1), 1, 0, 1, 1, 4)


@pytest.mark.parametrize(
    "stop_after", [daily_runs.RUN_LOG, NEWS], ids=lambda spec: spec.name
)
def test_interrupted_daily_run_reports_correct_counts_after_retry(
    spark, lake, news, tmp_path, stop_after
):
    watchlist_df = frame(spark, WATCHLIST, [entry("AAA")])
    landing_dir = str(tmp_path / "landing")
    daily_runs.land_responses(frame(spark, NEWS_RESPONSES, CALLS), landing_dir)
    with stopped_after_writing(stop_after):
        daily_runs.run_news_load(lake, watchlist_df, landing_dir, at(360))
    daily_runs.run_news_load(lake, watchlist_df, landing_dir, at(360))
    assert collect_tuples(daily_runs.build_run_report(lake)) == [
        (at(360), 1, 0, 1, 1, 2)
    ]
    assert collect_tuples(news.read(), "id") == [("1",), ("stored",)]


def test_ticker_mentions_are_deduplicated_per_article(spark):
    payload = json.dumps(
        MULTI_TICKER_ARTICLE | {"tickers": ["BBB", None, "BBB", "bbb"]}
    )
    articles_df = frame(
        spark,
        NEWS,
        [article("1", payload=payload), article("2", payload='{"tickers":null}')],
    )
    assert collect_tuples(
        article_ticker_mentions(articles_df),
        "article_id",
        "ticker",
        "is_filed_under",
        "sentiment",
    ) == [
        ("1", "AAA", True, "positive"),
        ("1", "BBB", False, "negative"),
        ("1", "bbb", False, None),
        ("2", "AAA", True, None),
    ]


def test_keywords_are_normalized_and_counted_once_per_article(spark):
    keyword_payloads = [
        '["Chips", " chips ", "", null]',
        '["CHIPS", "a"]',
        "null",
        '{"k": "v"}',
        '"a"',
        '["cut',
        None,
    ]
    articles = [
        article(str(n), keywords=payload, published_utc=at())
        for n, payload in enumerate(keyword_payloads)
    ]
    keywords_df = ticker_keywords(frame(spark, NEWS, articles))
    assert collect_tuples(keywords_df, "keyword_rank", "keyword", "article_count") == [
        (1, "chips", 2),
        (2, "a", 1),
    ]
