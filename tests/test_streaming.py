import random
from decimal import Decimal

import pytest

from tests import brute_force
from tests.builders import (
    article,
    bar,
    chunk_row,
    entry,
    feed_bar,
    january_date,
    news_response,
    page_row,
    question,
    quote_response,
    range_response,
    request_row,
)
from tests.support import (
    at,
    frame,
    get_physical_plan,
    stopped_after_writing,
    collect_tuples,
)
from tickerloom.functions.encoders import HashingEncoder
from tickerloom.schemas import CHUNK_VECTORS, NEWS, PRICES, QUESTIONS, WATCHLIST
from tickerloom.sources.landing import Landing
from tickerloom.streaming.jobs import STREAMS, start_stream
from tickerloom.streaming.news import COUNTED_ARTICLES, SENTIMENT_COUNTS
from tickerloom.streaming.prices import LATEST_PRICES
from tickerloom.streaming.runner import StreamRun
from tickerloom.streaming.search import STANDING_QUERY_HITS
from tickerloom.streaming.watchlists import EDIT_HISTORY


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Return a function that writes rows to the landing zone and runs a stream from its last checkpoint.

    With ``stop_after``, the stream first fails right after writing that table, before Spark
    commits the micro-batch, so the restarted stream replays the same batch.
    """

    def land_and_run(stream_name, *rows, stop_after=None):
        landing = Landing(str(tmp_path / "landing"), STREAMS[stream_name])
        landing.land(frame(spark, landing.spec, rows))
        config = StreamRun(str(tmp_path / "checkpoint"))
        encoder = HashingEncoder("tiny", 2)
        if stop_after:
            with stopped_after_writing(stop_after):
                start_stream(
                    stream_name, lake, landing, config, encoder
                ).awaitTermination()
        start_stream(stream_name, lake, landing, config, encoder).awaitTermination()

    return land_and_run


@pytest.fixture
def stored(spark, lake):
    def seed_table(spec, *rows):
        table = lake.table(spec)
        table.append(frame(spark, spec, rows))
        return table

    return seed_table


def test_late_older_response_replaces_streamed_article_but_not_preexisting_one(
    feed, stored
):
    stored(WATCHLIST, entry("aaa"))
    news = stored(NEWS, article("old", synced_at=at(50)))

    def make_response(response_id, minute, ticker="AAA"):
        articles = [
            {"id": article_id, "title": f"at {minute}"} for article_id in ("old", "new")
        ]
        return news_response(response_id, ticker, *articles, minute=minute)

    feed("news", make_response(1, 20), make_response(2, 0, "UNWATCHED"))
    feed("news", make_response(3, 10), make_response(4, 30), stop_after=NEWS)
    expected = [("new", "at 10", at(10)), ("old", "Title old", at(50))]
    assert collect_tuples(news.read(), "id", "title", "synced_at") == expected


def test_late_response_does_not_overwrite_correction_after_compaction(feed, stored):
    stored(WATCHLIST, entry("AAA"))
    prices = stored(PRICES, bar("AAA", 2, 1.0, updated_at=at(99)), bar("AAA", 9, 9.0))
    feed("bars", range_response(1, "AAA", feed_bar(2, c=None), minute=20))
    prices.compact()
    feed(
        "bars",
        range_response(2, "AAA", feed_bar(2, c=2), feed_bar(3, c=3), minute=10),
        stop_after=PRICES,
    )
    assert collect_tuples(prices.read(), "trade_date", "close_price", "updated_at") == [
        (january_date(2), None, at(20)),
        (january_date(3), 3.0, at(10)),
        (january_date(9), 9.0, None),
    ]


def test_failed_or_late_quote_does_not_overwrite_latest_price(feed, lake):
    feed(
        "quotes",
        quote_response(1, "a", {"p": 0}, 20),
        quote_response(2, "B", {"p": 1}, 20),
    )
    next_batch = [
        quote_response(3, "A", {"p": 9}, 10),
        quote_response(4, "A", {}, 30),
        quote_response(5, "B", {"p": 2}, 20),
    ]
    feed("quotes", *next_batch, stop_after=LATEST_PRICES)
    assert collect_tuples(lake.table(LATEST_PRICES).read()) == [
        ("A", 1, at(20), 0.0),
        ("B", 5, at(20), 2.0),
    ]


def test_chunk_stream_keeps_earliest_fetch_per_chunk(feed, stored):
    stored(NEWS, article("a", article_url="u"))
    vectors = stored(
        CHUNK_VECTORS.with_width(2), chunk_row("a", 0, [1.0, 0.0], model_name="tiny")
    )
    feed(
        "chunks",
        page_row(1, "u", "L" * 2000, minute=20),
        page_row(2, "u", "", minute=1),
    )
    feed("chunks", page_row(3, "u", "E" * 1000, minute=10), stop_after=CHUNK_VECTORS)
    texts = collect_tuples(vectors.read(), "chunk_index", "chunk_text")
    assert texts == [(0, "Passage 0 of a"), (1, "E" * 300), (2, "L" * 600)]


def test_chunk_stream_rejects_embedding_model_mismatch(feed, stored):
    stored(CHUNK_VECTORS.with_width(2), chunk_row("a", 0, [1.0, 0.0]))
    with pytest.raises(ValueError, match="holds vectors of test-model"):
        feed("chunks", page_row(1, "u", "text"))


@pytest.mark.parametrize(
    "stop_after", [SENTIMENT_COUNTS, COUNTED_ARTICLES], ids=lambda spec: spec.name
)
def test_late_response_reassigns_or_retracts_daily_sentiment_counts(
    feed, lake, stop_after
):
    def make_article(article_id, day, sentiment=None):
        insights = [{"ticker": "AAA", "sentiment": sentiment}]
        return {
            "id": article_id,
            "published_utc": day and f"2024-01-{day}T23:00:00Z",
            "insights": insights,
        }

    counts = lake.table(SENTIMENT_COUNTS)
    feed(
        "sentiment",
        news_response(
            1,
            "AAA",
            make_article("a", 10),
            make_article("b", 11),
            make_article("c", 11),
            minute=20,
        ),
    )
    assert collect_tuples(counts.read(), "news_date", "article_count") == [
        (january_date(10), 1),
        (january_date(11), 2),
    ]
    late_response = news_response(
        2, "AAA", make_article("a", 12, "negative"), make_article("b", None), minute=10
    )
    feed(
        "sentiment",
        late_response,
        news_response(3, "AAA", make_article("c", 13), minute=30),
        stop_after=stop_after,
    )
    assert collect_tuples(counts.read()) == [
        ("AAA", january_date(11), 1, 0, 0, 0),
        ("AAA", january_date(12), 1, 0, 0, 1),
    ]


def test_out_of_order_edits_match_event_time_order(feed, stored):
    rng = random.Random(12)
    users = [f"user{n}@test.example" for n in range(120)]
    initial_state = {
        ("AAA", user): (Decimal("0.0000000001"), at(days=1)) for user in users[::2]
    }
    watchlist = stored(
        WATCHLIST, *(key + values for key, values in initial_state.items())
    )
    edits = []
    for request_id in range(450):
        operation, action = rng.choice(
            [("watch_add", "insert")] * 2 + [("watch_remove", "delete")]
        )
        fields = {
            "email": rng.choice(users),
            "latest_price": float(request_id),
            "action": action,
        }
        edits.append(
            request_row(request_id, operation, "AAA", rng.randrange(5), **fields)
        )
    rng.shuffle(edits)

    web_request = request_row(
        999, "watch_remove", "AAA", 9, email=users[0], channel="web"
    )
    for batch_number, stop_after in enumerate([None, EDIT_HISTORY, WATCHLIST], 1):
        received_edits = edits[: 150 * batch_number]
        feed("watchlist", *received_edits[-170:], web_request, stop_after=stop_after)
        expected = brute_force.apply_watchlist_edits(initial_state, received_edits)
        assert collect_tuples(watchlist.read()) == [
            key + expected[key] for key in sorted(expected)
        ]


def test_standing_queries_keep_top_k_across_batches(feed, stored, lake):
    stored(QUESTIONS, question(1, [1.0, 0.0]), question(2, None))
    chunks = [chunk_row("a", slope, [1.0, slope]) for slope in range(8)]
    feed(
        "standing-questions",
        *chunks[1::2],
        chunk_row("b", 0, [3.0, 3.0]),
        chunk_row("zero", 0, [0.0, 0.0]),
    )
    feed("standing-questions", *chunks[::2], stop_after=STANDING_QUERY_HITS)
    hits = collect_tuples(
        lake.table(STANDING_QUERY_HITS).read(), "hit_rank", "chunk_id"
    )
    assert hits == list(enumerate(["a_0", "a_1", "b_0", "a_2", "a_3"], 1))


def test_backlog_is_processed_in_bounded_batches_and_compacted(spark, lake, tmp_path):
    landing = Landing(
        str(tmp_path / "landing"), STREAMS["quotes"], "parquet", files_per_batch=1
    )
    for n in range(3):
        landing.land(
            frame(spark, landing.spec, [quote_response(n, "A", {"p": n})]).coalesce(1)
        )
    config = StreamRun(str(tmp_path / "checkpoint"), compact_every=3)
    stream = start_stream("quotes", lake, landing, config, HashingEncoder("tiny", 2))
    stream.awaitTermination()
    assert [progress.numInputRows for progress in stream.recentProgress] == [1, 1, 1]
    prices = lake.table(LATEST_PRICES).read()
    assert "Join" not in get_physical_plan(prices) and collect_tuples(
        prices, "latest_price"
    ) == [(2.0,)]


def test_stream_fails_on_corrupt_file(feed, tmp_path):
    (tmp_path / "landing").mkdir()
    # The JSON is intentionally truncated.
    (tmp_path / "landing" / "damaged.json").write_text('{"response_id": 1, "tick')
    with pytest.raises(Exception, match="damaged.json"):
        feed("quotes")
