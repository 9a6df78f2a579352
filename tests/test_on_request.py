import json

from tests.builders import article, entry, request_row
from tests.support import at, frame, collect_tuples
from tickerloom.plans.on_request import (
    FeedClient,
    quote_and_add_symbols,
    sync_requested_news,
)
from tickerloom.schemas import (
    NEWS,
    NEWS_RESPONSES,
    PRICE_RESPONSES,
    USER_REQUESTS,
    WATCHLIST,
)


def make_stub_client(bodies_by_ticker):
    """Build a stub client that returns 404 for tickers without a body and raises ``ConnectionError`` for ``DOWN``."""

    def fetch(call, attempt, timeout):
        if call["ticker"] == "DOWN":
            raise ConnectionError
        return (
            (200, json.dumps(bodies_by_ticker[call["ticker"]]))
            if call["ticker"] in bodies_by_ticker
            else (404, None)
        )

    return FeedClient("https://feeds.example", fetch, calls_per_minute=60_000)


def test_new_symbol_is_quoted_once_and_added_to_watchlist(spark, lake):
    watchlist = lake.table(WATCHLIST)
    watchlist.append(frame(spark, WATCHLIST, [entry("OLD"), entry("new")]))
    symbols = ["new", " NEW", "OLD", "NONE", "DOWN", "FREE", "not a ticker"]
    request_rows = [
        request_row(n, "watch_add", symbol, n, channel="web")
        for n, symbol in enumerate(symbols)
    ]
    requests_df = frame(
        spark,
        USER_REQUESTS,
        [
            *request_rows * 2,
            request_row(9, "watch_add", "NOBODY", channel="web", email=" "),
        ],
    )
    client = make_stub_client(
        {"NEW": {"results": [{"c": 0}]}, "OLD": {"price": 5}, "FREE": {}}
    )

    assert collect_tuples(
        quote_and_add_symbols(lake, requests_df, client, at()).drop("symbol", "email")
    ) == [
        (0, 200, "added", 0.0, at(1)),
        (1, 200, "refreshed", 0.0, at(1)),
        (2, 200, "refreshed", 5.0, at(2)),
        (3, 404, "unknown", None, None),
        (4, None, "unknown", None, None),
        (5, 200, "no_price", None, None),
        (6, None, "invalid", None, None),
        (9, None, "invalid", None, None),
    ]
    fetched_tickers = [
        ticker
        for (ticker,) in collect_tuples(lake.table(PRICE_RESPONSES).read(), "ticker")
    ]
    assert fetched_tickers == ["DOWN", "FREE", "NEW", "NONE", "OLD"]
    quote_and_add_symbols(lake, requests_df, client, at())
    entries = collect_tuples(watchlist.read().drop("email"))
    assert entries == [("NEW", 0, at(1)), ("OLD", 5, at(2)), ("new", None, at(days=-1))]


def test_shared_article_is_stored_under_last_requested_ticker(spark, lake):
    news = lake.table(NEWS)
    news.append(
        frame(spark, NEWS, [article("kept", "BBB"), article("shared", "OTHER")])
    )
    raw_symbols = ["aaa,BBB", "bbb, aaa,,AAA,a-a,DOWN", None, " "]
    requests_df = frame(
        spark,
        USER_REQUESTS,
        [request_row(n, "news_sync", symbol, n) for n, symbol in enumerate(raw_symbols)]
        * 2,
    )
    client = make_stub_client(
        {
            "AAA": {"results": [{"id": "shared"}, {}]},
            "BBB": {"results": [{"id": 1}, {"id": "shared"}]},
        }
    )

    for _ in range(2):
        assert collect_tuples(
            sync_requested_news(
                lake, requests_df, client, at(), default_tickers=["NONE"]
            )
        ) == [
            (0, ["AAA", "BBB"], 3, 0, 3),
            (1, ["BBB", "AAA", "AAA", "A-A", "DOWN"], 4, 1, 3),
            (2, ["NONE"], 0, 1, 0),
            (3, [], 0, 0, 0),
        ]
        assert collect_tuples(news.read(), "id", "ticker") == [
            ("1", "BBB"),
            ("kept", "BBB"),
            ("shared", "AAA"),
        ]
    assert lake.table(NEWS_RESPONSES).read().count() == 2 * 4
