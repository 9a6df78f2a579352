import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import brute_force
from tests.builders import (
    article,
    bar,
    entry,
    january_date,
    quote_response,
    request_row,
)
from tests.support import at, frame, read_table_rows, collect_tuples
from tickerloom.operators import watchlists
from tickerloom.plans import watchlist_updates as updates
from tickerloom.queries.watchlists import symbol_audience_approx
from tickerloom.schemas import (
    NEWS,
    PRICE_RESPONSES,
    PRICES,
    REJECTED_REQUESTS,
    USER_REQUESTS,
    WATCHLIST,
)
from tickerloom.sources.price_feed import scan_quotes

STORED_AT = at(days=-1)


@pytest.fixture
def table(spark, lake):
    table = lake.table(WATCHLIST)
    table.append(
        frame(spark, WATCHLIST, [entry("AAA", latest_price=Decimal(1)), entry("bbb")])
    )
    return table


def collect_entries(table):
    return collect_tuples(table.read(), "symbol", "latest_price", "updated_at")


def collect_statuses(outcomes):
    return [status for _, status in collect_tuples(outcomes, "request_id", "status")]


def test_web_additions_upsert_with_quoted_price(spark, lake, table):
    quotes = [
        quote_response(1, "AAA", {"price": 0}),
        quote_response(2, "BBB", {"price": 2.5}),
        quote_response(3, "CCC", {"results": []}),
        quote_response(4, "DDD", {"price": 4}, status=503),
    ]
    symbols = ["aaa", "aaa", "BBB", "CCC", "DDD", "EEE", "A-A"]
    rows = [
        request_row(n, "watch_add", symbol, n, channel="web")
        for n, symbol in enumerate(symbols)
    ]
    rejections = lake.table(REJECTED_REQUESTS)
    for _ in range(2):
        inputs = frame(spark, USER_REQUESTS, rows * 2), scan_quotes(
            frame(spark, PRICE_RESPONSES, quotes)
        )
        updates.apply_web_additions(table, rejections, *inputs)
        assert collect_entries(table) == [
            ("AAA", 0, at(1)),
            ("BBB", 2.5, at(2)),
            ("bbb", None, STORED_AT),
        ]
        reasons = [(3, "no_price"), (4, "unknown"), (5, "unknown"), (6, "invalid")]
        assert collect_tuples(rejections.read(), "request_id", "reason") == reasons


def test_agent_additions_do_not_overwrite_existing_entries(spark, table):
    rows = [
        request_row(1, "watch_add", "aaa", latest_price=9.0),
        request_row(2, "watch_add", "b-b", 5, latest_price=9.0),
        request_row(3, "watch_add", "B-B", 1),
        request_row(4, "watch_add", "CCC", email=None),
    ]
    requests = frame(spark, USER_REQUESTS, rows * 2)
    assert collect_statuses(updates.apply_agent_additions(table, requests)) == [
        "exists",
        "exists",
        "success",
        "error",
    ]
    assert "success" not in collect_statuses(
        updates.apply_agent_additions(table, requests)
    )
    assert collect_entries(table) == [
        ("AAA", 1, STORED_AT),
        ("B-B", None, at(1)),
        ("bbb", None, STORED_AT),
    ]


def test_only_first_removal_of_existing_entry_succeeds(spark, table):
    rows = [
        request_row(1, "watch_remove", "aaa", 5),
        request_row(2, "watch_remove", "AAA", 1, channel="web"),
        request_row(3, "watch_remove", "bbb"),
        request_row(4, "watch_remove", "A-A", channel="web"),
        request_row(5, "watch_remove", "A-A"),
    ]
    requests = frame(spark, USER_REQUESTS, rows)
    expected = ["not_found", "success", "not_found", "error", "not_found"]
    assert collect_statuses(updates.apply_removals(table, requests)) == expected
    assert "success" not in collect_statuses(updates.apply_removals(table, requests))
    assert collect_entries(table) == [("bbb", None, STORED_AT)]


def test_replay_matches_applying_requests_sequentially(spark, lake, scattered):
    rng = random.Random(8)
    users = [f"user{n}@test.example" for n in range(150)]
    initial_state = {("AAA", user): (Decimal(-1), at(days=1)) for user in users[::2]}
    request_types = {
        "overwrite": ("watch_add", "web"),
        "insert": ("watch_add", "agent"),
        "delete": ("watch_remove", "web"),
    }
    edits = []
    for request_id in range(600):
        action = rng.choice(["overwrite", "insert", "insert", "delete"])
        operation, channel = request_types[action]
        fields = {"channel": channel, "email": rng.choice(users), "action": action}
        price = 7.0 if action == "overwrite" else rng.choice([None, float(request_id)])
        edits.append(
            request_row(
                request_id,
                operation,
                "AAA",
                rng.randrange(4),
                latest_price=price,
                **fields,
            )
        )

    table = lake.table(WATCHLIST)
    table.append(
        frame(spark, WATCHLIST, [key + values for key, values in initial_state.items()])
    )
    quotes = scan_quotes(
        frame(spark, PRICE_RESPONSES, [quote_response(1, "AAA", {"price": 7})])
    )
    updates.replay_requests(
        table, frame(spark, USER_REQUESTS, edits + edits[:50]), quotes
    )
    expected = brute_force.apply_watchlist_edits(initial_state, edits)
    assert collect_tuples(table.read()) == [
        key + expected[key] for key in sorted(expected)
    ]


def test_refresh_uses_latest_non_null_close(spark, table):
    bars = [
        bar("BBB", 2, 5.0),
        bar("BBB", 3, 0.0),
        bar("BBB", 4, None),
        bar("AAA", 4, None),
    ]
    updates.refresh_prices(table, frame(spark, PRICES, bars), at())
    assert collect_entries(table) == [("AAA", 1, STORED_AT), ("bbb", 0, at())]


def test_dashboard_and_digest_deduplicate_normalized_symbols(spark):
    watchlist = frame(spark, WATCHLIST, map(entry, ["aaa", "AAA", "NONE", " "]))
    publish_times = {
        "b": at(days=7, minutes=1439),
        "a": at(days=7, minutes=1439),
        "future": at(days=8),
    }
    news = frame(
        spark,
        NEWS,
        [
            article(article_id, published_utc=time)
            for article_id, time in publish_times.items()
        ],
    )
    bars = frame(spark, PRICES, [bar("AAA", 1, 4.0), bar("AAA", 31, 5.0)])
    dashboard = watchlists.watchlist_dashboard(watchlist, bars, news, january_date(31))
    assert collect_tuples(
        dashboard, "ticker", "change_percent", "article_count", "latest_article_id"
    ) == [
        ("AAA", 25.0, 2, "a"),
        ("NONE", None, 0, None),
    ]
    digest = watchlists.watchlist_news_digest(watchlist, news, limit=2)
    assert collect_tuples(digest, "news_rank", "article_id") == [
        (1, "future"),
        (2, "a"),
    ]


@pytest.mark.parametrize("fits", [True, False])
def test_filters_watched_tickers_with_and_without_broadcast(
    spark, scattered, monkeypatch, fits
):
    monkeypatch.setattr(watchlists, "fits_broadcast", lambda df: fits)
    news = frame(
        spark, NEWS, [article("a", " aaa"), article("b", "BBB"), article("c", " ")]
    )
    watched_df = watchlists.filter_watched_tickers(
        news, frame(spark, WATCHLIST, map(entry, ["Aaa", "AAA", ""]))
    )
    assert collect_tuples(watched_df, "id", "ticker") == [("a", "AAA")]


def test_entries_are_sorted_by_code_point(spark, scattered):
    symbols = ["", "B", "a", "￮", "📉"]
    users = frame(
        spark, "email string", [("a@test.example",)] * 2 + [("none@test.example",)]
    )
    entries_df = watchlists.user_watchlists(
        frame(spark, WATCHLIST, map(entry, reversed(symbols))), users
    )
    expected = [
        (0, None, 0),
        *((rank, symbol, 5) for rank, symbol in enumerate(symbols, 1)),
    ]
    assert collect_tuples(entries_df, "entry_rank", "symbol", "entry_count") == expected


def test_audience_estimates_approximate_exact_distinct_counts(spark, data_dir):
    users = defaultdict(set)
    for row in read_table_rows(data_dir, USER_REQUESTS):
        ticker = (row["symbol"] or "").strip().upper()
        user = (row["email"] or "").strip()
        if ticker and user and row["operation"] != "news_sync":
            users[ticker, "all"].add(user)
            users[ticker, str(row["requested_at"].date())].add(user)
    estimates = collect_tuples(symbol_audience_approx(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(users)
    for ticker, period, estimate in estimates:
        assert estimate == pytest.approx(len(users[ticker, period]), rel=0.05, abs=1)


def test_overflowing_or_nan_price_is_stored_as_null(spark, table):
    rows = [
        request_row(n, "watch_add", f"X{n}", latest_price=price)
        for n, price in enumerate([1e300, float("nan")])
    ]
    updates.apply_agent_additions(table, frame(spark, USER_REQUESTS, rows))
    assert collect_entries(table)[1:3] == [("X0", None, at()), ("X1", None, at())]


def test_close_outside_decimal_range_does_not_nullify_price(spark, lake):
    table = lake.table(WATCHLIST, "priced")
    table.append(
        frame(
            spark,
            WATCHLIST,
            [entry(symbol, latest_price=Decimal(2)) for symbol in ("HUGE", "TINY")],
        )
    )
    refreshed_df = updates.refresh_prices(
        table, frame(spark, PRICES, [bar("HUGE", 2, 1e30), bar("TINY", 2, 3e-12)]), at()
    )
    assert collect_tuples(refreshed_df, "symbol", "last_close") == [
        ("HUGE", 1e30),
        ("TINY", 3e-12),
    ]
    assert collect_tuples(table.read(), "symbol", "latest_price") == [
        ("HUGE", 2),
        ("TINY", 0),
    ]
