from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.builders import (
    article,
    bar,
    entry,
    january_date,
    quote_response,
    range_response,
    request_row,
)
from tests.support import at, frame, rows_of, run_sql, collect_tuples
from tickerloom.operators import impact, price_requests, prices
from tickerloom.operators.retries import price_retry_list
from tickerloom.plans import price_answers
from tickerloom.queries.prices import return_quantiles_approx
from tickerloom.queries.sql_parts import DAILY_RETURNS
from tickerloom.schemas import (
    NEWS,
    PRICE_RESPONSES,
    PRICES,
    REJECTED_REQUESTS,
    USER_REQUESTS,
    WATCHLIST,
)
from tickerloom.sources.price_feed import scan_quotes


def make_price_series(ticker, *closes, start=2):
    return [bar(ticker, day, close) for day, close in enumerate(closes, start)]


def test_summary_includes_bars_and_rejects_blank_symbols(spark, lake):
    bars = (
        make_price_series("UP", 100.0, 120.0, 90.0, 110.0)
        + make_price_series("ZERO", 0.0, 5.0)
        + make_price_series("GAP", 1.0, None)
    )
    request_rows = [
        request_row(n, "price_summary", symbol)
        for n, symbol in enumerate(["up", "ZERO", "GAP", "NONE", " "])
    ]
    result_df = price_answers.answer_summary_requests(
        lake, frame(spark, USER_REQUESTS, request_rows * 2), frame(spark, PRICES, bars)
    )
    columns = [
        "record_count",
        "price_change",
        "change_percent",
        "highest_close",
        "lowest_close",
    ]
    assert collect_tuples(result_df, "request_id", *columns, "bars.close_price") == [
        (0, 4, 10.0, 10.0, 120.0, 90.0, [100.0, 120.0, 90.0, 110.0]),
        (1, 2, 5.0, None, 5.0, 0.0, [0.0, 5.0]),
        (2, 2, None, None, 1.0, 1.0, [1.0, None]),
        (3, 0, None, None, None, None, []),
    ]
    assert collect_tuples(
        lake.table(REJECTED_REQUESTS).read(), "request_id", "reason"
    ) == [(4, "blank_symbol")]


def test_summary_history_days_are_clamped(spark):
    request_rows = [
        request_row(n, "price_summary", "A", history_days=d)
        for n, d in enumerate([None, -3, 0, 999])
    ]
    periods = collect_tuples(
        price_requests.resolve_trailing_periods(
            frame(spark, USER_REQUESTS, request_rows)
        )
    )
    assert [(end - start).days for _, _, start, end, _ in periods] == [30, 1, 1, 365]


def test_range_returns_earliest_5000_bars_and_rejects_invalid_requests(
    spark, lake, scattered
):
    days = [date(2005, 1, 1) + timedelta(n) for n in range(5200)]
    ranges = [
        ("aaa", "0001-01-01", "9999-12-31"),
        ("AAA", "2005-12-31", "2006-01-01"),
        ("A-A", "2005-01-01", "2005-01-02"),
        ("AAA", "2005-02-30", "2005-03-02"),
        ("AAA", "2005-01-01", None),
        ("AAA", "2006-01-01", "2005-01-01"),
    ]
    request_rows = [
        request_row(n, "price_range", symbol, from_text=start, to_text=end)
        for n, (symbol, start, end) in enumerate(ranges)
    ]
    result_df = price_answers.answer_range_requests(
        lake,
        frame(spark, USER_REQUESTS, request_rows),
        frame(spark, PRICES, [bar("AAA", d, 1.0) for d in days]),
    )
    assert collect_tuples(
        result_df, "request_id", "bar_number", "trade_date", "bar_count"
    ) == [
        *((0, bar_number, day, 5000) for bar_number, day in enumerate(days[:5000], 1)),
        (1, 1, date(2005, 12, 31), 2),
        (1, 2, date(2006, 1, 1), 2),
    ]
    reasons = [
        "invalid_symbol",
        "invalid_from_date",
        "invalid_to_date",
        "reversed_range",
    ]
    assert collect_tuples(
        lake.table(REJECTED_REQUESTS).read(), "request_id", "reason"
    ) == list(enumerate(reasons, 2))


def test_latest_quote_does_not_fall_back_to_older_quote_on_error(spark):
    quotes = [
        quote_response(
            1, "aaa", {"status": "DELAYED", "results": [{"c": 5}]}, minute=10
        ),
        quote_response(2, "AAA", {"results": [{"c": 6}]}, minute=500, status=429),
        quote_response(3, "AAA", {"results": {"c": 7}}, minute=600),
        quote_response(4, "AAA", {"results": [None]}, minute=700),
    ]
    request_rows = [
        request_row(minute, "price_latest", "AAA", minute)
        for minute in (9, 10, 499, 500, 600, 700)
    ]
    result_df = price_requests.latest_quote(
        frame(spark, USER_REQUESTS, request_rows),
        scan_quotes(frame(spark, PRICE_RESPONSES, quotes)),
    )
    assert collect_tuples(
        result_df, "request_id", "response_id", "status", "close_price"
    ) == [
        (9, None, "error", None),
        (10, 1, "success", 5.0),
        (499, 1, "success", 5.0),
        (500, 2, "error", None),
        (600, 3, "error", None),
        (700, 4, "success", None),
    ]


def test_retry_list_counts_only_failures_since_last_success(spark):
    responses = [
        range_response(1, "A", http_status=500),
        range_response(2, "A", minute=1),
        range_response(3, "A", minute=2, body="{"),
        range_response(4, "a", minute=2, http_status=429),
        range_response(5, "B", http_status=None),
        range_response(6, "B", minute=1),
    ]
    watchlist_df = frame(spark, WATCHLIST, map(entry, "ABC"))
    retries_df = price_retry_list(
        watchlist_df, frame(spark, PRICE_RESPONSES, responses * 2)
    )
    assert collect_tuples(retries_df) == [
        ("A", "rate_limited", 2, at(1)),
        ("C", "never_fetched", 0, None),
    ]


def test_price_gaps_ignore_non_trading_days(spark):
    bars = [bar("ALL", day, None) for day in (4, 5, 8, 9, 10)] + [
        bar("GAP", 4, 1.0),
        bar("GAP", 9, 1.0),
    ]
    assert collect_tuples(prices.price_gaps(frame(spark, PRICES, bars))) == [
        ("GAP", january_date(5), january_date(8), 2)
    ]


def test_weekly_bars_ignore_null_values(spark):
    bars = [
        bar("A", 1, 1.0, volume=10.0, vwap=2.0),
        bar("A", 2, 2.0, open_price=3.0, volume=30.0, vwap=4.0),
        bar("A", 7, None, volume=60.0),
        bar("A", 8, None, volume=0.0, vwap=9.0),
    ]
    weekly_df = prices.weekly_bars(frame(spark, PRICES, bars))
    assert collect_tuples(
        weekly_df,
        "week_start",
        "bar_count",
        "open_price",
        "close_price",
        "volume",
        "vwap",
    ) == [
        (january_date(1), 3, 3.0, 2.0, 100.0, 3.5),
        (january_date(8), 1, None, None, 0.0, None),
    ]


def test_price_reaction_skips_publication_date_and_zero_closes(spark):
    bars_df = frame(
        spark, PRICES, make_price_series("AAA", 10.0, 0.0, 99.0, None, 12.0, start=22)
    )
    news = [
        article("mid", published_utc=at()),
        article("late", published_utc=at(days=2)),
        article("undated"),
    ]
    reactions_df = impact.news_price_reaction(frame(spark, NEWS, news), bars_df)
    assert collect_tuples(
        reactions_df, "id", "before_date", "after_date", "reaction_percent"
    ) == [
        ("late", january_date(24), None, None),
        ("mid", january_date(22), january_date(26), 20.0),
    ]


def test_weekend_news_is_attributed_only_to_next_trading_day(spark):
    bars = [
        bar("AAA", 25, 100.0),
        bar("AAA", 26, 101.0),
        bar("AAA", 29, 202.0),
        bar("AAA", 30, 101.0),
    ]
    news = [
        article("friday", published_utc=at(days=2)),
        article("saturday", published_utc=at(days=3), sentiment="positive"),
        article("monday-b", published_utc=at(days=5), sentiment="Positive"),
        article("monday-a", published_utc=at(days=5), sentiment="negative"),
    ]
    assert collect_tuples(
        impact.price_move_news(frame(spark, PRICES, bars), frame(spark, NEWS, news))
    ) == [
        ("AAA", january_date(29), january_date(26), 1.0, 3, 1, 1, "monday-a"),
        ("AAA", january_date(30), january_date(29), -0.5, 0, 0, 0, None),
    ]


def test_correlation_is_null_for_constant_series(spark):
    sentiments = {"MOVES": ["positive", "negative", "neutral"], "FLAT": ["neutral"] * 3}
    bars = [
        row
        for ticker in sentiments
        for row in make_price_series(ticker, 100.0, 150.0, 75.0, 75.0, start=23)
    ]
    news = [
        article(f"{ticker}{day}", ticker, sentiment=label, published_utc=at(days=day))
        for ticker in sentiments
        for day, label in enumerate(sentiments[ticker])
    ]
    result_df = impact.sentiment_return_correlation(
        frame(spark, NEWS, news), frame(spark, PRICES, bars)
    )
    assert collect_tuples(result_df) == [
        ("FLAT", 3, 3, None),
        ("MOVES", 3, 3, pytest.approx(1)),
    ]


def test_approx_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    returns_by_date = defaultdict(list)
    for row in run_sql(
        f"FROM {DAILY_RETURNS} ORDER BY daily_return", data_dir
    ).to_pylist():
        returns_by_date[row["trade_date"]].append(row["daily_return"])
    estimates = rows_of(return_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(returns_by_date)
    for row in estimates:
        values = returns_by_date[row["trade_date"]]
        assert row["return_count"] == len(values)
        for column, quantile in prices.RETURN_QUANTILES.items():
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )
