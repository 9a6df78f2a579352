"""Tests for listings and reports, using handwritten rows with ties, nulls and duplicates."""

import json

import pytest

from tests.builders import (
    article,
    bar,
    entry,
    feed_bar,
    january_date,
    range_response,
    record_page_row,
    request_row,
)
from tests.support import at, frame, collect_tuples
from tickerloom.operators import (
    news,
    price_requests,
    prices,
    records,
    requests,
    watchlists,
)
from tickerloom.schemas import (
    ARTICLE_VECTORS,
    CHUNK_VECTORS,
    NEWS,
    PRICE_RESPONSES,
    PRICES,
    RECORD_PAGES,
    USER_REQUESTS,
    WATCHLIST,
)
from tickerloom.sources.price_feed import scan_bar_feed
from tickerloom.sources.record_feed import scan_paged_records


def test_tracked_tickers_counts_distinct_users_per_normalized_ticker(spark):
    entries = [
        entry("aaa"),
        entry("\xa0AAA", updated_at=at(5)),
        entry("AAA", "A@test.example"),
        entry(" "),
        entry("?"),
    ]
    tracked_df = watchlists.tracked_tickers(frame(spark, WATCHLIST, entries))
    assert collect_tuples(tracked_df) == [("?", 1, at(days=-1)), ("AAA", 2, at(5))]


def test_validate_symbols_splits_only_news_sync_lists_and_counts_distinct_requests(
    spark,
):
    request_rows = [request_row(1, "news_sync", "aaa, AAA,,b.cd")] * 2 + [
        request_row(2, "watch_add", "aaa,b")
    ]
    request_rows += [
        request_row(3, "price_latest", "aaa\n"),
        request_row(4, "watch_list", None),
        request_row(5, "watch_add", "A" * 11),
    ]
    assert collect_tuples(
        requests.validate_symbols(frame(spark, USER_REQUESTS, request_rows))
    ) == [
        ("AAA", True, 2),
        ("AAA,B", False, 1),
        ("A" * 11, False, 1),
        ("B.CD", True, 1),
    ]


def test_recent_news_includes_lower_bound_and_breaks_ties_by_id(spark):
    publish_times = {"b": at(9), "a": at(9), "c": at(8), "undated": None}
    articles = [
        article(article_id, published_utc=published_at)
        for article_id, published_at in publish_times.items()
    ]
    articles += [
        article("on", "BBB", published_utc=at(5)),
        article("before", "BBB", published_utc=at(4.999)),
    ]
    recent_df = news.recent_news(frame(spark, NEWS, articles), 2, at(5))
    assert collect_tuples(recent_df, "ticker", "news_rank", "id") == [
        ("AAA", 1, "a"),
        ("AAA", 2, "b"),
        ("BBB", 1, "on"),
    ]


def test_previous_close_uses_latest_bar_strictly_before_date_even_if_null(spark):
    bars = [bar("A", 2, 1.0), bar("A", 4, None), bar("A", 5, 3.0), bar("B", 5, 9.0)]
    closes_df = prices.previous_close(frame(spark, PRICES, bars), january_date(5))
    assert collect_tuples(closes_df, "ticker", "trade_date", "close_price") == [
        ("A", january_date(4), None)
    ]


def test_price_history_deduplicates_tickers_and_orders_by_date(spark):
    bars_df = frame(
        spark, PRICES, [bar("A", 9, None), bar("A", 2, 1.0), bar("B", 3, 2.0)]
    )
    history_df = prices.price_history(
        bars_df, frame(spark, "ticker string", [("A",), ("A",), ("NONE",), (None,)])
    )
    columns = "bar_number", "trade_date", "close_price"
    assert collect_tuples(history_df, *columns) == [
        (1, january_date(2), 1.0),
        (2, january_date(9), None),
    ]


def test_price_revisions_reports_null_safe_differences_from_latest_response(spark):
    stored_df = frame(
        spark, PRICES, [bar("A", 2, 1.0), bar("A", 3, 2.0), bar("A", 4, None)]
    )
    older_response = range_response(9, "A", feed_bar(2, c=7), feed_bar(3, c=2))
    newer_response = range_response(
        1,
        "a",
        feed_bar(2, c=1),
        feed_bar(3),
        feed_bar(4, v=0),
        feed_bar(5, c=1),
        minute=1,
    )
    feed_df = scan_bar_feed(
        frame(spark, PRICE_RESPONSES, [older_response, newer_response, newer_response])
    )
    assert collect_tuples(prices.price_revisions(stored_df, feed_df)) == [
        ("A", january_date(3), "close_price", 2.0, None, 1),
        ("A", january_date(4), "volume", None, 0.0, 1),
    ]


def test_summarize_responses_deduplicates_and_preserves_feed_order(spark):
    descending_response = range_response(
        1, "A", feed_bar(9, c=4), {"c": 99}, feed_bar(5), feed_bar(2, c=1)
    )
    responses = [
        descending_response,
        descending_response,
        range_response(2, "A", feed_bar(2, c=0), feed_bar(3, c=2)),
        range_response(3, "A"),
    ]
    responses.append(range_response(4, "A", feed_bar(2, c=1), http_status=429))
    summaries_df = price_requests.summarize_responses(
        frame(spark, PRICE_RESPONSES, responses)
    )
    columns = (
        "response_id",
        "record_count",
        "start_date",
        "price_change",
        "change_percent",
        "highest_close",
    )
    assert collect_tuples(summaries_df, *columns) == [
        (1, 3, january_date(9), -3.0, -75.0, 4.0),
        (2, 2, january_date(2), 2.0, None, 2.0),
        (3, 0, None, None, None, None),
    ]


def test_recent_records_keeps_latest_version_and_breaks_ties_by_id(spark):
    older_page = record_page_row(
        2, 1, None, {"items": [{"id": 9, "v": "old"}, {"id": "early"}]}
    )
    newer_page = record_page_row(
        1, 1, None, {"items": [{"id": "9", "v": "new"}, {"id": 10}, {}]}, minute=1
    )
    recent_df = records.recent_records(
        scan_paged_records(
            frame(spark, RECORD_PAGES, [older_page, newer_page, newer_page])
        ),
        2,
    )
    payloads = [
        json.loads(payload)
        for _, payload in collect_tuples(recent_df, "record_rank", "payload")
    ]
    assert payloads == [{"id": 10}, {"id": "9", "v": "new"}]
