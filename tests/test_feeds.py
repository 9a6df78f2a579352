import json
from decimal import Decimal

from tests.builders import (
    feed_bar,
    january_date,
    news_response,
    quote_response,
    range_response,
    record_page_row,
    response,
)
from tests.support import frame, rows_of, collect_tuples
from tickerloom.plans.quarantine import quarantine_feeds
from tickerloom.schemas import NEWS_RESPONSES, PRICE_RESPONSES, RECORD_PAGES
from tickerloom.sources.news_feed import (
    flatten_news,
    scan_articles_with_id,
    scan_news_feed,
)
from tickerloom.sources.price_feed import scan_bar_feed, scan_quotes
from tickerloom.sources.record_feed import scan_paged_records

VALID_BODY = (
    '{"results":[{"id":"a","publisher":{"name":"Wire"}},{"id":"b"}],"meta":{"count":2}}'
)

# Deliberately malformed response bodies.
MALFORMED_BODIES = [VALID_BODY[:length] for length in range(len(VALID_BODY))] + [
    None,
    "null",
    "<html>Error</html>",
    f"[{VALID_BODY}]",
    VALID_BODY + " trailing",
    VALID_BODY + VALID_BODY,
    VALID_BODY + "}",
    VALID_BODY + ',"x":1',
    VALID_BODY + ",{}",
    VALID_BODY + '],"x":[1',
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace("2", "NaN"),
]


def test_failed_request_yields_no_rows_even_with_valid_body(spark):
    responses = [
        response(n, "A", VALID_BODY, status=status)
        for n, status in enumerate([None, 400, 399])
    ]
    articles_df = scan_articles_with_id(frame(spark, NEWS_RESPONSES, responses))
    assert collect_tuples(articles_df, "response_id", "item_index", "id") == [
        (2, 0, "a"),
        (2, 1, "b"),
    ]


def test_flatten_news_applies_defaults_and_uses_first_matching_insight(spark):
    insights = [
        None,
        {"ticker": "aaa", "sentiment": "negative"},
        {"ticker": "AAA", "sentiment": None, "sentiment_reasoning": "First"},
        {"ticker": "AAA", "sentiment": "positive"},
    ]
    full_article = {
        "id": 7,
        "title": "T",
        "keywords": ["x", None],
        "insights": insights,
        "extra": [1],
    }
    responses = [
        news_response(
            1, " aaa\t", full_article, {"title": None, "keywords": None}, None
        )
    ]
    articles_df = flatten_news(scan_news_feed(frame(spark, NEWS_RESPONSES, responses)))
    columns = [
        "item_index",
        "id",
        "ticker",
        "title",
        "keywords",
        "sentiment",
        "sentiment_reasoning",
    ]
    assert collect_tuples(articles_df, *columns) == [
        (0, "7", "AAA", "T", ["x", None], None, "First"),
        (1, None, "AAA", "", [], None, None),
        (2, None, "AAA", "", [], None, None),
    ]
    assert (
        json.loads(articles_df.filter("item_index = 0").first().payload) == full_article
    )


def test_bars_preserve_item_index_and_nulls(spark):
    responses = [
        range_response(1, "aaa", {"c": 1}, feed_bar(2, c=5, v=10), feed_bar(2, c=None)),
        quote_response(2, "AAA", {"results": [feed_bar(3, c=9)]}),
    ]
    bars_df = scan_bar_feed(frame(spark, PRICE_RESPONSES, responses))
    assert collect_tuples(
        bars_df, "item_index", "ticker", "trade_date", "close_price", "volume"
    ) == [
        (1, "AAA", january_date(2), 5.0, 10.0),
        (2, "AAA", january_date(2), None, None),
    ]


def test_parses_latest_price_across_response_formats(spark):
    price_by_body = {
        '{"status":"OK","resultsCount":1,"results":[{"c":12.5},{"c":1}]}': 12.5,
        '{"status":null,"results":{"vw":9,"p":2}}': 2,
        '{"price":3}': 3,
        '{"last_price":1e2}': 100,
        '{"results":[{"c":0}]}': 0,
        '{"results":[{"c":null,"p":2}]}': None,
        '{"status":"DELAYED","results":[{"c":1}]}': None,
        '{"resultsCount":0,"results":[{"c":1}]}': None,
        '{"results":[],"c":4}': None,
        '{"results":null,"c":4}': None,
        '{"results":[null],"c":4}': None,
        '[{"c":1}]': None,
        '{"price":3': None,
        '{"price":3}}': None,
    }
    responses = [quote_response(n, "A", body) for n, body in enumerate(price_by_body)]
    quotes_df = scan_quotes(frame(spark, PRICE_RESPONSES, responses))
    assert collect_tuples(quotes_df, "response_id", "latest_price") == list(
        enumerate(price_by_body.values())
    )


def test_records_preserve_nested_and_null_fields(spark):
    item = {
        "id": 10**20,
        "ratio": {"from": 1, "to": None},
        "tags": ["é", "📉"],
        "amount": 0.1,
    }
    pages_df = frame(
        spark,
        RECORD_PAGES,
        [record_page_row(1, 1, None, {"items": [{"id": None}, item]})],
    )
    (record,) = rows_of(scan_paged_records(pages_df))
    assert (record["id"], record["item_index"]) == (str(10**20), 1)
    assert json.loads(record["payload"]) == item


def test_quarantine_deduplicates_errors_and_is_idempotent(spark, lake):
    no_answer = response(1, "A", "partial", status=None)
    feeds = (
        frame(
            spark,
            NEWS_RESPONSES,
            [no_answer, no_answer, response(2, "A", {"results": []})],
        ),
        frame(spark, PRICE_RESPONSES, [range_response(1, "A", feed_bar(2), {"c": 1})]),
        frame(
            spark,
            RECORD_PAGES,
            [record_page_row(1, 1, None, {}) | {"http_status": 500}],
        ),
    )
    quarantined_df = quarantine_feeds(lake, *feeds)
    assert collect_tuples(
        quarantined_df, "feed", "item_index", "reason", "raw_text"
    ) == [
        ("bars", 1, "missing_key", '{"c":1}'),
        ("news", -1, "no_answer", "partial"),
        ("records", -1, "http_error", "{}"),
    ]
    assert quarantine_feeds(lake, *feeds).isEmpty()


def test_quotes_allow_duplicate_keys_but_reject_trailing_content(spark):
    bodies = [
        '{"status":"OK","note":1,"note":2,"results":[{"c":4,"c":5}]}',
        '{"price":3},"x":1',
        '{"price":3},{}',
    ]
    quotes_df = scan_quotes(
        frame(
            spark,
            PRICE_RESPONSES,
            [quote_response(n, "A", b) for n, b in enumerate(bodies)],
        )
    )
    assert collect_tuples(
        quotes_df, "response_id", "latest_price", "bar.close_price"
    ) == [
        (0, 5.0, 5.0),
        (1, None, None),
        (2, None, None),
    ]


def test_payload_preserves_decimals_beyond_double_precision(spark):
    body = '{"items":[null,{"id":1,"sum":[12345678901234567.89],"text":"é"}]}'
    [(item_index, payload)] = collect_tuples(
        scan_paged_records(
            frame(spark, RECORD_PAGES, [record_page_row(1, 1, None, body)])
        ),
        "item_index",
        "payload",
    )
    assert (
        json.loads(payload, parse_float=Decimal)
        == json.loads(body, parse_float=Decimal)["items"][item_index]
    )
