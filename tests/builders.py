"""Row builders for test tables. All tickers, users and articles in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import date

from tests.support import Row, at


def _serialize_body(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def response(
    response_id: int,
    ticker: str,
    body: object,
    minute: float = 0,
    status: int | None = 200,
) -> Row:
    return {
        "response_id": response_id,
        "ticker": ticker,
        "fetched_at": at(minute),
        "http_status": status,
        "body": _serialize_body(body),
    }


def news_response(
    response_id: int, ticker: str, *articles: Row | None, minute: float = 0
) -> Row:
    return response(response_id, ticker, {"results": articles}, minute)


def range_response(
    response_id: int, ticker: str, *bars: Row, minute: float = 0, **overrides: object
) -> Row:
    base_row = response(response_id, ticker, {"results": bars}, minute)
    return base_row | {"endpoint": "range", "attempt": 0} | overrides


def quote_response(
    response_id: int,
    ticker: str,
    body: object,
    minute: float = 0,
    status: int | None = 200,
) -> Row:
    return response(response_id, ticker, body, minute, status) | {
        "endpoint": "prev",
        "attempt": 0,
    }


def feed_bar(day: int, **measures: float | None) -> Row:
    """Build a price bar in the raw feed format for the given day of January 2024."""
    return {"t": int(at(300, day - 24).timestamp() * 1000), **measures}


def january_date(day: int) -> date:
    return date(2024, 1, day)


def bar(
    ticker: str, day: int | date, close: float | None, **measures: float | None
) -> Row:
    trade_date = january_date(day) if isinstance(day, int) else day
    return {
        "ticker": ticker,
        "trade_date": trade_date,
        "close_price": close,
        **measures,
    }


def article(article_id: str, ticker: str = "AAA", **columns: object) -> Row:
    required_fields = {
        "id": article_id,
        "ticker": ticker,
        "title": f"Title {article_id}",
        "payload": "{}",
    }
    return required_fields | {"synced_at": at()} | columns


def chunk_row(
    article_id: str, index: int, embedding: list[float | None], **columns: object
) -> Row:
    return {
        "id": f"{article_id}_{index}",
        "article_id": article_id,
        "ticker": "OLD",
        "chunk_index": index,
        "chunk_text": f"Passage {index} of {article_id}",
        "embedding": embedding,
        "model_name": "test-model",
        "embedded_at": at(),
    } | columns


def page_row(
    fetch_id: int,
    url: str,
    html: str | None,
    minute: float = 0,
    status: int | None = 200,
) -> Row:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": at(minute),
        "http_status": status,
        "html": html,
    }


def record_page_row(
    page_id: int, sync_id: int, cursor: str | None, body: object, minute: float = 0
) -> Row:
    base_row = {
        "page_id": page_id,
        "sync_id": sync_id,
        "page_cursor": cursor,
        "fetched_at": at(minute),
    }
    return base_row | {"http_status": 200, "body": _serialize_body(body)}


def entry(symbol: str, email: str = "a@test.example", **columns: object) -> Row:
    return {"symbol": symbol, "email": email, "updated_at": at(days=-1)} | columns


def request_row(
    request_id: int,
    operation: str,
    symbol: str | None,
    minute: float = 0,
    **columns: object,
) -> Row:
    base_row = {
        "request_id": request_id,
        "requested_at": at(minute),
        "operation": operation,
    }
    return (
        base_row
        | {"channel": "agent", "email": "a@test.example", "symbol": symbol}
        | columns
    )


def question(question_id: int, embedding: list[float] | None, **columns: object) -> Row:
    base_row = {
        "question_id": question_id,
        "asked_at": at(),
        "question": "What happened?",
    }
    return base_row | {"embedding": embedding} | columns
