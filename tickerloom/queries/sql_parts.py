"""DuckDB SQL fragments shared by the query modules."""

from __future__ import annotations

from tickerloom.queries import NOW
from tickerloom.schemas import MEASURES

SQL_NOW = f"TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}'"

MEASURE_COLUMNS_SQL = ", ".join(MEASURES)


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalize_symbol(symbol: str) -> str:
    return f"upper({strip_whitespace(symbol)})"


def is_valid_symbol(symbol: str) -> str:
    return rf"regexp_full_match({symbol}, '[A-Z]{{1,10}}(\.[A-Z]{{1,2}})?')"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def to_utc_date(timestamp: str) -> str:
    return f"CAST({to_utc(timestamp)} AS DATE)"


def percent(start: str, end: str) -> str:
    return f"({end} - {start}) / nullif({start}, 0) * 100"


def finite(vector: str) -> str:
    return f"(len({vector}) = 384 AND len([x FOR x IN {vector} IF isfinite(x)]) = 384)"


def is_valid_vector(vector: str) -> str:
    return f"({finite(vector)} AND len([x FOR x IN {vector} IF x <> 0]) > 0)"


def to_spark_json(value: str) -> str:
    """Serialize JSON to match Spark, escaping characters above U+FFFF as surrogate pairs."""
    escape_sql = r"printf('\u%X\u%X', 55232 + unicode(wide) // 1024, 56320 + unicode(wide) % 1024)"
    return rf"""list_reduce(
        regexp_extract_all({value}, '[\x{{10000}}-\x{{10FFFF}}]'),
        lambda spelled, wide: replace(spelled, wide, {escape_sql}),
        CAST({value} AS VARCHAR))"""


def select_requests(*operations: str) -> str:
    """Select distinct requests for ``operations``, with normalized ``ticker`` and ``asker``."""
    return f"""(
    SELECT DISTINCT *,
           coalesce({normalize_symbol("symbol")}, '') AS ticker,
           coalesce({strip_whitespace("email")}, '') AS asker
    FROM user_requests
    WHERE operation IN ({", ".join(map(repr, operations))}))"""


def parse_responses(table: str) -> str:
    """Deduplicate responses, setting ``document`` if a successful call returned a JSON object."""
    columns = (
        "*"
        if table == "record_pages"
        else f"* REPLACE ({normalize_symbol('ticker')} AS ticker)"
    )
    return f"""(
    SELECT {columns},
           CASE WHEN http_status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                THEN TRY_CAST(body AS JSON) END AS document
    FROM (SELECT DISTINCT * FROM {table}))"""


def explode_items(table: str, array_field: str) -> str:
    """Explode a JSON array in each response into rows with ``item`` and ``item_index``."""
    return f"""(
    SELECT * EXCLUDE (body, document, items),
           unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index
    FROM (SELECT *, json_extract(document, '$.{array_field}[*]') AS items FROM {parse_responses(table)}))"""


def extract_measures(bar: str) -> str:
    fields = zip(("o", "h", "l", "c", "v", "vw"), MEASURES, strict=True)
    return ", ".join(
        f"CAST({bar} ->> '$.{field}' AS DOUBLE) AS {name}" for field, name in fields
    )


def extract_ticker_insight(article: str, ticker: str) -> str:
    insights = f"json_extract({article}, '$.insights[*]')"
    return (
        f"[i FOR i IN {insights} IF json_extract_string(i, '$.ticker') = {ticker}][1]"
    )


WATCHLIST_ENTRIES = f"""(
    SELECT email, {normalize_symbol("symbol")} AS ticker, max(updated_at) AS updated_at
    FROM watchlist WHERE {normalize_symbol("symbol")} <> '' GROUP BY ALL)"""

IS_WATCHED = f"ticker IN (SELECT ticker FROM {WATCHLIST_ENTRIES})"

ORDER_BY_DELIVERY_ASC = "ORDER BY fetched_at, response_id, item_index"
ORDER_BY_DELIVERY_DESC = "ORDER BY fetched_at DESC, response_id DESC, item_index DESC"

DELIVERED_ARTICLES = rf"""(
    SELECT response_id, item_index, fetched_at,
           item ->> '$.id' AS id,
           ticker,
           coalesce(item ->> '$.title', '') AS title,
           item ->> '$.description' AS description,
           item ->> '$.author' AS author,
           item ->> '$.article_url' AS article_url,
           item ->> '$.publisher.name' AS publisher_name,
           coalesce(item ->> '$.keywords', '[]') AS keywords,
           insight ->> '$.sentiment' AS sentiment,
           insight ->> '$.sentiment_reasoning' AS sentiment_reasoning,
           CASE WHEN regexp_full_match(published, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN {to_utc("TRY_CAST(published AS TIMESTAMPTZ)")} END AS published_utc,
           {to_spark_json("item")} AS payload
    FROM (SELECT *, item ->> '$.published_utc' AS published,
                 {extract_ticker_insight("item", "ticker")} AS insight
          FROM {explode_items("news_responses", "results")}))"""

NEW_ARTICLES = f"""(
    SELECT * FROM {DELIVERED_ARTICLES}
    WHERE {IS_WATCHED} AND id IS NOT NULL AND id NOT IN (SELECT id FROM news_articles)
    QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_DELIVERY_ASC}) = 1)"""

DELIVERED_BARS = f"""(
    SELECT response_id, item_index, attempt, {to_utc("fetched_at")} AS fetched_at, ticker,
           CAST(make_timestamp(1000 * CAST(item ->> '$.t' AS BIGINT)) AS DATE) AS trade_date,
           {extract_measures("item")}
    FROM {explode_items("price_responses", "results")}
    WHERE endpoint = 'range' AND (item ->> '$.t') IS NOT NULL)"""

LATEST_BARS = f"""(
    SELECT * FROM {DELIVERED_BARS}
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date {ORDER_BY_DELIVERY_DESC}) = 1)"""


def upsert_prices(updated_at: str) -> str:
    """Build SQL for the price table after upserting the latest bars for watched tickers."""
    return f"""(
    WITH loaded AS (
        SELECT ticker, trade_date, {MEASURE_COLUMNS_SQL}, {updated_at} AS updated_at
        FROM {LATEST_BARS} WHERE {IS_WATCHED})
    SELECT * FROM loaded
    UNION ALL
    SELECT ticker, trade_date, {MEASURE_COLUMNS_SQL}, {to_utc("updated_at")}
    FROM daily_prices ANTI JOIN loaded USING (ticker, trade_date))"""


def summarize_prices(bars_sql: str, group_key: str) -> str:
    """Summarize prices per ``group_key``, ordering each group's bars by ``place``."""
    return f"""
    SELECT * EXCLUDE (highest_close, lowest_close),
           CAST(printf('%.2f', end_close - start_close) AS DOUBLE) + 0.0 AS price_change,
           CAST(printf('%.2f', {percent("start_close", "end_close")}) AS DOUBLE) + 0.0
               AS change_percent,
           highest_close, lowest_close
    FROM (SELECT {group_key}, ticker, from_date, to_date, count(trade_date) AS record_count,
                 first(trade_date ORDER BY place) AS start_date,
                 last(trade_date ORDER BY place) AS end_date,
                 first(close_price ORDER BY place) AS start_close,
                 last(close_price ORDER BY place) AS end_close,
                 max(close_price) AS highest_close, min(close_price) AS lowest_close
          FROM ({bars_sql}) GROUP BY ALL)"""


QUOTES = f"""(
    SELECT *,
           CASE WHEN coalesce(document ->> '$.status', 'OK') = 'OK'
                 AND CAST(document ->> '$.resultsCount' AS DOUBLE) IS DISTINCT FROM 0
                THEN CAST(json_extract_string(quote, '$.' || [
                         name FOR name IN ['c', 'p', 'price', 'last_price', 'vw']
                         IF list_contains(json_keys(quote), name)][1]) AS DOUBLE)
           END AS latest_price
    FROM (SELECT *,
                 CASE WHEN NOT list_contains(json_keys(document), 'results') THEN document
                      WHEN json_type(document, '$.results') = 'ARRAY'
                      THEN json_extract(document, '$.results[0]')
                      ELSE json_extract(document, '$.results') END AS quote
          FROM {parse_responses("price_responses")} WHERE endpoint = 'prev'))"""

DEDUPLICATED_QUOTES = f"""(
    SELECT * FROM {QUOTES}
    QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY response_id DESC) = 1)"""

DAILY_RETURNS = """(
    SELECT ticker, trade_date,
           lag(trade_date) OVER history AS previous_date,
           (close_price - lag(close_price) OVER history) / lag(close_price) OVER history
               AS daily_return
    FROM daily_prices
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY previous_date IS NOT NULL)"""

NORMALIZED_QUESTIONS = f"""(
    SELECT * REPLACE (nullif({normalize_symbol("ticker")}, '') AS ticker,
                      CAST(embedding AS DOUBLE[]) AS embedding)
    FROM search_questions
    WHERE {strip_whitespace("question")} <> '' AND {is_valid_vector("embedding")})"""


def distance(left: str, right: str) -> str:
    return f"round(1 - list_cosine_similarity({left}, {right}), 12)"


def nearest_passages(k: str, condition: str = "true") -> str:
    """Select the ``k`` nearest chunks per question by brute-force search.

    ``condition`` filters candidates and can reference the question as ``q`` and the article as ``n``.
    """
    return f"""(
    SELECT question_id,
           CAST(row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id)
                AS INTEGER) AS hit_rank,
           * EXCLUDE (question_id, k)
    FROM (SELECT q.question_id, {k} AS k, c.id AS chunk_id, c.article_id,
                 n.ticker, n.title, n.article_url, {to_utc("n.published_utc")} AS published_utc,
                 c.chunk_text, {distance("q.embedding", "c.embedding")} AS distance
          FROM (SELECT * FROM chunk_vectors WHERE {is_valid_vector("embedding")}) c
          LEFT JOIN news_articles n ON n.id = c.article_id
          JOIN {NORMALIZED_QUESTIONS} q ON {condition})
    QUALIFY hit_rank <= k)"""


def apply_watchlist_edits(edits_sql: str) -> str:
    """Build SQL for the watchlist after applying edits.

    Each edit has an ``action`` of 'insert', 'overwrite' or 'delete'. Inserting an existing
    (symbol, email) key is a no-op. Among the remaining edits, the last write wins.
    """
    return f"""(
    WITH steps AS (
        SELECT symbol, email, CAST(latest_price AS DOUBLE) AS latest_price, updated_at,
               NULL AS request_id, 'overwrite' AS action, 0 AS phase
        FROM watchlist
        UNION ALL
        SELECT symbol, email, latest_price, requested_at, request_id, action, 1 FROM {edits_sql}),
    effective AS (
        SELECT *, row_number() OVER pair AS turn FROM steps
        WINDOW pair AS (PARTITION BY symbol, email ORDER BY phase, updated_at, request_id)
        QUALIFY action <> 'insert' OR coalesce(lag(action) OVER pair, 'delete') = 'delete')
    SELECT symbol, email, latest_price, {to_utc("updated_at")} AS updated_at
    FROM effective
    QUALIFY turn = max(turn) OVER (PARTITION BY symbol, email) AND action <> 'delete')"""
