"""Operators for user price requests: bars in a period, period summaries and latest quotes."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import parse_date, utc_date
from tickerloom.functions.numbers import clamp, percent_change, to_hundredths
from tickerloom.functions.text import is_ticker, null_to_empty
from tickerloom.operators.as_of import as_of_join
from tickerloom.operators.partitioning import salted_join
from tickerloom.operators.prices import BAR_COLUMNS, filter_bars_to_date_span
from tickerloom.operators.requests import deduplicate_requests, requested_ticker
from tickerloom.schemas import MEASURES
from tickerloom.sources.price_feed import normalize_bar, parse_range_responses

DEFAULT_HISTORY_DAYS = 30
MAX_HISTORY_DAYS = 365
MAX_BARS_PER_REQUEST = 5000

PERIOD_COLUMNS = ("request_id", "ticker", "from_date", "to_date")


def resolve_trailing_periods(requests: DataFrame) -> DataFrame:
    """Resolve each summary request to a period ending on the request date.

    Rejected requests have a non-null ``reason``.
    """
    history_days = clamp(
        "history_days", 1, MAX_HISTORY_DAYS, default=DEFAULT_HISTORY_DAYS
    )
    to_date = utc_date("requested_at")
    periods = deduplicate_requests(
        requests,
        ["price_summary"],
        requested_ticker(),
        F.date_sub(to_date, history_days).alias("from_date"),
        to_date.alias("to_date"),
    )
    return periods.withColumn(
        "reason", F.when(null_to_empty("ticker") == "", "blank_symbol")
    )


def resolve_explicit_periods(requests: DataFrame) -> DataFrame:
    """Parse and validate each range request's period. Rejected requests have a non-null ``reason``."""
    periods = deduplicate_requests(
        requests,
        ["price_range"],
        requested_ticker(),
        parse_date(F.col("from_text")).alias("from_date"),
        parse_date(F.col("to_text")).alias("to_date"),
    )
    reason = (
        F.when(~is_ticker(null_to_empty("ticker")), "invalid_symbol")
        .when(F.isnull("from_date"), "invalid_from_date")
        .when(F.isnull("to_date"), "invalid_to_date")
        .when(F.col("from_date") > F.col("to_date"), "reversed_range")
    )
    return periods.withColumn("reason", reason)


def collect_bars_per_period(
    periods: DataFrame,
    prices: DataFrame,
    year_bounds: tuple[int, int] = (MINYEAR, MAXYEAR),
) -> DataFrame:
    """Return each valid period with ``bars``, an array of its ticker's bars sorted by date.

    Periods are first widened to whole calendar years, so each ticker has only a few distinct spans
    regardless of request volume. Bars are collected once per span (at most 366 per year), and that
    array is then filtered to each request's period. The per-request results are never shuffled.

    Args:
        year_bounds: The first and last year containing any bar. Spans are clamped to this range.
    """
    span_keys = ["ticker", "first_year", "last_year"]
    first_year, last_year = (
        f"least(greatest(year({date_col}), {year_bounds[0]}), {year_bounds[1]})"
        for date_col in ("from_date", "to_date")
    )
    valid_periods = periods.filter("reason IS NULL")
    period_spans = valid_periods.selectExpr(
        *PERIOD_COLUMNS, f"{first_year} AS first_year", f"{last_year} AS last_year"
    )
    span_bars = (
        filter_bars_to_date_span(prices, period_spans.select("from_date", "to_date"))
        .repartition("ticker")
        .join(period_spans.select(*span_keys).distinct(), "ticker")
        .filter("year(trade_date) BETWEEN first_year AND last_year")
        .groupBy(*span_keys)
        .agg(F.sort_array(F.collect_list(F.struct(*BAR_COLUMNS))).alias("bars"))
    )
    bars_in_period = F.expr(
        "filter(bars, bar -> bar.trade_date BETWEEN from_date AND to_date)"
    )
    return salted_join(
        period_spans, span_bars, span_keys, "left", salt_by=["request_id"]
    ).select(*PERIOD_COLUMNS, F.coalesce(bars_in_period, F.array()).alias("bars"))


def explode_period_bars(
    periods: DataFrame, prices: DataFrame, limit: int = MAX_BARS_PER_REQUEST
) -> DataFrame:
    """Return one numbered row for each of the earliest ``limit`` bars in each valid period."""
    # Clamp to the years with data: users can request any years, and each distinct span is joined
    # to all bars of its ticker.
    year_bounds = prices.selectExpr(
        "nvl(year(min(trade_date)), 0)", "nvl(year(max(trade_date)), 0)"
    ).first()
    return (
        collect_bars_per_period(periods, prices, year_bounds)
        .select(
            "request_id",
            "ticker",
            F.least(F.size("bars"), F.lit(limit)).cast("bigint").alias("bar_count"),
            F.posexplode(F.slice("bars", 1, limit)).alias("place", "bar"),
        )
        .selectExpr(
            "request_id",
            "bar.trade_date",
            "ticker",
            "place + 1 AS bar_number",
            "bar_count",
            *(f"bar.{name}" for name in MEASURES),
        )
    )


def bar_summary_columns(bars: Column) -> list[Column]:
    """Return summary columns for a bar array: count, start and end values, change and close range."""
    first_bar = F.get(bars, 0)
    last_bar = F.get(bars, F.size(bars) - 1)
    start_close = first_bar["close_price"]
    end_close = last_bar["close_price"]
    return [
        F.size(bars).cast("bigint").alias("record_count"),
        first_bar["trade_date"].alias("start_date"),
        last_bar["trade_date"].alias("end_date"),
        start_close.alias("start_close"),
        end_close.alias("end_close"),
        to_hundredths(end_close - start_close).alias("price_change"),
        to_hundredths(percent_change(start_close, end_close)).alias("change_percent"),
        F.array_max(bars["close_price"]).alias("highest_close"),
        F.array_min(bars["close_price"]).alias("lowest_close"),
    ]


def price_summary(periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each valid period with its summary and ``bars``. Empty periods have a count of 0."""
    period_bars = collect_bars_per_period(periods, prices)
    return period_bars.select(
        *PERIOD_COLUMNS, *bar_summary_columns(F.col("bars")), "bars"
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Summarize each parseable ``range`` response, keeping its bars in delivery order."""
    response_columns = ["response_id", "ticker", "from_date", "to_date"]
    bars = F.transform("document.results", lambda bar: F.struct(*normalize_bar(bar)))
    dated_bars = F.filter(bars, lambda bar: bar["trade_date"].isNotNull())
    return (
        parse_range_responses(responses)
        .filter("document IS NOT NULL")
        .select(*response_columns, F.coalesce(dated_bars, F.array()).alias("bars"))
        .select(*response_columns, *bar_summary_columns(F.col("bars")))
        .distinct()
    )


def with_latest_quote(
    requests: DataFrame, quotes: DataFrame, symbol_col: str, *fields: str
) -> DataFrame:
    """Add a ``quote`` struct with ``fields`` from the latest quote as of the request time.

    Failed fetches are included when choosing the latest quote.
    """
    events = quotes.select(
        F.col("ticker").alias(symbol_col), "fetched_at", "response_id", *fields
    )
    return as_of_join(
        requests,
        events,
        key=symbol_col,
        probe_time="requested_at",
        event_time="fetched_at",
        tiebreak="response_id",
        into="quote",
    )


def latest_quote(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the quote for each latest-price request, with no fallback if the latest one is invalid."""
    quote_requests = deduplicate_requests(
        requests, ["price_latest"], requested_ticker(), "requested_at"
    )
    return with_latest_quote(
        quote_requests.filter("ticker != ''"), quotes, "ticker", "bar"
    ).selectExpr(
        "request_id",
        "ticker",
        "quote.response_id",
        "IF(quote.bar IS NULL, 'error', 'success') AS status",
        "quote.bar.*",
    )
