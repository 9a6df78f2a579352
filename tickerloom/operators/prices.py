"""Reports over the table of daily bars.

A ticker has at most one bar per day, so window partitions by ticker are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import percent_change
from tickerloom.operators.keyed import dedupe_by_key
from tickerloom.runtime import materialize
from tickerloom.schemas import MEASURES, PRICES

BAR_COLUMNS = ("trade_date", *MEASURES)

RETURN_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _ticker_history_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, keeping the latest delivery since the feed sends corrections."""
    return dedupe_by_key(bars, PRICES.key, ["delivery"], "last")


def price_history(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return all bars for the given tickers, numbered by date within each ticker."""
    bar_number = F.row_number().over(_ticker_history_window()).alias("bar_number")
    ticker_prices = prices.join(
        tickers.select("ticker").distinct(), "ticker", "left_semi"
    )
    return ticker_prices.select("ticker", "trade_date", bar_number, *MEASURES)


def filter_bars_to_date_span(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter bars to the overall date range of ``periods``, given as start and end date columns.

    The bounds are collected to the driver first, because file skipping requires literal predicates.
    """
    min_day, max_day = (
        periods.toDF("first", "last")
        .selectExpr("unix_date(min(first))", "unix_date(max(last))")
        .first()
    )
    return prices.filter(
        F.col("trade_date").between(
            *(F.date_from_unix_date(F.lit(day)) for day in (min_day, max_day))
        )
    )


def previous_close(prices: DataFrame, before: date) -> DataFrame:
    """Return each ticker's latest bar strictly before the given date, with no lookback limit."""
    prior_bars = prices.filter(
        F.col("trade_date") < F.lit(before.isoformat()).cast("date")
    )
    return dedupe_by_key(
        prior_bars.select("ticker", *BAR_COLUMNS), ["ticker"], ["trade_date"], "last"
    )


def close_change_aggs() -> list[Column]:
    """Return aggregates for the last close and its change from the first. Expects non-null closes."""
    first_close = F.min_by("close_price", "trade_date")
    last_close = F.max_by("close_price", "trade_date")
    return [
        last_close.alias("last_close"),
        percent_change(first_close, last_close).alias("change_percent"),
    ]


def coverage_aggs() -> list[Column]:
    """Return aggregates for the bar count and date range."""
    return [
        F.count("*").alias("price_records"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ]


def price_coverage(prices: DataFrame) -> DataFrame:
    """Return each ticker's bar count and date range, along with the table's total row count."""
    per_ticker = materialize(prices.groupBy("ticker").agg(*coverage_aggs()))
    return per_ticker.withColumn(
        "total_records", per_ticker.agg(F.sum("price_records")).scalar()
    )


def price_load_verification(prices: DataFrame, loaded_at: Column) -> DataFrame:
    """Return per-ticker load checks: coverage, refreshed bar count, last close and total volume."""
    return prices.groupBy("ticker").agg(
        *coverage_aggs(),
        F.count_if(F.col("updated_at") == loaded_at).alias("refreshed_records"),
        F.max_by("close_price", "trade_date").alias("last_close"),
        F.sum("volume").alias("total_volume"),
    )


def price_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of missing trading days between each ticker's first and last bar.

    A trading day is a date on which any ticker has a bar.
    """
    # Safe to broadcast: one narrow row per date, a few hundred a year regardless of ticker count.
    calendar = F.broadcast(
        prices.agg(F.sort_array(F.collect_set("trade_date")).alias("days"))
        .select("days", F.posexplode("days").alias("day_number", "trade_date"))
        .selectExpr(
            "trade_date",
            "day_number",
            "get(days, day_number - 1) AS day_before",
            "get(days, day_number + 1) AS day_after",
        )
    )
    missing_days = (
        F.col("day_number") - F.lag("day_number").over(_ticker_history_window()) - 1
    )
    return (
        prices.join(calendar, "trade_date")
        .select(
            "ticker",
            F.lag("day_after").over(_ticker_history_window()).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            missing_days.cast("bigint").alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def price_revisions(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per stored measure that differs from the latest delivery of its bar."""
    feed_bars = get_latest_bars(bars).select(
        *PRICES.key,
        "response_id",
        *(F.col(name).alias(f"feed_{name}") for name in MEASURES),
    )
    stack_args = ", ".join(f"'{name}', {name}, feed_{name}" for name in MEASURES)
    return (
        prices.join(feed_bars, list(PRICES.key))
        .selectExpr(
            *PRICES.key,
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, stored_value, feed_value)",
            "response_id",
        )
        .filter("stored_value IS DISTINCT FROM feed_value")
    )


def weekly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars into Monday-to-Sunday weekly bars, ignoring null measures."""

    def when_not_null(measure_col: str, value_col: str) -> Column:
        return F.when(F.isnotnull(measure_col), F.col(value_col))

    turnover = F.sum(F.col("vwap") * F.col("volume"))
    return prices.groupBy(
        "ticker", F.trunc("trade_date", "week").alias("week_start")
    ).agg(
        F.count("*").alias("bar_count"),
        F.min_by("open_price", when_not_null("open_price", "trade_date")).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", when_not_null("close_price", "trade_date")).alias(
            "close_price"
        ),
        F.sum("volume").alias("volume"),
        F.try_divide(turnover, F.sum(when_not_null("vwap", "volume"))).alias("vwap"),
    )


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Keep only positive closes, since returns cannot be computed from any others."""
    return prices.filter("close_price > 0").select(
        "ticker", "trade_date", "close_price"
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute returns between each ticker's consecutive positive closes, regardless of date gaps.

    A ticker's first close has no return and is dropped.
    """
    prev_close = F.lag("close_price").over(_ticker_history_window())
    return (
        filter_positive_closes(prices)
        .select(
            "ticker",
            "trade_date",
            F.lag("trade_date").over(_ticker_history_window()).alias("previous_date"),
            ((F.col("close_price") - prev_close) / prev_close).alias("daily_return"),
        )
        .filter("previous_date IS NOT NULL")
    )


def return_quantiles(
    prices: DataFrame,
    quantiles: Mapping[str, float] = RETURN_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate return quantiles across tickers per date, within a rank error of 1 / ``accuracy``."""
    estimates = F.percentile_approx("daily_return", list(quantiles.values()), accuracy)
    quantile_columns = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        daily_returns(prices)
        .groupBy("trade_date")
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .select("trade_date", "return_count", *quantile_columns)
    )


def get_adjacent_closes(ticker_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the nearest positive closes before and after each distinct ``ticker`` and ``day``.

    ``before`` and ``after`` are structs holding the nearest bars strictly before and after the day.
    ``last_close`` and ``peak_close`` cover the bars on or after it. Lookup dates and bars are merged
    into one row per ticker and date, so frequently requested tickers do not cause skew.
    """
    lookup_dates = ticker_days.select(
        "ticker", F.col("day").alias("trade_date"), F.lit(True).alias("is_asked")
    )
    timeline = (
        filter_positive_closes(prices)
        .unionByName(lookup_dates.distinct(), allowMissingColumns=True)
        .repartition("ticker")
        .groupBy("ticker", "trade_date")
        .agg(
            F.max("close_price").alias("close_price"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    # Frames starting at unboundedPreceding take a single pass, so look ahead by sorting descending.
    descending_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    before_window = _ticker_history_window().rowsBetween(Window.unboundedPreceding, -1)
    after_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    on_or_after_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bar = F.when(F.isnotnull("close_price"), F.struct("trade_date", "close_price"))
    return (
        timeline.select(
            "ticker",
            F.col("trade_date").alias("day"),
            "is_asked",
            F.last(bar, ignorenulls=True).over(before_window).alias("before"),
            F.last(bar, ignorenulls=True).over(after_window).alias("after"),
            F.first("close_price", ignorenulls=True)
            .over(on_or_after_window)
            .alias("last_close"),
            F.max("close_price").over(on_or_after_window).alias("peak_close"),
        )
        .filter("is_asked")
        .drop("is_asked")
    )
