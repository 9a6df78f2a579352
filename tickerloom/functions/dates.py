"""UTC date and timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.text import matches_fully

SECONDS_PER_DAY = 86_400

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected because Spark treats them as local time."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.lit(timestamp)


def _epoch_day_to_date(epoch_day: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_day).try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return _epoch_day_to_date(F.unix_seconds(timestamp) / SECONDS_PER_DAY)


def date_of_millis(epoch_millis: Column) -> Column:
    return _epoch_day_to_date(epoch_millis / (SECONDS_PER_DAY * 1000))


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for any other input."""
    return F.when(matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset, returning null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(matches_fully(text, TIMESTAMP_PATTERN), parsed)
