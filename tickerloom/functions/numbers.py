"""Price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column | str, lower: int, upper: int, *, default: int) -> Column:
    """Clamp the value to ``[lower, upper]``, first replacing null with ``default``."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(default)), F.lit(lower)), F.lit(upper)
    )


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from ``start`` to ``end``, or null if either is null or ``start`` is 0."""
    return F.try_divide(end - start, start) * 100


def to_hundredths(value: Column) -> Column:
    """Round a double's exact binary value to two decimal places, using half-even rounding.

    Spark's ``bround`` uses the shortest decimal representation instead, so it rounds 2.675 (stored
    as 2.67499...) to 2.68. Adding 0.0 normalizes negative zero.
    """
    formatted = F.call_function("format_number", value, F.lit("0.00"))
    return F.coalesce(formatted.try_cast("double"), value) + 0.0
