"""Normalization and validation of user-entered text and ticker symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A ticker is 1 to 10 letters, optionally followed by a share class as in BRK.B.
TICKER_PATTERN = r"[A-Z]{1,10}(\.[A-Z]{1,2})?"


def strip(text: Column | str, characters: str = WHITESPACE) -> Column:
    """Trim ``characters`` (Unicode whitespace by default) from both ends of the text."""
    return F.btrim(text, F.lit(characters))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return null_to_empty(strip(text)) != ""


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def normalize_symbol(symbol: Column | str) -> Column:
    """Trim and uppercase a symbol to get its canonical lookup key."""
    return F.upper(strip(symbol))


def is_ticker(symbol: Column | str) -> Column:
    """Return whether a normalized symbol has a valid ticker format."""
    return matches_fully(symbol, TICKER_PATTERN)
