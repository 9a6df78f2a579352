"""Helpers that stop Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, to be selected with an alias.

    Predicate pushdown inlines a computed column's expression into each filter on it, which would
    re-parse a document for every condition. Catalyst keeps such filters above a generator.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and pass it to ``body``, which may reuse the result."""
    return F.transform(F.array(expr), lambda x: body(x))[0]
