"""Discover the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerloom import queries


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a query for every ``(spark, data_dir)`` function in this package, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                purpose = function.__doc__.splitlines()[0]
                registry[name] = Query(
                    function, purpose, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(registry.items()))
