"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import TableSpec
from tickerloom.sources.lake import Table

JSON_COLUMNS = ("payload", "keywords")

Row = dict[str, object]


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-24 00:00 UTC."""
    return datetime(2024, 1, 24, tzinfo=UTC) + timedelta(days=days, minutes=minutes)


def frame(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are set to null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows_of(df: DataFrame) -> list[Row]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in rows_of(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_table_rows(data_dir: str, spec: TableSpec) -> list[Row]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows_of(df), expected.to_pylist())


def assert_same_rows(actual: list[Row], expected: list[Row]) -> None:
    """Assert that the rows are equal as multisets, ignoring floating-point rounding and JSON formatting."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_row(row: Row) -> Row:
    def normalize_value(name: str, value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        if name in JSON_COLUMNS and isinstance(value, str):
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    return {name: normalize_value(name, value) for name, value in row.items()}


def _sort_key(row: Row) -> list[str]:
    return [
        f"{value:.6f}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_is_close, left.values(), right.values())
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def find_shuffled_scans(df: DataFrame) -> list[str]:
    """Return the paths of Parquet scans that reach a shuffle without being reduced by a broadcast join or ``mapInArrow``."""

    def visit(node, feeds_shuffle: bool) -> Iterator[str]:
        name = node.nodeName()
        if name.startswith("Scan parquet") and feeds_shuffle:
            yield node.relation().location().rootPaths().mkString(",")
        reduces_rows = name in ("BroadcastExchange", "MapInArrow") or (
            name == "BroadcastHashJoin"
            and node.joinType().toString() in ("Inner", "LeftSemi")
        )
        is_shuffle = (
            name == "Exchange" and node.outputPartitioning().numPartitions() > 1
        )
        for i in range(node.children().size()):
            yield from visit(
                node.children().apply(i),
                is_shuffle or (feeds_shuffle and not reduces_rows),
            )

    plan = df.select("*")._jdf.queryExecution().executedPlan()
    return list(
        visit(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
            False,
        )
    )


@contextmanager
def stopped_after_writing(spec: TableSpec) -> Iterator[None]:
    """Simulate a job failure immediately after the first completed write to the given table."""
    original_save = Table._save

    def save_and_fail(table: Table, df: DataFrame, folder: str) -> None:
        original_save(table, df, folder)
        if table.spec.name == spec.name:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, "_save", save_and_fail)
        yield
