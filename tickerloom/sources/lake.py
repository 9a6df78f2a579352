"""Merge-on-read tables with primary keys, stored as plain Parquet.

Parquet has no ``MERGE``, and an in-place overwrite loses data if the job fails midway. Each write
therefore goes to a new numbered directory and is committed by Spark's ``_SUCCESS`` marker::

    daily_prices/batch=1/write=replace/   full snapshot of the table
    daily_prices/batch=2/write=append/    rows with new keys
    daily_prices/batch=3/write=merge/     upserts and deletes by key

Write cost scales with the size of the batch rather than the table, and readers never see partial
writes. Batches are immutable and never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.operators.keyed import dedupe_by_key, filter_new_rows
from tickerloom.runtime import new_work_dir
from tickerloom.schemas import TableSpec

# Boolean tombstone column: when true, ``Table.merge`` deletes the row's key.
DELETED_COLUMN = "is_deleted"

_MONTH_COLUMN = "in_month"

WriteMode = Literal["append", "merge", "replace"]


class Batch(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    write: WriteMode
    folder: str


@dataclass(frozen=True)
class Table:
    """A keyed table stored in a directory. A table with no data files reads as empty.

    Writes are atomic and validate rows against the spec in the same pass. They return the written
    rows read back from storage, so downstream use does not recompute the input.

    Attributes:
        base: Path to existing Parquet data holding the table's initial rows. It is never modified.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    base: str | None = None

    def with_columns(self, **columns: str) -> Table:
        """Return this table with additional nullable columns in its read and write schema."""
        return dataclasses.replace(self, spec=self.spec.with_columns(**columns))

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        batches = self.finished_batches()
        last_replace = max(
            (batch.number for batch in batches if batch.write == "replace"), default=0
        )
        batches = [batch for batch in batches if batch.number >= last_replace]
        insert_batches = list(takewhile(lambda batch: batch.write != "merge", batches))
        change_batches = batches[len(insert_batches) :]

        dfs = [self._scan(insert_batches)] if insert_batches else []
        if not last_replace and self.base and files.exists(self.spark, self.base):
            dfs.append(self._reader().parquet(self.base))
        df = reduce(DataFrame.unionByName, dfs or [self._scan([])]).drop(DELETED_COLUMN)
        if change_batches:
            changes = self._scan(change_batches, numbered=True)
            unchanged = filter_new_rows(df, changes, self.spec.key)
            if len(change_batches) > 1:
                changes = dedupe_by_key(changes, self.spec.key, ["batch"], "last")
            df = unchanged.unionByName(
                changes.filter(f"NOT {DELETED_COLUMN}").drop("batch", DELETED_COLUMN)
            )
        return df

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows. The caller must ensure that their keys are unique and not already stored."""
        return self.rows_of([self.write("append", df)])

    def append_unseen(self, df: DataFrame) -> DataFrame:
        """Append the rows whose keys are not already stored. Input keys must be unique."""
        return self.append(filter_new_rows(df, self.read(), self.spec.key))

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert one row per key, or delete the key where ``DELETED_COLUMN`` is true."""
        return self.rows_of([self.write("merge", changes)])

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete the rows matching the given keys, which must be unique."""
        tombstones = keys.select(*self.spec.key, F.lit(True).alias(DELETED_COLUMN))
        return self.merge(
            tombstones.unionByName(self._scan([]), allowMissingColumns=True)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with the given rows."""
        return self.rows_of([self.write("replace", df)])

    def compact(self) -> None:
        """Rewrite the table as one batch, partitioned or sorted by key, so that reads need no merge.

        Rows are copied unchanged and without revalidation, including columns added by other jobs.
        """
        batch_dirs = [batch.folder for batch in self.finished_batches()]
        if not batch_dirs:
            return
        stored = self.spark.read.option("basePath", self.path).parquet(
            *batch_dirs, mergeSchema=True
        )
        spec = self.spec.with_columns(
            **dict(stored.drop(DELETED_COLUMN, "batch", "write", _MONTH_COLUMN).dtypes)
        )
        relaxed_spec = dataclasses.replace(spec, required=(), vector_width=None)
        table = dataclasses.replace(self, spec=relaxed_spec)
        df = table.read()
        if not self._folder_columns():
            df = df.repartitionByRange(*spec.key).sortWithinPartitions(*spec.key)
        table.write("replace", df)

    def write(self, mode: WriteMode, df: DataFrame) -> Batch:
        """Append, merge or replace without reading the rows back."""
        batch_number = max((batch.number for batch in self._batches()), default=0) + 1
        batch = Batch(
            batch_number, mode, f"{self.path}/batch={batch_number}/write={mode}"
        )
        if mode != "merge" or DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        df = self._checked(df, distinct_keys=mode == "merge")
        if self.spec.month_of:
            df = df.withColumn(
                _MONTH_COLUMN,
                F.year(self.spec.month_of) * 100 + F.month(self.spec.month_of),
            )
        if self._folder_columns():
            # Unlike repartition, the rebalance hint splits skewed partitions.
            df = df.hint("rebalance", *self._folder_columns())
        self._save(df, batch.folder)
        return batch

    def finished_batches(self) -> list[Batch]:
        return self._batches("/_SUCCESS")

    def rows_of(self, batches: list[Batch]) -> DataFrame:
        """Return the rows written in the given batches."""
        return self._scan(batches).drop(DELETED_COLUMN)

    def beside(self, spec: TableSpec) -> Table:
        """Return a sidecar table for job metadata, named ``<table name>_<spec name>``."""
        sidecar_spec = dataclasses.replace(spec, name=f"{self.spec.name}_{spec.name}")
        return Table(self.spark, sidecar_spec, f"{self.path}_{spec.name}")

    def _folder_columns(self) -> list[str]:
        return [
            *self.spec.partition_by,
            *([_MONTH_COLUMN] if self.spec.month_of else []),
        ]

    def _batches(self, marker: str = "") -> list[Batch]:
        paths = files.glob(self.spark, f"{self.path}/batch=*/write=*{marker}")
        matches = (re.match(r".*/batch=(\d+)/write=(\w+)", path) for path in paths)
        return sorted(Batch(int(match[1]), match[2], match[0]) for match in matches)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(f"{self.spec.ddl}, {DELETED_COLUMN} boolean")

    def _scan(self, batches: list[Batch], numbered: bool = False) -> DataFrame:
        if not batches:
            return self._reader().parquet().limit(0)
        batch_dirs = [batch.folder for batch in batches]
        df = (
            self._reader()
            .option("basePath", self.path)
            .parquet(*batch_dirs)
            .drop("write", _MONTH_COLUMN)
        )
        return df if numbered else df.drop("batch")

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(self._folder_columns()).parquet(path)

    def _checked(self, df: DataFrame, distinct_keys: bool) -> DataFrame:
        """Cast to the table schema and add checks that fail the write on a constraint violation."""
        spec = self.spec
        key_sql = ", ".join(f"`{name}`" for name in spec.key)
        violations = {f"null {name}": f"`{name}` IS NULL" for name in spec.key}
        violations |= {
            f"null {name}": f"`{name}` IS NULL AND NOT {DELETED_COLUMN}"
            for name in spec.required
        }
        if embedding_dim := spec.vector_width:
            violations[f"vector not {embedding_dim} wide"] = (
                f"array_size(embedding) != {embedding_dim}"
            )
        if distinct_keys:
            violations["repeated key"] = f"count(*) OVER (PARTITION BY {key_sql}) > 1"
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in violations.items()
        )
        message = F.concat(
            F.lit(f"{spec.name}: "),
            F.expr(f"_fault || ' in ' || to_json(struct({key_sql}))"),
        )
        deleted_or_raise = F.when(F.isnull("_fault"), F.col(DELETED_COLUMN)).otherwise(
            F.raise_error(message)
        )
        cast_exprs = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in spec.columns.items()
        ]
        flagged = df.selectExpr(
            *cast_exprs, DELETED_COLUMN, f"CASE {when_clauses} END AS _fault"
        )
        return flagged.withColumn(DELETED_COLUMN, deleted_or_raise).drop("_fault")


@dataclass(frozen=True)
class Lake:
    """A collection of tables under a root directory.

    Attributes:
        base: Directory of ``<table name>.parquet`` datasets holding each table's initial rows.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    def table(self, spec: TableSpec, name: str | None = None) -> Table:
        name = name or spec.name
        base_path = f"{self.base}/{name}.parquet" if self.base else None
        return Table(
            self.spark,
            dataclasses.replace(spec, name=name),
            f"{self.root}/{name}",
            base_path,
        )

    def table_for(self, df: DataFrame, name: str, key: Sequence[str]) -> Table:
        """Return a table with the same schema as ``df``."""
        return self.table(TableSpec(name, dict(df.dtypes), tuple(key)))


@dataclass(frozen=True)
class Snapshot:
    """A read-only directory with one ``<table name>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )

    def tables(self, specs: Sequence[TableSpec]) -> list[tuple[TableSpec, DataFrame]]:
        return [(spec, self[spec]) for spec in specs]

    def branch(self) -> Lake:
        """Return a new lake in the shared directory as a zero-copy clone of this snapshot."""
        return Lake(self.spark, new_work_dir(self.spark, "lake"), self.folder)
