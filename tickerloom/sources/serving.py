"""Relational serving store, read and written by executors in parallel over JDBC."""

from __future__ import annotations

import logging
import operator
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.vectors import is_finite_vector
from tickerloom.operators.keyed import filter_new_rows
from tickerloom.runtime import is_single_process, materialize, new_work_dir
from tickerloom.schemas import TableSpec

URL_SETTING = "spark.tickerloom.serving.url"

# Every table gets a key hash column, so reads partition evenly regardless of data skew.
SHARD, SHARDS = "key_shard", 4096

_INSERT_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Database-specific type mappings, DDL and connection settings.

    Attributes:
        types: Database column type for each Spark type; 'key' applies to string key columns.
        primary_key: DDL template that enforces uniqueness of the ``{key}`` columns.
        hidden_key: Extra columns that the template adds to the primary key.
        stand_ins: Fallback types for Spark types that the database cannot store losslessly.
        max_key_bytes: Maximum key size supported by the index.
    """

    types: Mapping[str, str]
    primary_key: str = "PRIMARY KEY ({key})"
    hidden_key: tuple[str, ...] = ()
    stand_ins: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    max_key_bytes: int = 2000


_PLAIN_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}

DIALECTS = {
    "postgresql": Dialect(
        types={
            **_PLAIN_TYPES,
            "key": "TEXT",
            "string": "TEXT",
            "timestamp": "TIMESTAMPTZ",
            "decimal(38,10)": "NUMERIC(38,10)",
            "array<double>": "VECTOR({width})",
        },
        # Lets the server cast string parameters to vectors.
        properties={"stringtype": "unspecified", "reWriteBatchedInserts": "true"},
    ),
    # Derby lacks time zones, caps decimal precision at 31, and ignores trailing spaces in comparisons.
    "derby": Dialect(
        types={
            **_PLAIN_TYPES,
            "key": "VARCHAR(8000)",
            "string": "CLOB",
            "array<double>": "CLOB",
        },
        primary_key=(
            '"key_lengths" BIGINT NOT NULL GENERATED ALWAYS AS ({key_lengths}), '
            'PRIMARY KEY ({key}, "key_lengths")'
        ),
        hidden_key=("key_lengths",),
        stand_ins={"timestamp": "bigint", "decimal(38,10)": "string"},
        max_key_bytes=8000,
    ),
}


@dataclass(frozen=True)
class ServingStore:
    """Client for a serving database. Its JDBC driver must be on Spark's classpath.

    Attributes:
        connections: Maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def name(self) -> str:
        """Stable store identifier that does not expose the URL, which may contain a password."""
        return uuid.uuid5(uuid.NAMESPACE_URL, re.split("[?;]", self.url)[0]).hex

    @property
    def dialect(self) -> Dialect:
        name = self.url.removeprefix("jdbc:").partition(":")[0]
        if name not in DIALECTS:
            raise ValueError(
                f"Unsupported database {name!r}; choose one of: {', '.join(DIALECTS)}"
            )
        return DIALECTS[name]

    def fault(self, spec: TableSpec) -> Column:
        """Return the reason the store would reject a row, or null if the row is valid."""
        key_bytes = F.octet_length(F.concat_ws("", *spec.key))
        reason = F.when(
            reduce(operator.or_, map(F.isnull, spec.not_null)), "missing_value"
        )
        reason = reason.when(key_bytes > self.dialect.max_key_bytes, "key_too_long")
        if spec.vector_width:
            reason = reason.when(
                ~is_finite_vector("embedding", spec.vector_width), "bad_vector"
            )
        return reason

    def insert_unseen(self, df: DataFrame, spec: TableSpec) -> int:
        """Insert rows whose keys are not yet stored and return their count. Input keys must be unique.

        Only the incoming keys are looked up, so the cost does not grow with the target table. If a
        task fails just after committing, Spark's retry hits a primary key violation. The insert is
        then retried with only the keys that are still missing.
        """
        df = materialize(df.select(*spec.columns))
        new_rows = (
            df if self._create_if_missing(spec) else self._without_stored_keys(df, spec)
        )
        count = new_rows.count()
        for attempt in range(1, _INSERT_ATTEMPTS + 1):
            try:
                self._insert(new_rows, spec)
                break
            except Py4JJavaError:
                if attempt == _INSERT_ATTEMPTS:
                    raise
                log.warning("Inserting into %s failed; comparing keys again", spec.name)
                new_rows = self._without_stored_keys(new_rows, spec)
        return count

    def upsert(self, df: DataFrame, spec: TableSpec) -> int:
        """Upsert rows with unique keys, fully replacing existing matches, and return the row count.

        Executors load a staging table in parallel, which is then applied in a single transaction.
        Readers always see each key exactly once, and an aborted job leaves the target unchanged.
        """
        self._create_if_missing(spec)
        table = _quote_identifier(spec.name)
        columns = ", ".join(map(_quote_identifier, [*spec.columns, SHARD]))
        with self._staged(df, spec) as staging, self._statement() as statement:
            connection = statement.getConnection()
            source = _quote_identifier(staging.name)
            connection.setAutoCommit(False)
            try:
                statement.execute(
                    f"DELETE FROM {table} WHERE {self._has_key_in(spec, staging)}"
                )
                count = statement.executeLargeUpdate(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source}"
                )
                connection.commit()
            finally:
                connection.rollback()
        return count

    def read(self, spec: TableSpec, partition_col: str = SHARD) -> DataFrame:
        """Read a table using its lake schema, with one ``partition_col`` range per connection."""
        return self._scan(spec, self._ranges(spec, partition_col))

    def count(self, spec: TableSpec) -> int:
        return self._numbers(f"SELECT COUNT(*) FROM {_quote_identifier(spec.name)}")[0]

    @contextmanager
    def _staged(self, df: DataFrame, spec: TableSpec) -> Iterator[TableSpec]:
        """Load ``df`` into a new staging table, yield its spec and drop the table on exit."""
        staging = replace(spec, name=f"staging_{uuid.uuid4().hex}")
        try:
            self.insert_unseen(df, staging)
            yield staging
        finally:
            if self._exists(staging):
                with self._statement() as statement:
                    statement.execute(f"DROP TABLE {_quote_identifier(staging.name)}")

    def _without_stored_keys(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        key_spec = TableSpec(
            spec.name, {name: spec.columns[name] for name in spec.key}, spec.key
        )
        with self._staged(df, key_spec) as staging:
            key_exists = self._has_key_in(staging, spec)
            existing_keys = self._scan(
                staging,
                [
                    f"({shard_range}) AND {key_exists}"
                    for shard_range in self._ranges(staging, SHARD)
                ],
            )
            return materialize(filter_new_rows(df, existing_keys, spec.key))

    def _has_key_in(self, outer: TableSpec, inner: TableSpec) -> str:
        """Build an EXISTS predicate that looks up each ``outer`` key in the primary key of ``inner``."""
        columns = map(_quote_identifier, [*outer.key, *self.dialect.hidden_key])
        join_condition = " AND ".join(
            f"{_quote_identifier(inner.name)}.{name} = {_quote_identifier(outer.name)}.{name}"
            for name in columns
        )
        return f"EXISTS (SELECT 1 FROM {_quote_identifier(inner.name)} WHERE {join_condition})"

    def _scan(self, spec: TableSpec, predicates: list[str]) -> DataFrame:
        properties = {**self._properties(), "fetchsize": "1000"}
        df = self.spark.read.jdbc(
            self.url,
            _quote_identifier(spec.name),
            predicates=predicates,
            properties=properties,
        )
        return df.select(
            *(self._received(name, kind) for name, kind in spec.columns.items())
        )

    def _ranges(self, spec: TableSpec, partition_col: str) -> list[str]:
        """Build range predicates on an integer or timestamp column. Each row matches exactly one."""
        column = _quote_identifier(partition_col)
        if self._sent_type(spec.columns.get(partition_col, "int")) == "timestamp":
            column = f"CAST(EXTRACT(EPOCH FROM {column}) AS BIGINT)"
        bounds_query = (
            f"SELECT MIN({column}), MAX({column}) FROM {_quote_identifier(spec.name)}"
        )
        low, high = (
            (0, SHARDS) if partition_col == SHARD else self._numbers(bounds_query)
        )
        num_partitions = self.connections
        boundaries = [
            low + (high - low) * i // num_partitions for i in range(1, num_partitions)
        ]
        if not boundaries:
            return ["1 = 1"]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]

    def _insert(self, df: DataFrame, spec: TableSpec) -> None:
        shard = F.pmod(F.xxhash64(*spec.key), F.lit(SHARDS)).cast("int").alias(SHARD)
        jdbc_cols = [self._sent(name, kind) for name, kind in spec.columns.items()]
        repartitioned = df.select(*spec.columns).repartition(
            self.connections, *spec.key
        )
        repartitioned.select(*jdbc_cols, shard).write.jdbc(
            self.url, _quote_identifier(spec.name), "append", self._properties()
        )

    def _sent_type(self, kind: str) -> str:
        return self.dialect.stand_ins.get(kind, kind)

    def _sent(self, name: str, kind: str) -> Column:
        if kind.startswith("array"):
            return F.to_json(name).alias(name)
        if kind == "timestamp" and self._sent_type(kind) == "bigint":
            return F.unix_micros(name).alias(name)
        return F.col(name).cast(self._sent_type(kind))

    def _received(self, name: str, kind: str) -> Column:
        if kind.startswith("array"):
            return F.from_json(name, kind).alias(name)
        if kind == "timestamp" and self._sent_type(kind) == "bigint":
            return F.timestamp_micros(name).alias(name)
        return F.col(name).cast(kind)

    def table_definition(self, spec: TableSpec) -> str:
        """Build the CREATE TABLE statement, including primary key and NOT NULL constraints."""
        string_key_cols = [name for name in spec.key if spec.columns[name] == "string"]
        definitions = []
        for name, kind in {**spec.columns, SHARD: "int"}.items():
            column_type = self.dialect.types[
                "key" if name in string_key_cols else self._sent_type(kind)
            ]
            constraint = " NOT NULL" if name in spec.not_null else ""
            definitions.append(
                f"{_quote_identifier(name)} {column_type.format(width=spec.vector_width)}{constraint}"
            )
        lengths = [
            f"LENGTH({_quote_identifier(name)}) * {10_000**i}"
            for i, name in enumerate(string_key_cols)
        ]
        primary_key = self.dialect.primary_key.format(
            key=", ".join(map(_quote_identifier, spec.key)),
            key_lengths=" + ".join(lengths) or "0",
        )
        return f"CREATE TABLE {_quote_identifier(spec.name)} ({', '.join(definitions)}, {primary_key})"

    def _create_if_missing(self, spec: TableSpec) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        if self._exists(spec):
            return False
        with self._statement() as statement:
            statement.execute(self.table_definition(spec))
        return True

    def _exists(self, spec: TableSpec) -> bool:
        with self._statement() as statement:
            metadata = statement.getConnection().getMetaData()
            with closing(metadata.getTables(None, None, spec.name, None)) as tables:
                return tables.next()

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with self._statement() as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _properties(self) -> dict[str, str]:
        return {**self.dialect.properties, **self.properties}

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_embedded_store(spark: SparkSession) -> ServingStore:
    """Create an embedded Derby database in the driver JVM for testing. It opens no network port."""
    work_dir = urlsplit(files.qualify_path(spark, new_work_dir(spark, "serving")))
    if not is_single_process(spark) or work_dir.scheme != "file":
        raise RuntimeError(
            f"An embedded database serves only local sessions; set {URL_SETTING}"
        )
    files.make_folder(spark, work_dir.geturl())
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.file", f"{work_dir.path}/derby.log"
    )
    # A test database does not need crash durability, so skip the disk sync on commit.
    system_properties.putIfAbsent("derby.system.durability", "test")
    return ServingStore(spark, f"jdbc:derby:{work_dir.path}/database;create=true")


def get_session_store(spark: SparkSession) -> ServingStore:
    """Return the store configured by ``URL_SETTING``, or a new embedded store if it is unset."""
    url = spark.conf.get(URL_SETTING, None)
    return ServingStore(spark, url) if url else create_embedded_store(spark)
