"""Landing zones for raw log files, read as streaming sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import TableSpec

# Spark's default JSON format truncates timestamps to milliseconds, which would reorder records.
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Landing:
    """A directory of incoming files with a declared schema.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all new files.
    """

    folder: str
    spec: TableSpec
    file_format: str = "json"
    files_per_batch: int | None = None

    def land(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append the rows as new files, partitioned by the ``partition_by`` columns."""
        writer = df.select(*self.spec.columns, *partition_by).write
        writer = writer.options(timestampFormat=_JSON_TIME_FORMAT, timeZone="UTC")
        writer.save(self.folder, self.file_format, "append", list(partition_by))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream that reads each file once on arrival. A malformed file fails the stream."""
        reader = spark.readStream.option("mode", "FAILFAST")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder, self.file_format, self.spec.ddl).select(
            *self.spec.columns
        )
