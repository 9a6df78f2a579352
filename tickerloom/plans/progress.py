"""Checkpointing for incremental processing of log tables.

Progress is tracked by batch number rather than row timestamps, so late-arriving rows are
still processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.schemas import TableSpec
from tickerloom.sources.lake import Table

PROGRESS = TableSpec(
    "progress", {"job": "string", "last_batch": "bigint"}, key=("job", "last_batch")
)


@contextmanager
def unhandled_rows(log: Table, job: str) -> Iterator[DataFrame]:
    """Yield rows appended since the job's checkpoint, or all rows on the first run.

    The checkpoint advances only if the ``with`` block exits without an exception.
    """
    checkpoints = log.beside(PROGRESS)
    batches = log.finished_batches()
    last_processed = (
        checkpoints.read()
        .filter(F.col("job") == job)
        .agg(F.max("last_batch"))
        .first()[0]
    )
    yield (
        log.read()
        if last_processed is None
        else log.rows_of([batch for batch in batches if batch.number > last_processed])
    )
    latest_batch = max((batch.number for batch in batches), default=0)
    if latest_batch != last_processed:
        checkpoint = log.spark.range(1, numPartitions=1).withColumns(
            {"job": F.lit(job), "last_batch": F.lit(latest_batch)}
        )
        checkpoints.write("append", checkpoint)
