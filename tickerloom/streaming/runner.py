"""Configure and start streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources.lake import Table

COMPACTION_INTERVAL = 50


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and compaction settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reusing it resumes the stream.
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the stream
            processes all available data and then stops.
        compact_every: Number of batches between compactions of the output tables; 0 disables compaction.
    """

    checkpoint: str
    interval: str | None = None
    compact_every: int = COMPACTION_INTERVAL

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        *output_tables: Table,
        mode: str = "append",
    ) -> StreamingQuery:
        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                for table in output_tables:
                    table.compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_and_compact).outputMode(
            mode
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
