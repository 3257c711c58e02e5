"""Shared micro-batch helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.scratch import short_lived


def start(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch's new or updated rows and batch ID.

    The last batch may be replayed after a restart, so ``write`` must be idempotent. If ``every`` is
    set to a trigger interval, such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    stops after processing all available data.
    """

    def write_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived(batch.sparkSession):
            write(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_with_cleanup)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
