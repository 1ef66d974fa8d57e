"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def start(df: DataFrame, checkpoint: str, batch_fn: BatchFn | None = None, output_mode: str = "append",
          available_now: bool = False, processing_time: str | None = None, name: str | None = None,
          sink_format: str | None = None, path: str | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``df`` with a checkpoint, into ``batch_fn`` or a file sink with its ``options``."""
    writer = df.writeStream.options(**(options or {})).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
        return writer.start()
    return writer.format(sink_format or "parquet").start(path)


def run_available(df: DataFrame, checkpoint: str, batch_fn: BatchFn | None = None, output_mode: str = "append",
                  **kwargs) -> None:
    """Process everything available now, however long it takes, then stop."""
    finish(start(df, checkpoint, batch_fn, output_mode, available_now=True, **kwargs))


def finish(query: StreamingQuery) -> None:
    """Wait until a query that ends by itself has ended, and raise the error that stopped it, if any."""
    try:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def finish_timers(query: StreamingQuery, poll_seconds: float = 0.5) -> None:
    """End a query with timers once it has taken all input and none of its timers is left to expire."""
    seen, waiting = -1, 0
    try:
        while query.isActive:
            for progress in query.recentProgress:
                if progress["batchId"] > seen:
                    seen = progress["batchId"]
                    timers = progress["stateOperators"][0]["customMetrics"]
                    waiting += timers["numRegisteredTimers"] - timers["numDeletedTimers"] - timers["numExpiredTimers"]
                    if progress["numInputRows"] == 0 and waiting <= 0:
                        return
            query.awaitTermination(poll_seconds)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()
