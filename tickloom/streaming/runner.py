"""Helpers for starting and awaiting micro-batch streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    min_seconds: float = 0.0,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its label.

    Calls are throttled to at most one every ``min_seconds``. After a failure, Spark replays the
    uncommitted batch with the same label. Labels include the checkpointed query ID, so a job
    restarted with a new checkpoint never reuses one.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        throttle_until = time.monotonic() + min_seconds
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id:010d}")
        time.sleep(max(0.0, throttle_until - time.monotonic()))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def parse_batch_id(label: str) -> int:
    """Extract Spark's micro-batch ID from a batch label."""
    return int(label.rpartition("-")[2])


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any of the queries terminates, raising its exception if it failed."""
    while not any(query.awaitTermination(1) for query in queries):
        continue
