"""Streaming producers that timestamp a feed's frames and publish them to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.messages import TIMESTAMP_UNITS, STOCK
from tickloom.operators.frames import (
    validate_sends,
    closed_notices,
    build_success_reports,
    build_failure_reports,
    malformed_frames,
    build_topic_messages,
    stamp_frames,
)
from tickloom.session import allow_repeated_json_keys
from tickloom.sources.reports import ReportLogs
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import start_stream
from tickloom.workspace import cached


def start_producer(
    frames: DataFrame,
    feed: str,
    topic: Topic,
    reports: ReportLogs,
    checkpoint: str,
    interval: str | None = None,
    *,
    max_bytes: int | None = None,
    log_sends: bool = False,
) -> StreamingQuery:
    """Publish the JSON objects in one feed's streaming ``frames`` with their receive timestamps.

    Malformed frames and a notice for each suppressed heartbeat are logged to ``reports``. Frames
    larger than ``max_bytes`` are logged as failed sends instead of being published. If
    ``log_sends`` is set, successful sends are logged as well.
    """
    if feed not in TIMESTAMP_UNITS:
        raise ValueError(
            f"unknown feed {feed!r}; expected one of {sorted(TIMESTAMP_UNITS)}"
        )

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as stamped_frames:
            reports.malformed_frames.add_if_any(malformed_frames(stamped_frames), label)
            if feed == STOCK:
                reports.closed_notices.add_if_any(closed_notices(stamped_frames), label)
            sends = validate_sends(stamped_frames, max_bytes)
            messages = build_topic_messages(sends, name_connection=log_sends)
            topic.publish(messages, label)
            if max_bytes is not None:
                reports.sends.add_if_any(
                    build_failure_reports(sends), f"{label}-failed"
                )
            if log_sends:
                reports.sends.add(
                    build_success_reports(topic.receipts(messages, label)), label
                )

    allow_repeated_json_keys(frames.sparkSession)
    feed_frames = frames.filter(col("feed") == feed)
    return start_stream(
        stamp_frames(feed_frames, feed), publish_batch, checkpoint, interval
    )
