"""Run both producers and the consumer as a single job."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.messages import TIMESTAMP_UNITS
from tickloom.operators.records import TopicLayout
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import TickStore
from tickloom.sources.topics import EARLIEST, Topic
from tickloom.streaming.consumer import start_consumer
from tickloom.streaming.producers import start_producer
from tickloom.streaming.runner import await_any_termination


def _start_producers(
    stack: ExitStack,
    frames: DataFrame,
    topic: Topic,
    reports: ReportLogs,
    checkpoint: str,
    interval: str | None = None,
    **options,
) -> list[StreamingQuery]:
    producers = []
    for feed in TIMESTAMP_UNITS:
        feed_checkpoint = f"{checkpoint}/{feed}"
        query = start_producer(
            frames, feed, topic, reports, feed_checkpoint, interval, **options
        )
        stack.callback(query.stop)
        producers.append(query)
    return producers


def publish_feeds(
    frames: DataFrame,
    topic: Topic,
    reports: ReportLogs,
    checkpoint: str,
    *,
    max_bytes: int | None = None,
    log_sends: bool = False,
) -> None:
    """Publish all available streaming ``frames`` from both feeds to one topic concurrently."""
    options = {"max_bytes": max_bytes, "log_sends": log_sends}
    with ExitStack() as stack:
        for producer in _start_producers(
            stack, frames, topic, reports, checkpoint, **options
        ):
            producer.awaitTermination()


def run_system(
    frames: DataFrame,
    topic: Topic,
    table: TickStore,
    reports: ReportLogs,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Publish both feeds' streaming ``frames`` to one topic and store its ticks in ``table``.

    If ``interval`` is set, the three queries run until one stops or fails. Otherwise, the
    producers publish all available frames and the consumer then drains the topic. Each stage
    resumes from its own subdirectory of ``checkpoint``.
    """
    with ExitStack() as stack:
        producers = []
        if interval is None:
            publish_feeds(frames, topic, reports, checkpoint)
        else:
            producers = _start_producers(
                stack, frames, topic, reports, checkpoint, interval
            )
        consumer_checkpoint = f"{checkpoint}/consumer"
        consumer = start_consumer(
            topic,
            table,
            reports,
            consumer_checkpoint,
            interval,
            start=EARLIEST,
            layout=TopicLayout.BY_HEADER,
        )
        stack.callback(consumer.stop)
        await_any_termination(*producers, consumer)
