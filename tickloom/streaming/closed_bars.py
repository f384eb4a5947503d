"""Finalized one-minute bars, computed with bounded state, emitted once and never updated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tickloom import files
from tickloom.functions.clock import (
    MILLISECOND,
    MINUTE,
    floor_time,
    from_instant,
    add_micros,
    to_instant,
)
from tickloom.operators.bars import BAR_SCHEMA, bar_aggregates, format_bars
from tickloom.operators.records import extract_topic_ticks
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_KEY
from tickloom.sources.outputs import AppendLog
from tickloom.streaming.runner import parse_batch_id, start_stream
from tickloom.workspace import cached

DEFAULT_LATENESS = 10 * MINUTE

# Allowed clock skew: how far a producer's clock may run ahead of the broker's.
CLOCK_TOLERANCE = MINUTE

_SOURCE_OFFSET_COLUMNS = ["partition_id", "msg_offset"]


@dataclass(frozen=True)
class ClosedBars:
    """Publishes each bar once event time has advanced past its allowed lateness.

    A watermark closes the bars and evicts their state. Every tick with a positive price is either
    aggregated into its bar or quarantined with one of these reasons:

    ``sent_late``
        Its record reached the broker more than ``lateness`` after the bar's end.
    ``ahead_of_clock``
        Its timestamp is too far ahead of the broker's, and would have closed every open bar.
    ``bar_closed``
        It was sent on time but processed after its bar had closed.

    ``bar_closed`` cannot occur when records arrive sorted by ``ORDER``, as in a sorted backlog.
    In that case, the bars do not depend on micro-batch boundaries.
    """

    spark: SparkSession
    folder: str
    lateness: int = DEFAULT_LATENESS

    ORDER = ("msg_ts", *_SOURCE_OFFSET_COLUMNS)

    @property
    def bars(self) -> AppendLog:
        """The log of published bars, which other jobs can read as a file stream."""
        return AppendLog(self.spark, f"{self.folder}/bars", BAR_SCHEMA)

    @property
    def set_aside(self) -> AppendLog:
        """Quarantined ticks, with their source partition, offset and rejection reason."""
        schema = f"partition_id bigint, msg_offset bigint, {STORED_TICKS_SCHEMA}, reason string"
        return AppendLog(self.spark, f"{self.folder}/set_aside", schema)

    def start(
        self, envelopes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that aggregates a stream of records into finalized bars."""
        ticks = self._judge(
            filter_positive_ticks(
                extract_topic_ticks(envelopes, *_SOURCE_OFFSET_COLUMNS, "msg_ts")
            )
        )
        bars = self._close(ticks.filter(col("reason").isNull()))

        def write_batch(batch: DataFrame, label: str) -> None:
            # Spark drops late rows using the watermark from the start of the previous batch.
            batch_id = parse_batch_id(label)
            is_closed = unix_millis("minute") <= max(
                0, self._newest(batch_id - 2) - self._delay
            )
            reason = coalesce("reason", when(is_closed, "bar_closed")).alias("reason")
            with cached(batch) as df:
                # Spark commits state only if the batch is evaluated, so always run an action,
                # even when both writes have already completed.
                valid_minute_ms = when(
                    col("tick.reason").isNull(), unix_millis("tick.minute")
                )
                max_minute_ms = max(
                    df.agg(F.max(valid_minute_ms)).first()[0] or 0,
                    self._newest(batch_id - 1),
                )
                files.write_text(self.spark, self._clock(batch_id), str(max_minute_ms))
                self.bars.add(df.filter("bar IS NOT NULL").select("bar.*"), label)
                classified_ticks = df.select("tick.*").select(
                    *_SOURCE_OFFSET_COLUMNS, *TICK_KEY, reason
                )
                self.set_aside.add(classified_ticks.filter("reason IS NOT NULL"), label)

        # Spark drops late rows silently, so union the ticks with the bars to quarantine late ones.
        bars_and_ticks = bars.select(struct("*").alias("bar")).unionByName(
            ticks.select(struct("*").alias("tick")), allowMissingColumns=True
        )
        return start_stream(bars_and_ticks, write_batch, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the bars published so far."""
        return self.bars.read()

    def _judge(self, ticks: DataFrame) -> DataFrame:
        ts, sent_at = col("ts"), col("msg_ts")
        bar_start = floor_time(ts, MINUTE)
        reason = when(
            sent_at > add_micros(bar_start, MINUTE + self.lateness), "sent_late"
        ).when(ts > add_micros(sent_at, CLOCK_TOLERANCE), "ahead_of_clock")
        return ticks.withColumns({"minute": to_instant(bar_start), "reason": reason})

    def _close(self, ticks: DataFrame) -> DataFrame:
        bars = (
            ticks.select(*TICK_KEY, "minute")
            .withWatermark("minute", f"{self._delay} milliseconds")
            .dropDuplicates()
            .groupBy("name", "minute")
            .agg(*bar_aggregates())
        )
        return format_bars(bars.withColumn("bar_start", from_instant(col("minute"))))

    @property
    def _delay(self) -> int:
        """The watermark delay in ms, from a bar's start to the first event time that closes it."""
        return (MINUTE + self.lateness + CLOCK_TOLERANCE) // MILLISECOND + 1

    def _clock(self, batch_id: int) -> str:
        """Return the path of the file storing the maximum event-time minute as of ``batch_id``.

        Only the last three batches are needed, so the files are rotated.
        """
        return f"{self.folder}/clock/{batch_id % 3}"

    def _newest(self, batch_id: int) -> int:
        return (
            int(files.read_text(self.spark, self._clock(batch_id)))
            if batch_id >= 0
            else 0
        )
