"""Streaming monitoring tables that require no per-tick state."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.feed_health import count_frames
from tickloom.operators.records import TopicLayout, extract_topic_ticks
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.schemas import STORED_TICKS_SCHEMA
from tickloom.sources.outputs import RollupTable, keep_max_per_key
from tickloom.streaming.runner import start_stream


@dataclass(frozen=True)
class LatestPrices:
    """The latest positive price per asset or stock, with the first record that contained it."""

    spark: SparkSession
    folder: str

    def start(
        self, envelopes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table from a stream of records in either wire format."""
        ticks = extract_topic_ticks(
            envelopes, "partition_id", "msg_offset", layout=TopicLayout.EITHER
        )
        latest_prices = self._table.combine(filter_positive_ticks(ticks))

        # Spark commits its state (one row per name) only if the batch is evaluated. A replayed
        # batch is therefore rewritten under a new label, which is safe as the upsert is idempotent.
        def upsert_batch(updates: DataFrame, _: str) -> None:
            self._table.add(updates, uuid.uuid4().hex)

        return start_stream(
            latest_prices, upsert_batch, checkpoint, interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the latest prices, one row per name."""
        return self._table.read()

    @property
    def _table(self) -> RollupTable:
        schema = f"{STORED_TICKS_SCHEMA}, partition_id bigint, msg_offset bigint"
        order_by = ["ts", "price", -col("partition_id"), -col("msg_offset")]
        return RollupTable(
            self.spark, self.folder, schema, keep_max_per_key(["name"], order_by)
        )


@dataclass(frozen=True)
class FeedHealth:
    """Counts of frames, heartbeats, malformed frames, ticks and bad prices per feed and minute."""

    spark: SparkSession
    folder: str

    def start(
        self, frames: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a stateless query that updates the counts from ``frames``, including late ones."""

        def update_counts(batch: DataFrame, label: str) -> None:
            self._table.add(count_frames(batch), label)

        return start_stream(frames, update_counts, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the counts, one row per feed and minute."""
        return self._table.read()

    @property
    def _table(self) -> RollupTable:
        schema = (
            "feed string, minute_start timestamp_ntz, frames bigint, heartbeats bigint, "
            "malformed bigint, ticks bigint, bad_prices bigint"
        )
        return RollupTable(self.spark, self.folder, schema, _sum_counts)


def _sum_counts(counts: DataFrame) -> DataFrame:
    keys = ["feed", "minute_start"]
    sum_exprs = (
        F.sum(column).alias(column) for column in counts.columns if column not in keys
    )
    return counts.groupBy(keys).agg(*sum_exprs)
