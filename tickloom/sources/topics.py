"""Message topics backed by a Kafka broker or by landed Parquet files.

Both implementations stream rows with :data:`tickloom.schemas.ENVELOPES_SCHEMA` and publish rows
with ``msg_ts``, ``msg_value`` and ``headers`` columns, so every job can run on either.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import accumulate
from typing import Protocol

from py4j.java_gateway import JavaPackage
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tickloom import files
from tickloom.functions.clock import (
    MILLISECOND,
    from_instant,
    datetime_to_micros,
    timestamp_literal,
)
from tickloom.operators.joins import is_broadcastable
from tickloom.schemas import ENVELOPES_SCHEMA
from tickloom.sources.backlog import StagedCopies, read_files, count_rows_per_file
from tickloom.sources.landed import stream_files

DEFAULT_TOPIC = "market_data"

# Rate limit for a live consumer, in records per second per partition.
DEFAULT_RATE = 50

EARLIEST = "earliest"
LATEST = "latest"
START_OFFSETS_SCHEMA = "partition_id bigint, start_offset bigint"

# Where a stream without a checkpoint starts: earliest, latest, the end offsets as of a timestamp,
# or explicit offsets. Partitions without an offset are read from their earliest record.
StartPosition = str | datetime | DataFrame

_KAFKA_EARLIEST_OFFSET = -2
_MIN_ROWS_PER_RATE_LIMITED_FILE = 5_000
_ROW_IN_TASK_MASK = (1 << 33) - 1


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    name: str

    @property
    def min_trigger_seconds(self) -> float:
        """The minimum trigger duration needed to enforce the topic's rate limit."""

    def stream(self, checkpoint: str, start: StartPosition | None = None) -> DataFrame:
        """Return the record stream for the query whose checkpoint location is ``checkpoint``."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append one keyless record per row. ``label`` identifies the write across retries."""

    def receipts(self, messages: DataFrame, label: str) -> DataFrame:
        """Return the messages published under ``label``, with their topic, partition and offset."""


@dataclass(frozen=True)
class LandedTopic:
    """A topic backed by the Parquet files at ``path``, filtered by topic name."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    files_per_trigger: int | None = None
    tolerate_loss: bool = True
    skipped_files: frozenset[str] = frozenset()

    min_trigger_seconds = 0.0

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, name: str = DEFAULT_TOPIC
    ) -> LandedTopic:
        """Create a topic and its directory, so that it is readable before the first publish."""
        return cls(spark, files.make_folder(spark, path), name)

    def read(self) -> DataFrame:
        """Read all records landed so far, including duplicates."""
        reader = self.spark.read.schema(ENVELOPES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path).filter(self._is_own())

    def stream(self, checkpoint: str, start: StartPosition | None = None) -> DataFrame:
        """Stream records from ``start`` (default: earliest). Restarts reuse the original start."""
        records = stream_files(
            self.spark,
            self.path,
            ENVELOPES_SCHEMA,
            self.files_per_trigger,
            recursiveFileLookup=True,
            ignoreMissingFiles=self.tolerate_loss,
        ).filter(self._is_own())
        offsets = self._first_start(checkpoint, EARLIEST if start is None else start)
        if offsets is None:
            return records
        if is_broadcastable(offsets):
            offsets = broadcast(offsets)
        return (
            records.join(offsets, "partition_id", "left")
            .filter("start_offset IS NULL OR msg_offset >= start_offset")
            .select(records.columns)
        )

    def end_offsets(self, cutoff: datetime | None = None) -> DataFrame:
        """Return each partition's last offset + 1, using only records before ``cutoff`` if set."""
        records = self.read()
        if cutoff is not None:
            records = records.filter(col("msg_ts") < timestamp_literal(cutoff))
        return records.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("start_offset")
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Write the messages exactly once per label. Each task acts as a new topic partition."""
        partition_id = shiftrightunsigned(xxhash64(lit(label), spark_partition_id()), 1)
        records = messages.select(
            monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_TASK_MASK)
            .alias("msg_offset"),
            partition_id.alias("partition_id"),
            lit(self.name).alias("topic"),
            "msg_ts",
            lit(0).alias("ts_type"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "headers",
        )
        files.write_once(records, self.path, label)

    def receipts(self, messages: DataFrame, label: str) -> DataFrame:
        """Return the records written under ``label``."""
        return replace(self, path=f"{self.path}/{label}").read()

    def paced(
        self, records_per_trigger: int, staging_dir: str
    ) -> dict[str, LandedTopic]:
        """Split the current backlog into named topics, each limited to ``records_per_trigger``.

        Spark rate-limits a file stream by whole files. Files within the limit are read in place,
        as many per trigger as are guaranteed to fit. Only larger files are copied, in chunks, into
        ``staging_dir``.
        """
        staging = StagedCopies(self.spark, files.make_folder(self.spark, staging_dir))
        row_counts = count_rows_per_file(self.spark, self.path, ENVELOPES_SCHEMA)
        staged_uris = staging.sources()
        if oversized := [
            uri
            for uri in row_counts.keys() - staged_uris
            if row_counts[uri] > records_per_trigger
        ]:
            cores = self.spark.sparkContext.defaultParallelism
            parallelism = max(
                1, min(cores, records_per_trigger // _MIN_ROWS_PER_RATE_LIMITED_FILE)
            )
            records = read_files(self.spark, oversized, ENVELOPES_SCHEMA).filter(
                self._is_own()
            )
            staging.add(
                records,
                oversized,
                maxRecordsPerFile=max(1, records_per_trigger // parallelism),
            )
            staged_uris.update(oversized)

        chunk_sizes = count_rows_per_file(
            self.spark, staging.folder, ENVELOPES_SCHEMA
        ).values()
        if max(chunk_sizes, default=0) > records_per_trigger:
            raise ValueError(
                f"a limit of {records_per_trigger} records is too low for {staging_dir}"
            )
        file_groups = {
            "whole": (
                self.path,
                [size for uri, size in row_counts.items() if uri not in staged_uris],
            ),
            "pieces": (staging.folder, chunk_sizes),
        }
        topics = {}
        for group_name, (path, sizes) in file_groups.items():
            cumulative_rows = accumulate(sorted(sizes, reverse=True))
            if max_files := sum(
                total <= records_per_trigger for total in cumulative_rows
            ):
                topics[group_name] = replace(
                    self,
                    path=path,
                    files_per_trigger=max_files,
                    skipped_files=frozenset(staged_uris),
                )
        return topics

    def _is_own(self) -> Column:
        predicate = col("topic") == self.name
        if self.skipped_files:
            predicate &= ~col("_metadata.file_path").isin(sorted(self.skipped_files))
        return predicate

    def _first_start(self, checkpoint: str, start: StartPosition) -> DataFrame | None:
        """Return the checkpoint's start offsets, saved on its first run; ``None`` for earliest."""
        if not files.list_names(self.spark, checkpoint):
            offsets = self._start_offsets(start)
            if offsets is not None:
                files.write_once(offsets, checkpoint, "start")
        if not files.exists(self.spark, f"{checkpoint}/start"):
            return None
        return self.spark.read.schema(START_OFFSETS_SCHEMA).parquet(
            f"{checkpoint}/start"
        )

    def _start_offsets(self, start: StartPosition) -> DataFrame | None:
        if isinstance(start, DataFrame):
            return start
        if isinstance(start, datetime):
            return self.end_offsets(start)
        return self.end_offsets() if _validate_named_start(start) == LATEST else None


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector; ``options`` are passed to it.

    Each trigger is limited to ``rate * trigger_seconds`` records per partition. The partition count
    is fetched from the broker unless ``partitions`` is set. Partitions added later are also read,
    and share the existing limit until the query restarts.

    Publishing is at-least-once, which is safe because the tick table deduplicates by key.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int | None = None
    rate: float | None = DEFAULT_RATE
    trigger_seconds: float = 1.0
    tolerate_loss: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def min_trigger_seconds(self) -> float:
        """The trigger duration that the rate limit assumes, or zero if there is no limit."""
        return 0.0 if self.rate is None else self.trigger_seconds

    def stream(self, checkpoint: str, start: StartPosition | None = None) -> DataFrame:
        """Stream records from ``start`` (default: latest). Checkpointed offsets take precedence."""
        options = self.reader_options(LATEST if start is None else start)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Send the messages to Kafka. The write fails if the broker rejects any of them."""
        to_kafka(messages).write.format("kafka").options(**self.writer_options()).save()

    def receipts(self, messages: DataFrame, label: str) -> DataFrame:
        """Return the messages with their topic and a null partition and offset.

        The connector only acknowledges a write as a whole, not individual records.
        """
        null_bigint = lit(None).cast("bigint")
        metadata = {
            "topic": lit(self.name),
            "partition_id": null_bigint,
            "msg_offset": null_bigint,
        }
        return messages.withColumns(metadata)

    def partition_count(self) -> int:
        """Return ``partitions`` if set, else the broker's count, or zero without a Kafka client."""
        if self.partitions is not None:
            return self.partitions
        jvm = self.spark._jvm
        client_class = jvm.org.apache.kafka.clients.admin.AdminClient
        if isinstance(client_class, JavaPackage):
            return 0
        properties = jvm.java.util.Properties()
        for key, value in self.writer_options().items():
            if key.startswith("kafka."):
                properties.setProperty(key.removeprefix("kafka."), value)
        with closing(client_class.create(properties)) as admin:
            descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            return descriptions.get(self.name).partitions().size()

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        """Build the Kafka source options for subscribing to this topic."""
        saved_offsets = {}
        if isinstance(start, DataFrame):
            saved_offsets = dict(start.select("partition_id", "start_offset").collect())
        offsets = (
            dict.fromkeys(range(self.partition_count()), _KAFKA_EARLIEST_OFFSET)
            | saved_offsets
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "failOnDataLoss": str(not self.tolerate_loss).lower(),
            # Split a hot partition's offset range across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._start_options(start, offsets),
        }
        if self.rate is not None:
            if not offsets:
                raise ValueError(
                    f"a rate needs the Kafka connector or {self.name}'s partitions"
                )
            max_offsets = math.ceil(self.rate * len(offsets) * self.trigger_seconds)
            options["maxOffsetsPerTrigger"] = str(max_offsets)
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Build the Kafka sink options for publishing to this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def _start_options(
        self, start: StartPosition, offsets: Mapping[int, int]
    ) -> dict[str, str]:
        if isinstance(start, DataFrame):
            return {"startingOffsets": json.dumps({self.name: offsets})}
        if isinstance(start, datetime):
            return {
                "startingTimestamp": str(datetime_to_micros(start) // MILLISECOND),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        return {"startingOffsets": _validate_named_start(start)}


def _validate_named_start(start: str) -> str:
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"unknown starting position {start!r}")
    return start


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the envelope schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        from_instant(col("timestamp")).alias("msg_ts"),
        col("timestampType").alias("ts_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "headers",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink. The Kafka client sets the timestamps."""
    return messages.select(col("msg_value").alias("value"), "headers")
