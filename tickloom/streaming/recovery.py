"""Consumer recovery: resuming from committed offsets, processing backlogs and crash restarts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    expr,
    lit,
    max_by,
    regexp_replace,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import files
from tickloom.functions.clock import from_instant, timestamp_literal
from tickloom.operators.records import explode_ticks
from tickloom.operators.ticks import stored_forms
from tickloom.schemas import TICK_KEY
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import TickStore
from tickloom.sources.topics import LandedTopic, Topic
from tickloom.streaming.consumer import start_consumer
from tickloom.workspace import materialize


def summarize_ingest_by_partition(journal: DataFrame) -> DataFrame:
    """Return a journal's offset range and distinct record, tick and trigger counts by partition."""
    record_stats = journal.groupBy("partition_id").agg(
        count_distinct("msg_offset").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_distinct("trigger").alias("triggers"),
    )
    tick_counts = (
        stored_forms(explode_ticks(journal, "partition_id"))
        .groupBy("partition_id")
        .agg(count_distinct(*TICK_KEY).alias("ticks"))
    )
    return record_stats.join(tick_counts, "partition_id", "left").fillna({"ticks": 0})


def resume_from_commits(
    topic: Topic,
    commits: DataFrame,
    table: TickStore,
    reports: ReportLogs,
    checkpoint: str,
) -> DataFrame:
    """Consume ``topic`` from each partition's latest commit, skipping unavailable offsets.

    The end offsets are saved to ``reports`` as the next commits. Returns one row per partition
    with the consumed offset range and the number of records, ticks and lost offsets in it.
    """
    latest_commits = (
        commits.filter(col("topic") == topic.name)
        .groupBy("partition_id")
        .agg(
            max_by("next_offset", "commit_id").alias("start_offset"),
            F.max("commit_id").alias("commit_id"),
        )
    )
    start_offsets = latest_commits.drop("commit_id")
    query = start_consumer(
        topic, table, reports, checkpoint, start=start_offsets, journal=True
    )
    query.awaitTermination()

    progress = (
        latest_commits.join(
            _summarize_query_ingest(reports, query), "partition_id", "full"
        )
        .fillna({"records": 0, "ticks": 0, "commit_id": 0})
        .withColumn("start_offset", coalesce("start_offset", "first_offset"))
        .withColumn("end_offset", coalesce(col("last_offset") + 1, "start_offset"))
    )
    progress = materialize(progress, "progress")
    next_commits = progress.select(
        (col("commit_id") + 1).alias("commit_id"),
        lit(topic.name).alias("topic"),
        "partition_id",
        col("end_offset").alias("next_offset"),
        from_instant(current_timestamp()).alias("saved_at"),
    )
    reports.saved_offsets.add(next_commits, query.runId)
    lost_offsets = expr("end_offset - start_offset - records").alias("lost_offsets")
    return progress.select(
        "partition_id", "start_offset", "end_offset", "records", lost_offsets, "ticks"
    )


def catch_up(
    topic: LandedTopic,
    table: TickStore,
    reports: ReportLogs,
    checkpoint: str,
    records_per_trigger: int,
) -> DataFrame:
    """Consume a landed backlog with a rate limit and return ingest statistics per partition.

    For a live topic, set ``rate`` on :class:`~tickloom.sources.topics.KafkaTopic` instead.
    """
    table.create_if_absent()
    queries = []
    for part, backlog in topic.paced(
        records_per_trigger, f"{checkpoint}/backlog"
    ).items():
        query = start_consumer(
            backlog, table, reports, f"{checkpoint}/{part}", journal=True
        )
        query.awaitTermination()
        queries.append(query)
    ingest_stats = _summarize_query_ingest(reports, *queries)
    return ingest_stats.select(
        "partition_id", "records", "last_offset", "ticks", "triggers"
    )


def _summarize_query_ingest(reports: ReportLogs, *queries: StreamingQuery) -> DataFrame:
    query_id = regexp_replace("trigger", "-[0-9]+$", "")
    return summarize_ingest_by_partition(
        reports.journal.read().filter(query_id.isin([q.id for q in queries]))
    )


@dataclass
class _FailAfterWriteTable:
    """A tick table wrapper that raises after a write, before the checkpoint is committed."""

    table: TickStore
    has_failed: bool = False

    def create_if_absent(self) -> None:
        self.table.create_if_absent()

    def merge(self, ticks: DataFrame) -> None:
        self.table.merge(ticks)
        self.has_failed = True
        raise InterruptedError("planned stop of the restart drill")

    def read(self) -> DataFrame:
        return self.table.read()


def simulate_crash_recovery(
    topic: LandedTopic,
    table: TickStore,
    reports: ReportLogs,
    work_dir: str,
    late_before: datetime,
) -> None:
    """Simulate a worst-case restart on a real table. The result matches an uninterrupted run.

    The consumer fails between a write and its checkpoint commit. On restart, it must replay that
    write before it receives the late records, those sent before ``late_before``.
    """
    landing_topic = LandedTopic(topic.spark, f"{work_dir}/landing", topic.name)
    checkpoint = f"{work_dir}/consumer"
    is_late = col("msg_ts") < timestamp_literal(late_before)

    files.write_once(topic.read().filter(~is_late), landing_topic.path, "on-time")
    failing_table = _FailAfterWriteTable(table)
    try:
        start_consumer(
            landing_topic, failing_table, reports, checkpoint
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_table.has_failed:
            raise

    files.write_once(topic.read().filter(is_late), landing_topic.path, "late")
    start_consumer(landing_topic, table, reports, checkpoint).awaitTermination()
