"""Jobs that run the streaming consumer in each of its startup modes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickloom.jobs.upkeep import daily_inventory
from tickloom.plans.run import RunWorkspace, get_market_topic
from tickloom.plans.sql_parts import BATCH_TICKS_CTE, TOPIC_CTES
from tickloom.sources.landed import read_table, stream_table
from tickloom.streaming import recovery
from tickloom.streaming.consumer import (
    start_consumer,
    start_tick_sink,
    start_auto_compacting_consumer,
)
from tickloom.workspace import materialize

LATE_BEFORE = datetime(2024, 2, 29)
STARTED_AT = datetime(2024, 3, 1)


def topic_to_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's flat messages into an empty tick table and return the table.

    Each message field other than the timestamp becomes one tick. Malformed messages and invalid
    prices are quarantined so that they cannot stop the stream.
    """
    workspace = RunWorkspace.begin(spark, "consumer")
    topic = get_market_topic(spark, data_dir)
    start_consumer(
        topic, workspace.table, workspace.reports, workspace.checkpoint
    ).awaitTermination()
    return workspace.table.read()


TOPIC_TO_TICK_TABLE_SQL = (
    f"WITH {TOPIC_CTES} SELECT DISTINCT name, price, ts FROM flat_ticks"
)


def write_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream batches of already parsed ticks into an empty tick table and return the table.

    Prices are converted to doubles and timestamps truncated to milliseconds before deduplication,
    so different representations of the same tick are stored once.
    """
    workspace = RunWorkspace.begin(spark, "sink")
    batches = stream_table(spark, data_dir, "tick_batches")
    start_tick_sink(
        batches, workspace.table, workspace.reports, workspace.checkpoint
    ).awaitTermination()
    return workspace.table.read()


WRITE_TICKS_SQL = (
    f"WITH {BATCH_TICKS_CTE} SELECT DISTINCT name, price, ts FROM batch_ticks"
)


def tick_table_restart(
    spark: SparkSession, data_dir: str, late_before: datetime = LATE_BEFORE
) -> DataFrame:
    """Stop and restart the consumer on a copy of the stored ticks and return the final table.

    The simulated crash occurs between a write and its checkpoint commit, and records sent before
    ``late_before`` arrive only afterwards. Neither may affect the final table.
    """
    workspace = RunWorkspace.begin(spark, "restart")
    table = workspace.create_table(read_table(spark, data_dir, "stored_ticks"))
    topic = get_market_topic(spark, data_dir)
    recovery.simulate_crash_recovery(
        topic, table, workspace.reports, workspace.checkpoint, late_before
    )
    return table.read()


TICK_TABLE_RESTART_SQL = f"""
WITH {TOPIC_CTES}
SELECT name, price, ts FROM flat_ticks UNION SELECT name, price, ts FROM stored_ticks
"""


def consume_from_latest(
    spark: SparkSession, data_dir: str, started_at: datetime = STARTED_AT
) -> DataFrame:
    """Consume the topic starting from its latest offsets as of ``started_at``.

    This lets a new consumer skip the backlog. The cutoff is offset-based, so an old tick that is
    sent after the start is still stored.
    """
    workspace = RunWorkspace.begin(spark, "latest")
    topic = get_market_topic(spark, data_dir)
    query = start_consumer(
        topic,
        workspace.table,
        workspace.reports,
        workspace.checkpoint,
        start=started_at,
    )
    query.awaitTermination()
    return workspace.table.read()


CONSUME_FROM_LATEST_SQL = f"""
WITH {TOPIC_CTES},
backlog AS (
    SELECT partition_id, max(msg_offset) AS last_offset
    FROM records WHERE msg_ts < '{STARTED_AT}' GROUP BY ALL)
SELECT DISTINCT name, price, ts
FROM flat_ticks LEFT JOIN backlog USING (partition_id)
WHERE last_offset IS NULL OR msg_offset > last_offset
"""


def resume_past_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from committed offsets and report consumed records and lost offsets per partition.

    Records may expire during a long consumer outage. The consumer continues despite the data loss
    and reports it in ``lost_offsets``.
    """
    workspace = RunWorkspace.begin(spark, "resume")
    topic = get_market_topic(spark, data_dir)
    commits = read_table(spark, data_dir, "saved_offsets")
    return recovery.resume_from_commits(
        topic, commits, workspace.table, workspace.reports, workspace.checkpoint
    )


RESUME_PAST_LOST_OFFSETS_SQL = f"""
WITH {TOPIC_CTES},
saved AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM saved_offsets WHERE topic = 'market_data' GROUP BY ALL),
starts AS (
    SELECT partition_id, coalesce(any_value(next_offset), min(msg_offset)) AS start_offset
    FROM saved FULL JOIN records USING (partition_id) GROUP BY ALL),
consumed AS (
    SELECT partition_id, count(*) AS n, max(msg_offset) + 1 AS reached
    FROM records JOIN starts USING (partition_id) WHERE msg_offset >= start_offset GROUP BY ALL),
kept AS (
    SELECT partition_id, count(DISTINCT (name, price, ts)) AS n
    FROM flat_ticks JOIN starts USING (partition_id) WHERE msg_offset >= start_offset GROUP BY ALL)
SELECT partition_id, start_offset, coalesce(reached, start_offset) AS end_offset,
       coalesce(consumed.n, 0) AS records,
       coalesce(reached - start_offset - consumed.n, 0) AS lost_offsets,
       coalesce(kept.n, 0) AS ticks
FROM starts LEFT JOIN consumed USING (partition_id) LEFT JOIN kept USING (partition_id)
"""


def rate_limited_catch_up(
    spark: SparkSession, data_dir: str, records_per_trigger: int | None = None
) -> DataFrame:
    """Consume the backlog with a rate limit, by default just under half of it per trigger.

    The limit protects the store after an outage. Returns each partition's record count, last
    offset, distinct tick count and number of triggers.
    """
    workspace = RunWorkspace.begin(spark, "catch-up")
    topic = get_market_topic(spark, data_dir)
    if records_per_trigger is None:
        records_per_trigger = max((topic.read().count() - 1) // 2, 1)
    return recovery.catch_up(
        topic,
        workspace.table,
        workspace.reports,
        workspace.checkpoint,
        records_per_trigger,
    )


def unattended_tick_store(
    spark: SparkSession, data_dir: str, triggers: int = 12
) -> DataFrame:
    """Consume the topic into a copy of the stored ticks with auto-compaction.

    The records are spread over at least ``triggers`` micro-batches to simulate a live topic.
    Returns each day's tick count, number of added ticks and file statistics.
    """
    workspace = RunWorkspace.begin(spark, "unattended")
    table = workspace.create_table(read_table(spark, data_dir, "stored_ticks"))
    initial_counts = materialize(
        daily_inventory(table).selectExpr("tick_date", "ticks AS had"), "days"
    )
    topic = get_market_topic(spark, data_dir)
    records_per_trigger = max(1, (topic.read().count() - 1) // max(1, triggers - 1))
    for part, backlog in topic.paced(
        records_per_trigger, f"{workspace.folder}/backlog"
    ).items():
        start_auto_compacting_consumer(
            backlog, table, workspace.reports, f"{workspace.checkpoint}/{part}"
        ).awaitTermination()
    added = (col("ticks") - coalesce("had", lit(0))).alias("added")
    daily_stats = daily_inventory(table).join(initial_counts, "tick_date", "left")
    return daily_stats.select(
        "tick_date",
        "ticks",
        added,
        "names",
        "first_ts",
        "last_ts",
        "files",
        "file_bytes",
    )
