"""Batch writes and maintenance jobs for the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, size

from tickloom.functions.messages import get_header_text
from tickloom.jobs import loading, upkeep
from tickloom.jobs.bar_refresh import build_bar_table, hourly_bar_table, refresh_bars
from tickloom.jobs.replay import LAYER_HEADER, replay_ticks
from tickloom.operators.records import TopicLayout, decode_envelope
from tickloom.operators.ticks import unstorable_ticks
from tickloom.plans.run import RunWorkspace, get_market_topic
from tickloom.plans.sql_parts import (
    BAR_COLUMNS_SQL,
    BATCH_TICKS_CTE,
    CLOSE_PRICE_SQL,
    POSITIVE_TICKS_CTE,
    TOPIC_CTES,
    finite_double_sql,
)
from tickloom.sources.landed import read_table


def upsert_tick_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batches into a copy of the stored ticks and return the table.

    The upsert is a set union, so it is idempotent and independent of batch order.
    """
    workspace = RunWorkspace.begin(spark, "upsert")
    table = workspace.create_table(read_table(spark, data_dir, "stored_ticks"))
    loading.upsert_ticks(
        read_table(spark, data_dir, "tick_batches"), table, workspace.reports, "batches"
    )
    return table.read()


UPSERT_TICK_BATCHES_SQL = f"""
WITH {BATCH_TICKS_CTE}
SELECT name, price, ts FROM batch_ticks UNION SELECT name, price, ts FROM stored_ticks
"""


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid incoming ticks and return them with the rejection reason.

    The reason is the first of ``missing_name``, ``missing_time`` and ``bad_price`` that applies.
    Zero and negative prices are valid.
    """
    quarantine = RunWorkspace.begin(spark, "validate").reports.unstorable_ticks
    quarantine.add(
        unstorable_ticks(read_table(spark, data_dir, "tick_batches")), "batches"
    )
    return quarantine.read()


TICK_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN name IS NULL THEN 'missing_name'
               WHEN ts IS NULL THEN 'missing_time'
               WHEN {finite_double_sql('price')} IS NULL THEN 'bad_price' END AS reason
FROM tick_batches WHERE reason IS NOT NULL
"""


def topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored ticks from the landed records and return the inserted ticks.

    This fills gaps left by an outage without affecting the live consumer's offsets.
    """
    workspace = RunWorkspace.begin(spark, "backfill")
    table = workspace.create_table(read_table(spark, data_dir, "stored_ticks"))
    return loading.backfill(
        get_market_topic(spark, data_dir), table, workspace.reports, "landed"
    )


TOPIC_BACKFILL_SQL = f"""
WITH {TOPIC_CTES}
SELECT name, price, ts FROM flat_ticks EXCEPT SELECT name, price, ts FROM stored_ticks
"""


def tick_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored ticks into daily partitions sorted by key and return the new manifest.

    Streaming leaves many small, overlapping files. After compaction, a query for one asset or day
    can skip nearly all files. The job fails if any day's row count has changed.
    """
    target_table = RunWorkspace.begin(spark, "compaction").table
    return upkeep.compact(read_table(spark, data_dir, "stored_ticks"), target_table)


TICK_TABLE_COMPACTION_SQL = """
SELECT ts::DATE AS tick_date, name, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts,
       min(price) FILTER (isfinite(price)) AS min_price,
       max(price) FILTER (isfinite(price)) AS max_price
FROM stored_ticks GROUP BY ALL
"""


def tick_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks before the latest week to one per asset and hour, and return the new table.

    Each downsampled hour keeps its last tick. ``stands_for`` holds the number of original ticks it
    represents, so activity can still be counted.
    """
    ticks = read_table(spark, data_dir, "stored_ticks")
    return upkeep.apply_retention(ticks, RunWorkspace.begin(spark, "retention").output)


TICK_RETENTION_SQL = f"""
WITH aged AS (SELECT *, ts::DATE >= max(ts::DATE) OVER () - 6 AS is_recent FROM stored_ticks)
SELECT name, price, ts, 1::BIGINT AS stands_for FROM aged WHERE is_recent
UNION ALL
SELECT name, {CLOSE_PRICE_SQL}, max(ts), count(*)
FROM aged WHERE NOT is_recent GROUP BY name, date_trunc('hour', ts)
"""


def retract_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete confirmed bad ticks from a copy of the stored ticks, then replay the topic into it.

    The table keeps tombstones that stop later loads from reinserting retracted ticks, so the replay
    adds only the other missing ticks. Returns the final table.
    """
    workspace = RunWorkspace.begin(spark, "retraction")
    table = workspace.create_table(read_table(spark, data_dir, "stored_ticks"))
    upkeep.retract_misprints(table, read_table(spark, data_dir, "tick_reviews"))
    loading.backfill(
        get_market_topic(spark, data_dir),
        table,
        workspace.reports,
        "replay",
        TopicLayout.EITHER,
    )
    return table.read()


RETRACT_BAD_TICKS_SQL = f"""
WITH {TOPIC_CTES}
(SELECT name, price, ts FROM stored_ticks UNION SELECT name, price, ts FROM flat_ticks
 UNION SELECT name, price, ts FROM trade_ticks)
EXCEPT SELECT name, price, ts FROM tick_reviews GROUP BY ALL HAVING bool_and(is_bad)
"""


def replay_store_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ticks as flat messages and return the messages on the topic.

    Ticks with the same timestamp share a message. If an asset has multiple prices at a timestamp,
    they are split across messages numbered by ``layer``.
    """
    topic = RunWorkspace.begin(spark, "replay").create_topic()
    replay_ticks(read_table(spark, data_dir, "stored_ticks"), topic, "history")
    return decode_envelope(topic.read()).select(
        col("msg_ts").alias("ts"),
        get_header_text(col("headers"), LAYER_HEADER).cast("bigint").alias("layer"),
        (size(json_object_keys("payload")) - 1).cast("bigint").alias("members"),
        "payload",
    )


def bar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars from stored ticks, apply the incoming batches and return the changed bars.

    Only hours with new ticks are recomputed, so a replay causes no updates. ``is_new`` marks bars
    that did not exist before.
    """
    bar_table = hourly_bar_table(spark, RunWorkspace.begin(spark, "bars").output)
    stored_ticks = read_table(spark, data_dir, "stored_ticks")
    build_bar_table(bar_table, stored_ticks)
    return refresh_bars(
        bar_table, stored_ticks, read_table(spark, data_dir, "tick_batches")
    )


BAR_REFRESH_SQL = f"""
WITH {POSITIVE_TICKS_CTE}, {BATCH_TICKS_CTE},
arrived AS (SELECT name, price, ts FROM batch_ticks WHERE price > 0 EXCEPT SELECT * FROM ticks)
SELECT name, date_trunc('hour', ts) AS bar_start, {BAR_COLUMNS_SQL}, bool_and(has_arrived) AS is_new
FROM (SELECT *, false AS has_arrived FROM ticks UNION ALL SELECT *, true FROM arrived)
GROUP BY ALL HAVING bool_or(has_arrived)
"""
