"""Producer jobs that publish WebSocket frames to the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, size, when

from tickloom.functions import messages
from tickloom.operators import frames
from tickloom.operators.records import decode_envelope, with_members
from tickloom.plans.run import RunWorkspace, raw_frames
from tickloom.plans.sql_parts import FRAME_CTES, IS_HEARTBEAT_SQL, json_of_type_sql
from tickloom.schemas import RECORD_KEY
from tickloom.sources.landed import read_table, stream_table
from tickloom.sources.topics import LandedTopic
from tickloom.streaming.producers import start_producer
from tickloom.streaming.system import publish_feeds, run_system

MAX_FRAME_BYTES = 1024


def _member_count() -> Column:
    return size(messages.drop_timestamp(col("members"))).cast("bigint").alias("members")


def _parse_feed_topic(topic: LandedTopic) -> DataFrame:
    """Parse a topic containing both feeds, adding ``members``, ``feed`` and ``stamp`` columns."""
    feed = messages.get_header_text(col("headers"), messages.FEED_HEADER)
    timestamp_exprs = (
        when(
            col("feed") == name,
            messages.extract_message_timestamp(col("members"), unit),
        )
        for name, unit in messages.TIMESTAMP_UNITS.items()
    )
    parsed_df = with_members(decode_envelope(topic.read()), col("payload"))
    return parsed_df.withColumn("feed", feed).withColumn(
        "stamp", coalesce(*timestamp_exprs)
    )


def _publish_feed(
    spark: SparkSession, data_dir: str, feed: str, measure: Column
) -> DataFrame:
    """Run one producer and return each message's topic, payload, timestamp and ``measure``."""
    run = RunWorkspace.begin(spark, f"{feed}-feed")
    topic = run.create_topic()
    frames_df = stream_table(spark, data_dir, "raw_frames")
    start_producer(
        frames_df, feed, topic, run.reports, run.checkpoint
    ).awaitTermination()
    timestamp = messages.extract_message_timestamp(
        col("members"), messages.TIMESTAMP_UNITS[feed]
    )
    published_df = with_members(decode_envelope(topic.read()), col("payload"))
    return published_df.select("topic", "payload", timestamp.alias("stamp"), measure)


def crypto_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish crypto frames with timestamps in seconds and return the published messages.

    Frames have no event time, so the receive time is used for all their prices. Prices are not
    validated; only frames that are not JSON objects are filtered out.
    """
    return _publish_feed(spark, data_dir, messages.CRYPTO, _member_count())


def stock_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stock frames with timestamps in milliseconds and return the published messages.

    Heartbeats produce market-closed notices instead of messages. All other JSON objects are
    serialised only once, so consumers do not have to handle double encoding.
    """
    entry_count = array_size(messages.extract_trade_entries(col("members"))).cast(
        "bigint"
    )
    return _publish_feed(
        spark, data_dir, messages.STOCK, entry_count.alias("trade_entries")
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds to one topic and return each message's feed, timestamp and field count.

    The count excludes the timestamp field. The feeds use different timestamp units, so each record
    identifies its feed in a header. Duplicate frames are kept; only the tick table deduplicates.
    """
    run = RunWorkspace.begin(spark, "feeds")
    topic = run.create_topic()
    publish_feeds(
        stream_table(spark, data_dir, "raw_frames"), topic, run.reports, run.checkpoint
    )
    return _parse_feed_topic(topic).select("topic", "feed", "stamp", _member_count())


MERGE_FEEDS_SQL = f"""
SELECT 'market_data' AS topic, feed, received_at AS stamp,
       len(list_distinct(list_append(json_keys(body), 'timestamp'))) - 1 AS members
FROM (SELECT *, {json_of_type_sql('frame', 'OBJECT')} AS body FROM raw_frames)
WHERE feed IN ('crypto', 'stock') AND body IS NOT NULL AND NOT {IS_HEARTBEAT_SQL}
"""


def producer_send_log(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_FRAME_BYTES
) -> DataFrame:
    """Publish both feeds and return the send log joined with each record's payload timestamp.

    A frame larger than ``max_bytes`` fails without affecting other frames. The log has the columns
    of ``delivery_reports``, so it can be used as input to the delivery validation jobs.
    """
    run = RunWorkspace.begin(spark, "send-log")
    frames_df = stream_table(spark, data_dir, "raw_frames")
    topic = run.create_topic()
    publish_feeds(
        frames_df,
        topic,
        run.reports,
        run.checkpoint,
        max_bytes=max_bytes,
        log_sends=True,
    )
    sends_df = run.reports.sends.read()
    has_failed = col("error_text").isNotNull()
    timestamps_df = _parse_feed_topic(topic).select(*RECORD_KEY, "stamp")
    delivered_df = sends_df.filter(~has_failed).join(timestamps_df, RECORD_KEY, "left")
    return delivered_df.unionByName(
        sends_df.filter(has_failed), allowMissingColumns=True
    ).select(
        "connection_id",
        "feed",
        "received_at",
        *RECORD_KEY,
        "msg_ts",
        "stamp",
        "error_text",
    )


def feeds_to_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both producers and the consumer, and return the table of crypto and stock ticks.

    This is the end-to-end ingestion pipeline. Each valid price is stored once, with the frame's
    receive time as its timestamp.
    """
    run = RunWorkspace.begin(spark, "system")
    frames_df = stream_table(spark, data_dir, "raw_frames")
    run_system(frames_df, run.create_topic(), run.table, run.reports, run.checkpoint)
    return run.table.read()


FEEDS_TO_TICK_TABLE_SQL = f"""
WITH {FRAME_CTES}
SELECT DISTINCT name, price, date_trunc('millisecond', received_at) AS ts
FROM frame_ticks WHERE price IS NOT NULL
"""


def market_closed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market-closed notice for each stock heartbeat.

    The feed sends heartbeats in place of trades, which distinguishes a closed market from a dropped
    connection.
    """
    return frames.closed_notices(raw_frames(spark, data_dir))


MARKET_CLOSED_NOTICES_SQL = f"""
SELECT connection_id, received_at, strftime(received_at, '%Y-%m-%d, %H:%M:%S') AS time_label
FROM raw_frames WHERE {IS_HEARTBEAT_SQL}
"""


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks for the instruments that each connection subscribed to.

    Feeds also push unsolicited prices, which are filtered out. Duplicate ticks and microsecond
    precision are preserved.
    """
    ticks_df = frames.extract_ticks(raw_frames(spark, data_dir))
    return frames.filter_subscribed(
        ticks_df, read_table(spark, data_dir, "subscriptions")
    )


SUBSCRIBED_TICKS_SQL = f"""
WITH {FRAME_CTES}
SELECT connection_id, feed, name, price, received_at AS ts
FROM frame_ticks SEMI JOIN subscriptions USING (connection_id, name)
WHERE price IS NOT NULL
"""
