"""Convert socket frames to topic messages and ticks. Everything but the join supports streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, inline, lit, octet_length, when

from tickloom.functions import messages
from tickloom.functions.clock import format_timestamp
from tickloom.functions.json_values import json_integer
from tickloom.functions.messages import CRYPTO, STOCK
from tickloom.operators.joins import lookup_join
from tickloom.operators.records import explode_ticks, with_members
from tickloom.operators.ticks import parse_tick_prices
from tickloom.schemas import RECORD_KEY

# Timestamp format used in market-closed notices.
NOTICE_TIME_FORMAT = "yyyy-MM-dd, HH:mm:ss"

CONNECTION_HEADER = "connection"
TOO_LARGE_ERROR = "record too large"


def is_heartbeat() -> Column:
    """Return whether a frame exactly matches the stock feed's heartbeat. Never null."""
    return (col("feed") == STOCK) & col("frame").eqNullSafe(messages.HEARTBEAT)


def closed_notices(frames: DataFrame) -> DataFrame:
    """Build one notice per heartbeat, which the stock feed sends while the market is closed."""
    time_label = format_timestamp(col("received_at"), NOTICE_TIME_FORMAT)
    heartbeats = frames.filter(is_heartbeat())
    return heartbeats.select(
        "connection_id", "received_at", time_label.alias("time_label")
    )


def stamp_frames(frames: DataFrame, feed: str) -> DataFrame:
    """Add ``msg_value``: the frame with its receipt timestamp, or null if not a JSON object."""

    def add_timestamp(members: Column) -> Column:
        return messages.encode_message(
            members, col("received_at"), messages.TIMESTAMP_UNITS[feed]
        )

    frame = col("frame")
    payload = messages.rewrite_preserving_numbers(
        frame, col("members"), add_timestamp
    ).cast("binary")
    return with_members(frames, frame).select(
        *frames.columns, payload.alias("msg_value")
    )


def validate_sends(
    stamped_frames: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Drop heartbeats and malformed frames, and set ``error_text`` on frames over ``max_bytes``."""
    is_too_large = octet_length("frame") > lit(max_bytes).cast("bigint")
    sends = stamped_frames.filter(col("msg_value").isNotNull() & ~is_heartbeat())
    return sends.withColumn("error_text", when(is_too_large, TOO_LARGE_ERROR))


def build_topic_messages(sends: DataFrame, name_connection: bool = False) -> DataFrame:
    """Build topic messages from valid sends, with a feed header and optional connection header."""
    headers = [messages.build_single_header(messages.FEED_HEADER, col("feed"))]
    if name_connection:
        headers.append(
            messages.build_single_header(CONNECTION_HEADER, col("connection_id"))
        )
    return sends.filter(col("error_text").isNull()).select(
        col("received_at").alias("msg_ts"),
        "msg_value",
        concat(*headers).alias("headers"),
    )


def build_failure_reports(sends: DataFrame) -> DataFrame:
    """Build a delivery report, with no partition or offset, for each failed send."""
    source_columns = ("connection_id", "feed", "received_at")
    failed = sends.filter(col("error_text").isNotNull())
    return failed.select(
        col("received_at").alias("reported_at"), "error_text", *source_columns
    )


def build_success_reports(published: DataFrame) -> DataFrame:
    """Build a delivery report for each published message. Both use the frame's receipt time."""
    headers = col("headers")
    sent_at = col("msg_ts")
    return published.select(
        sent_at.alias("reported_at"),
        *RECORD_KEY,
        "msg_ts",
        lit(None).cast("string").alias("error_text"),
        messages.get_header_text(headers, CONNECTION_HEADER)
        .cast("bigint")
        .alias("connection_id"),
        messages.get_header_text(headers, messages.FEED_HEADER).alias("feed"),
        sent_at.alias("received_at"),
    )


def malformed_frames(stamped_frames: DataFrame) -> DataFrame:
    """Return the frames that could not be timestamped, with a rejection reason."""
    malformed = stamped_frames.filter(col("msg_value").isNull()).drop("msg_value")
    return malformed.withColumn("reason", lit("not_object"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add an ``is_object`` flag and the parsed ``ticks``, timestamped with the receipt time."""
    members = col("members")
    feed = col("feed")
    received_at = col("received_at")
    ticks = when(feed == CRYPTO, messages.unpivot_prices(members, received_at)).when(
        feed == STOCK, messages.nested_ticks(members, received_at)
    )
    return with_members(frames, col("frame")).select(
        *frames.columns, members.isNotNull().alias("is_object"), ticks.alias("ticks")
    )


def extract_ticks(frames: DataFrame) -> DataFrame:
    """Extract ticks with a valid price from both feeds, keeping their connection ID and feed."""
    return parse_tick_prices(
        explode_ticks(parse_frames(frames), "connection_id", "feed")
    )


def frame_trades(frames: DataFrame) -> DataFrame:
    """Extract stock trades: name, price string, and ``volume`` and ``time`` if they are integers."""
    stock_frames = frames.filter((col("feed") == STOCK) & ~is_heartbeat())
    return (
        with_members(stock_frames, col("frame"))
        .select("received_at", inline(messages.extract_trades(col("members"))))
        .select(
            "received_at",
            col("symbol").cast("string").alias("name"),
            col("price").cast("string").alias("price"),
            json_integer(col("volume")).alias("volume"),
            json_integer(col("time")).alias("time"),
        )
    )


def get_subscribed_names(subscriptions: DataFrame) -> DataFrame:
    """Return the subscribed ``(connection_id, name)`` pairs, including duplicates."""
    return subscriptions.filter(col("name").isNotNull()).select("connection_id", "name")


def filter_subscribed(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep only the ticks for assets that their connection subscribed to."""
    subscribed_names = get_subscribed_names(subscriptions).distinct()
    return lookup_join(
        ticks, subscribed_names, subscribed_names.columns, "left_semi"
    ).select(ticks.columns)
