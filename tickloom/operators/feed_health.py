"""Feed health metrics: connections, subscription coverage, market hours and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    size,
    struct,
    transform,
    when,
)

from tickloom.functions.clock import (
    FIRST_MICROS,
    HOUR,
    LAST_MICROS,
    MILLISECOND,
    MINUTE,
    floor_time,
    micros_between,
    period_index,
)
from tickloom.functions.messages import STOCK, digest
from tickloom.functions.prices import coerce_price
from tickloom.operators.frames import (
    get_subscribed_names,
    extract_ticks,
    frame_trades,
    is_heartbeat,
    parse_frames,
)
from tickloom.operators.projection import compute_once
from tickloom.operators.series import PartitionedSeries, lag_value
from tickloom.workspace import materialize

# The rank error of the latency percentiles is at most 1 / LATENCY_ACCURACY of an hour's trades.
LATENCY_ACCURACY = 1_000


def summarise_connections(events: DataFrame, frames: DataFrame) -> DataFrame:
    """Summarise each connection's open, close, errors, frames and max gap, ignoring duplicates."""
    kind = col("kind")
    logged_at = col("logged_at")
    close_code = col("close_code")
    first_close = F.min(
        when(kind == "close", struct(logged_at, close_code.isNull(), close_code))
    )
    event_stats = (
        events.distinct()
        .groupBy("connection_id")
        .agg(
            F.min(when(kind == "open", logged_at)).alias("opened_at"),
            first_close["logged_at"].alias("closed_at"),
            first_close["close_code"].alias("close_code"),
            count_if(kind == "error").alias("errors"),
        )
    )
    hashed_frames = frames.withColumn("frame", digest(col("frame")))
    distinct_frames = materialize(hashed_frames.distinct(), "receipts")
    gap_micros = micros_between(col("previous_at"), col("received_at"))
    frame_stats = (
        PartitionedSeries(
            distinct_frames, ["connection_id"], ["received_at", "feed", "frame"]
        )
        .running(previous_at=lag_value(col("received_at")))
        .groupBy("connection_id")
        .agg(
            count("*").alias("frames"),
            F.max(when(gap_micros > 0, gap_micros)).alias("longest_silence_micros"),
        )
    )
    return event_stats.join(frame_stats, "connection_id", "full").fillna(
        {"errors": 0, "frames": 0}
    )


def find_closed_periods(frames: DataFrame) -> DataFrame:
    """Find the periods in which a stock connection received only heartbeats."""
    market_status = (
        frames.filter(col("feed") == STOCK)
        .groupBy("connection_id", "received_at")
        .agg(bool_and(is_heartbeat()).alias("is_closed"))
    )
    return (
        PartitionedSeries(
            materialize(market_status, "instants"), ["connection_id"], ["received_at"]
        )
        .runs("is_closed", keep=col("is_closed"))
        .select(
            "connection_id",
            "started_at",
            "ended_at",
            col("length").alias("heartbeats"),
            col("next_at").alias("resumed_at"),
        )
    )


def compute_subscription_coverage(
    subscriptions: DataFrame, frames: DataFrame
) -> DataFrame:
    """Count each asset's connections with a subscription and ticks, no ticks, or no subscription."""
    subscribed_names = get_subscribed_names(subscriptions).withColumn(
        "asked", lit(True)
    )
    is_subscribed = col("asked")
    has_ticks = col("last_tick_at").isNotNull()
    return (
        extract_ticks(frames)
        .unionByName(subscribed_names, allowMissingColumns=True)
        .groupBy("name", "connection_id")
        .agg((count("asked") > 0).alias("asked"), F.max("ts").alias("last_tick_at"))
        .groupBy("name")
        .agg(
            count_if(is_subscribed & has_ticks).alias("live"),
            count_if(~has_ticks).alias("silent"),
            count_if(~is_subscribed).alias("unsolicited"),
            F.max("last_tick_at").alias("last_tick_at"),
        )
    )


def count_frames(frames: DataFrame) -> DataFrame:
    """Count frames, heartbeats, malformed frames, ticks and invalid prices per feed and minute."""
    prices = transform("ticks", lambda tick: coerce_price(tick["price"]))
    with_prices = compute_once(
        parse_frames(frames), "prices", coalesce(prices, array())
    )
    valid_count = size(array_compact("prices"))
    minute = floor_time(col("received_at"), MINUTE).alias("minute_start")
    return with_prices.groupBy("feed", minute).agg(
        count("*").alias("frames"),
        count_if(is_heartbeat()).alias("heartbeats"),
        count_if(~col("is_object")).alias("malformed"),
        F.sum(valid_count).alias("ticks"),
        (F.sum(size("prices")) - F.sum(valid_count)).alias("bad_prices"),
    )


def compute_hourly_latency(frames: DataFrame) -> DataFrame:
    """Compute hourly exchange-to-receipt latency in ms: exact max and approximate percentiles."""
    received_at = col("received_at")
    latency = period_index(received_at, MILLISECOND) - col("time")
    percentiles = percentile_approx(latency, [0.5, 0.99], LATENCY_ACCURACY)
    return (
        frame_trades(frames)
        .filter(
            col("time").between(FIRST_MICROS // MILLISECOND, LAST_MICROS // MILLISECOND)
        )
        .groupBy(floor_time(received_at, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("trades"),
            F.max(latency).alias("max_millis"),
            percentiles[0].alias("p50_millis"),
            percentiles[1].alias("p99_millis"),
        )
    )
