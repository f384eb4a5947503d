"""Monitoring jobs for feed connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed_health
from tickloom.plans.run import raw_frames
from tickloom.plans.sql_parts import FRAME_CTES, IS_HEARTBEAT_SQL
from tickloom.sources.landed import read_table


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each connection's open and close times, error and frame counts, and longest stall.

    A socket can stall without reporting an error, which shows only in the gaps between its frames.
    Connections that appear in only one of the two logs are included.
    """
    events = read_table(spark, data_dir, "socket_events")
    return feed_health.summarise_connections(events, raw_frames(spark, data_dir))


CONNECTION_SESSIONS_SQL = """
WITH logs AS (
    SELECT connection_id, min(logged_at) FILTER (kind = 'open') AS opened_at,
           min(logged_at) FILTER (kind = 'close') AS closed_at,
           first(close_code ORDER BY logged_at, close_code NULLS LAST)
               FILTER (kind = 'close') AS code,
           count(*) FILTER (kind = 'error') AS n
    FROM (SELECT DISTINCT * FROM socket_events) GROUP BY ALL),
traffic AS (
    SELECT connection_id, count(*) AS n, nullif(max(pause), 0) AS longest_silence_micros
    FROM (
        SELECT connection_id,
               epoch_us(received_at) - epoch_us(lag(received_at) OVER socket) AS pause
        FROM (SELECT DISTINCT * FROM raw_frames)
        WINDOW socket AS (PARTITION BY connection_id ORDER BY received_at))
    GROUP BY ALL)
SELECT connection_id, opened_at, closed_at, code AS close_code, coalesce(logs.n, 0) AS errors,
       coalesce(traffic.n, 0) AS frames, longest_silence_micros
FROM logs FULL JOIN traffic USING (connection_id)
"""


def market_closed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the market-closed periods observed on each stock feed connection.

    A period is a run of consecutive heartbeats. ``resumed_at`` is the time of the connection's next
    non-heartbeat frame, if any.
    """
    return feed_health.find_closed_periods(raw_frames(spark, data_dir))


MARKET_CLOSED_PERIODS_SQL = f"""
WITH instants AS (
    SELECT connection_id, received_at, bool_and({IS_HEARTBEAT_SQL}) AS is_closed
    FROM raw_frames WHERE feed = 'stock' GROUP BY ALL),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_closed) OVER socket AS stretch,
           lead(received_at) OVER socket AS next_at
    FROM instants WINDOW socket AS (PARTITION BY connection_id ORDER BY received_at))
SELECT connection_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS heartbeats, arg_max_null(next_at, received_at) AS resumed_at
FROM numbered WHERE is_closed GROUP BY connection_id, stretch
"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per instrument with live or silent subscriptions, or unsolicited prices.

    A name whose subscriptions never deliver a price is most likely misspelt.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return feed_health.compute_subscription_coverage(
        subscriptions, raw_frames(spark, data_dir)
    )


SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {FRAME_CTES},
asks AS (
    SELECT DISTINCT connection_id, name, true AS asked FROM subscriptions WHERE name IS NOT NULL),
deliveries AS (
    SELECT connection_id, name, max(received_at) AS last_at
    FROM frame_ticks WHERE price IS NOT NULL GROUP BY ALL)
SELECT name, count(last_at) FILTER (asked) AS live, count(*) - count(last_at) AS silent,
       count(*) - count(asked) AS unsolicited, max(last_at) AS last_tick_at
FROM asks FULL JOIN deliveries USING (connection_id, name) GROUP BY name
"""


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency between a trade and its receipt.

    Stored timestamps are receipt times, so this measures how far they lag the exchange. Negative
    latency indicates clock skew.
    """
    return feed_health.compute_hourly_latency(raw_frames(spark, data_dir))
