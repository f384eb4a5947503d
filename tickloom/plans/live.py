"""Streaming view jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators.records import extract_topic_ticks
from tickloom.operators.ticks import stored_forms
from tickloom.plans.run import RunWorkspace, get_market_topic
from tickloom.plans.sql_parts import (
    BAR_COLUMNS_SQL,
    BATCH_TICKS_CTE,
    FRAME_CTES,
    IS_HEARTBEAT_SQL,
    POSITIVE_TICKS_CTE,
    TOPIC_CTES,
    json_of_type_sql,
)
from tickloom.sources.landed import read_table, stream_table
from tickloom.sources.topics import DEFAULT_TOPIC
from tickloom.streaming.closed_bars import ClosedBars
from tickloom.streaming.monitors import FeedHealth, LatestPrices
from tickloom.streaming.price_jumps import PriceJumpDetector
from tickloom.streaming.tick_views import (
    ActivitySessions,
    LiveBars,
    RangeBreakouts,
    SlidingStats,
    TickView,
)
from tickloom.streaming.unconfirmed import UnconfirmedSends

_LIVE = f"{TOPIC_CTES}, live AS (SELECT DISTINCT name, price, ts FROM flat_ticks WHERE price > 0)"


def _stream_topic_to_view(
    view: TickView, run: RunWorkspace, data_dir: str
) -> DataFrame:
    records_df = get_market_topic(run.spark, data_dir).stream(run.checkpoint)
    view.start(extract_topic_ticks(records_df), run.checkpoint).awaitTermination()
    return view.read()


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute bars from the topic, updating them when late ticks arrive.

    Ticks are deduplicated and never dropped for lateness, so the bars always match a full
    recomputation over the ticks received so far.
    """
    run = RunWorkspace.begin(spark, "live-bars")
    return _stream_topic_to_view(LiveBars(spark, run.output), run, data_dir)


STREAM_MINUTE_BARS_SQL = f"""
WITH {_LIVE}
SELECT name, date_trunc('minute', ts) AS bar_start, {BAR_COLUMNS_SQL} FROM live GROUP BY ALL
"""


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalised one-minute bars from ticks sent up to ten minutes after the bar ends.

    Intended for consumers that cannot handle updates. Later ticks are quarantined with a reason,
    and the most recent bars stay open until event time advances. The backlog is read in send order.
    """
    run = RunWorkspace.begin(spark, "closed-bars")
    view = ClosedBars(spark, run.output)
    records_df = run.backlog(data_dir, "envelopes", ClosedBars.ORDER).stream()
    view.start(
        records_df.filter(col("topic") == DEFAULT_TOPIC), run.checkpoint
    ).awaitTermination()
    return view.read()


STREAM_CLOSED_BARS_SQL = f"""
WITH {TOPIC_CTES},
punctual AS (
    SELECT DISTINCT name, price, ts, date_trunc('minute', ts) AS bar_start FROM flat_ticks
    WHERE price > 0 AND msg_ts BETWEEN ts - INTERVAL 1 MINUTE AND bar_start + INTERVAL 11 MINUTE)
SELECT name, bar_start, {BAR_COLUMNS_SQL} FROM punctual
WHERE bar_start + INTERVAL 13 MINUTE <= (SELECT max(ts) FROM punctual) GROUP BY ALL
"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price of each crypto asset and stock.

    Ticks are ordered by event time rather than arrival time, so late messages cannot overwrite a
    newer price. Each row includes the partition and offset of its source record.
    """
    run = RunWorkspace.begin(spark, "latest-prices")
    view = LatestPrices(spark, run.output)
    records_df = get_market_topic(spark, data_dir).stream(run.checkpoint)
    view.start(records_df, run.checkpoint).awaitTermination()
    return view.read()


STREAM_LATEST_PRICES_SQL = f"""
WITH {TOPIC_CTES}
SELECT name, price, ts, partition_id, msg_offset
FROM (SELECT * FROM flat_ticks UNION ALL SELECT * FROM trade_ticks) WHERE price > 0
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY ts DESC, price DESC, partition_id, msg_offset) = 1
"""


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's mean, low and high over 15-minute windows sliding every five minutes.

    Each tick falls in three windows. Replays are deduplicated, and late ticks update old windows.
    """
    run = RunWorkspace.begin(spark, "sliding-stats")
    view = SlidingStats(spark, run.output)
    ticks_df = stored_forms(stream_table(spark, data_dir, "tick_batches"))
    view.start(ticks_df, run.checkpoint).awaitTermination()
    return view.read()


STREAM_SLIDING_STATS_SQL = f"""
WITH {BATCH_TICKS_CTE}
SELECT name, window_start, count(*) AS ticks, avg(price) AS mean_price,
       min(price) AS low_price, max(price) AS high_price
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT name, price, ts FROM batch_ticks WHERE price > 0))
GROUP BY ALL
"""


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a price moves more than 2% from the previous tick.

    Late and duplicate ticks are ignored, since comparing out-of-order prices would produce false
    positives.
    """
    run = RunWorkspace.begin(spark, "price-jumps")
    view = PriceJumpDetector(spark, run.output)
    batches_df = run.backlog(
        data_dir, "tick_batches", PriceJumpDetector.order()
    ).stream()
    view.start(batches_df, run.checkpoint).awaitTermination()
    return view.read()


STREAM_PRICE_JUMPS_SQL = f"""
WITH {BATCH_TICKS_CTE},
fresh AS (
    SELECT * FROM batch_ticks WHERE price > 0
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY name ORDER BY batch_id, ts, price DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT name, ts, price, batch_id,
       lag(price) OVER history AS previous_price, lag(ts) OVER history AS previous_ts
FROM fresh WINDOW history AS (PARTITION BY name ORDER BY ts)
QUALIFY price > 1.02 * previous_price OR price < 0.98 * previous_price
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each asset's ticks into session windows separated by gaps of over five minutes.

    Open sessions are included, and a late tick may merge two sessions.
    """
    run = RunWorkspace.begin(spark, "sessions")
    return _stream_topic_to_view(ActivitySessions(spark, run.output), run, data_dir)


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {_LIVE},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY name ORDER BY ts) + INTERVAL 5 MINUTE AS opens
    FROM live),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY ts) AS n FROM marked)
SELECT name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS ticks,
       min(price) AS low_price, max(price) AS high_price
FROM numbered GROUP BY name, n
"""


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect assets whose live ticks break out of the price range of their last stored day.

    Returns one row per asset and direction with the threshold, the first breakout tick and the
    breakout tick count. Only ticks newer than the stored history are considered.
    """
    run = RunWorkspace.begin(spark, "breakouts")
    view = RangeBreakouts.against(
        read_table(spark, data_dir, "stored_ticks"), run.output
    )
    return _stream_topic_to_view(view, run, data_dir)


STREAM_RANGE_BREAKOUTS_SQL = f"""
WITH {_LIVE}, {POSITIVE_TICKS_CTE},
ranges AS (
    SELECT name, min(price) AS low, max(price) AS high, max(ts) AS stored_until
    FROM (SELECT * FROM ticks QUALIFY ts::DATE = max(ts::DATE) OVER (PARTITION BY name))
    GROUP BY name)
SELECT name, if(price > high, 'up', 'down') AS direction,
       if(price > high, high, low) AS limit_price,
       count(*) AS ticks, min(ts) AS first_ts, arg_min(price, (ts, price)) AS first_price
FROM live JOIN ranges USING (name)
WHERE ts > stored_until AND (price > high OR price < low) GROUP BY ALL
"""


def stream_unconfirmed_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed records with no successful delivery report within one minute.

    A producer may resend these records. The interval is measured between the two logged timestamps,
    so the result does not depend on which stream arrives first.
    """
    run = RunWorkspace.begin(spark, "unconfirmed")
    view = UnconfirmedSends(spark, run.output)
    records_df = stream_table(spark, data_dir, "envelopes")
    reports_df = stream_table(spark, data_dir, "delivery_reports")
    view.start(records_df, reports_df, run.checkpoint).awaitTermination()
    return view.read()


STREAM_UNCONFIRMED_SENDS_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset, msg_ts FROM envelopes sent
WHERE NOT EXISTS (
    SELECT 1 FROM delivery_reports
    WHERE error_text IS NULL AND topic = sent.topic AND partition_id = sent.partition_id
      AND msg_offset = sent.msg_offset
      AND abs(epoch_us(reported_at) - epoch_us(sent.msg_ts)) <= 60e6)
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-minute counts of each feed's frames, heartbeats, malformed frames and ticks.

    Frames without ticks indicate a feed that is connected but no longer delivering prices.
    """
    run = RunWorkspace.begin(spark, "feed-health")
    view = FeedHealth(spark, run.output)
    view.start(
        stream_table(spark, data_dir, "raw_frames"), run.checkpoint
    ).awaitTermination()
    return view.read()


STREAM_FEED_HEALTH_SQL = f"""
WITH {FRAME_CTES},
counts AS (
    SELECT id, count(price) AS good, count(*) - count(price) AS bad FROM frame_ticks GROUP BY id)
SELECT feed, date_trunc('minute', received_at) AS minute_start, count(*) AS frames,
       count(*) FILTER ({IS_HEARTBEAT_SQL}) AS heartbeats,
       count(*) - count({json_of_type_sql('frame', 'OBJECT')}) AS malformed,
       sum(coalesce(good, 0))::BIGINT AS ticks, sum(coalesce(bad, 0))::BIGINT AS bad_prices
FROM frames LEFT JOIN counts USING (id) GROUP BY feed, minute_start
"""
