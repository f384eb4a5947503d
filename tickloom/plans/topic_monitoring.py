"""Monitoring for the ingestion pipeline, from the producers through the topic to the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audits, topic_health
from tickloom.plans.run import get_market_topic
from tickloom.plans.sql_parts import BATCH_TICKS_CTE, JSON_NUMERIC_TYPES, TOPIC_CTES
from tickloom.sources.landed import read_table
from tickloom.sources.topics import DEFAULT_RATE


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sent message's offset and timestamp between the broker and the producer.

    The status is ``lost`` if only the producer has the record, ``unconfirmed`` if only the broker
    has it, ``time_differs`` if their timestamps differ, and ``delivered`` otherwise.
    """
    reports = read_table(spark, data_dir, "delivery_reports")
    return topic_health.match_deliveries(
        read_table(spark, data_dir, "envelopes"), reports
    )


DELIVERY_RECEIPTS_SQL = """
WITH records AS (SELECT DISTINCT topic, partition_id, msg_offset, msg_ts AS sent FROM envelopes),
confirmed AS (
    SELECT * FROM delivery_reports
    WHERE error_text IS NULL AND topic IS NOT NULL AND partition_id + msg_offset IS NOT NULL)
SELECT topic, partition_id, msg_offset, epoch_ms(date_trunc('millisecond', sent)) AS sent_millis,
       CASE WHEN sent IS NULL THEN 'lost'
            WHEN count(reported_at) = 0 THEN 'unconfirmed'
            WHEN bool_or(msg_ts <> sent) THEN 'time_differs'
            ELSE 'delivered' END AS status,
       count(reported_at) AS confirmations
FROM records FULL JOIN confirmed USING (topic, partition_id, msg_offset)
GROUP BY topic, partition_id, msg_offset, sent
"""


def send_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send failure rate and most common error for each hour.

    Failed sends never reach the topic, so they appear only in the producers' delivery reports.
    """
    return topic_health.compute_hourly_failures(
        read_table(spark, data_dir, "delivery_reports")
    )


SEND_FAILURE_RATES_SQL = """
WITH reports AS (
    SELECT date_trunc('hour', reported_at) AS hour_start, error_text,
           count(error_text) OVER (PARTITION BY date_trunc('hour', reported_at), error_text) AS n
    FROM (SELECT DISTINCT * FROM delivery_reports))
SELECT hour_start, count(*) AS sends, count(error_text) AS failures,
       failures / sends AS failure_share, first(error_text ORDER BY n DESC, error_text) AS top_error
FROM reports GROUP BY hour_start
"""


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly partition throughput with the consumer's rate limit, for capacity planning.

    A partition that spends many seconds over the limit makes a rate-limited consumer fall behind.
    """
    return topic_health.compute_hourly_throughput(
        read_table(spark, data_dir, "envelopes"), DEFAULT_RATE
    )


PARTITION_THROUGHPUT_SQL = f"""
WITH seconds AS (
    SELECT topic, partition_id, date_trunc('second', msg_ts) AS sent, count(*) AS n,
           sum(coalesce(octet_length(msg_value), 0)) AS size
    FROM (SELECT DISTINCT * FROM envelopes) GROUP BY ALL)
SELECT topic, partition_id, date_trunc('hour', sent) AS hour_start, sum(n)::BIGINT AS records,
       sum(size)::BIGINT AS value_bytes, max(n) AS peak_per_second,
       count(*) FILTER (n > {DEFAULT_RATE}) AS seconds_over_limit
FROM seconds GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which the consumer skips silently.

    The timestamps of the records on either side of a gap give the time range to fetch again.
    """
    return topic_health.find_offset_gaps(read_table(spark, data_dir, "envelopes"))


OFFSET_GAPS_SQL = """
SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
       lag(msg_ts) OVER log AS before_ts, msg_ts AS after_ts
FROM (SELECT DISTINCT topic, partition_id, msg_offset, msg_ts FROM envelopes)
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag at each offset commit.

    Lag is measured in offsets against the partition's end offset at commit time.
    ``waiting_since`` is the timestamp of the next unread record.
    """
    commits = read_table(spark, data_dir, "saved_offsets")
    return topic_health.compute_consumer_lag(
        commits, read_table(spark, data_dir, "envelopes")
    )


CONSUMER_LAG_SQL = """
SELECT commit_id, topic, partition_id,
       max(msg_offset) FILTER (msg_ts <= saved_at) + 1 AS end_offset,
       greatest(end_offset - next_offset, 0) AS lag_offsets,
       if(lag_offsets > 0, arg_min(msg_ts, msg_offset) FILTER (msg_offset >= next_offset), NULL)
           AS waiting_since
FROM saved_offsets LEFT JOIN envelopes USING (topic, partition_id)
GROUP BY commit_id, topic, partition_id, next_offset
"""


def late_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order messages per partition to show what a watermark would drop.

    A flat message's lateness is how far its event time trails the maximum event time seen earlier
    in its partition.
    """
    return topic_health.compute_partition_lateness(
        get_market_topic(spark, data_dir).read()
    )


LATE_MESSAGE_PROFILE_SQL = f"""
WITH {TOPIC_CTES},
delays AS (
    SELECT partition_id,
           epoch_us(max(stamp) OVER (PARTITION BY partition_id ORDER BY msg_offset))
               - epoch_us(stamp) AS micros
    FROM stamped WHERE stamp IS NOT NULL)
SELECT partition_id, count(*) AS messages, count(*) FILTER (micros > 0) AS late,
       count(*) FILTER (micros > 60e6) AS over_minute,
       count(*) FILTER (micros > 3600e6) AS over_hour, max(micros) AS max_late_micros
FROM delays GROUP BY ALL
"""


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent messages and link each to its original, the earliest one sent.

    An identical payload at a different offset indicates a producer retry, as opposed to the same
    record being landed twice.
    """
    return topic_health.find_resends(get_market_topic(spark, data_dir).read())


RESENT_MESSAGES_SQL = f"""
WITH {TOPIC_CTES}
SELECT partition_id, msg_offset, first(partition_id) OVER sends AS first_partition_id,
       first(msg_offset) OVER sends AS first_offset,
       epoch_us(msg_ts) - epoch_us(first(msg_ts) OVER sends) AS delay_micros
FROM records WHERE octet_length(msg_value) > 0
WINDOW sends AS (PARTITION BY msg_value ORDER BY msg_ts, partition_id, msg_offset)
QUALIFY row_number() OVER sends > 1
"""


def message_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types on the topic to detect new assets and schema drift.

    All JSON objects are included, even rejected ones, so a timestamp sent as a string shows up.
    """
    return topic_health.profile_json_fields(get_market_topic(spark, data_dir).read())


MESSAGE_MEMBER_PROFILE_SQL = f"""
WITH {TOPIC_CTES}
SELECT name AS member_key,
       CASE WHEN kind IN {JSON_NUMERIC_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_kind,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM records JOIN record_members USING (id) GROUP BY ALL
"""


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and ticks that pass each stage of the consumer, per hour.

    A sudden change in one column shows where data is being dropped: duplicate records, rejected or
    empty messages, invalid prices, or duplicate ticks.
    """
    return audits.compute_hourly_funnel(get_market_topic(spark, data_dir).read())


INGEST_FUNNEL_SQL = f"""
WITH {TOPIC_CTES},
by_record AS (
    SELECT date_trunc('hour', msg_ts) AS hour_start, sum(copies)::BIGINT AS landed_rows,
           count(*) AS records, count(*) - count(stamp) AS rejected
    FROM stamped GROUP BY ALL),
by_tick AS (
    SELECT date_trunc('hour', msg_ts) AS hour_start, count(DISTINCT id) AS filled, count(*) AS n,
           count(price) AS priced,
           count(DISTINCT (name, price, ts)) FILTER (price IS NOT NULL) AS different
    FROM flat_members GROUP BY ALL)
SELECT hour_start, landed_rows, records, rejected,
       records - rejected - coalesce(filled, 0) AS empty_messages, coalesce(n, 0) AS ticks,
       coalesce(n - priced, 0) AS bad_prices, coalesce(different, 0) AS distinct_ticks
FROM by_record LEFT JOIN by_tick USING (hour_start)
"""


def batch_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, unchanged and quarantined ticks in each batch.

    The three counts sum to the rows received. Nothing is written, so this also serves as a dry run.
    """
    batches = read_table(spark, data_dir, "tick_batches")
    return audits.audit_batches(batches, read_table(spark, data_dir, "stored_ticks"))


BATCH_UPSERT_AUDIT_SQL = f"""
WITH {BATCH_TICKS_CTE},
arrivals AS (SELECT batch_id, count(*) AS received FROM tick_batches GROUP BY ALL),
storable AS (SELECT batch_id, count(*) AS n FROM batch_ticks GROUP BY ALL),
inserts AS (
    SELECT batch_id, count(*) AS n FROM (
        SELECT min(batch_id) AS batch_id
        FROM batch_ticks ANTI JOIN stored_ticks USING (name, price, ts) GROUP BY name, price, ts)
    GROUP BY ALL)
SELECT batch_id, received, received - coalesce(storable.n, 0) AS quarantined,
       coalesce(inserts.n, 0) AS inserted, received - quarantined - inserted AS unchanged
FROM arrivals LEFT JOIN storable USING (batch_id) LEFT JOIN inserts USING (batch_id)
"""


def topic_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks missing from either the topic or the table, per asset and day.

    ``topic_only`` counts ticks that a backfill of both wire formats would add. ``store_only``
    counts ticks that have expired from the topic or came from another source.
    """
    stored_ticks = read_table(spark, data_dir, "stored_ticks")
    return audits.reconcile(get_market_topic(spark, data_dir).read(), stored_ticks)


TOPIC_STORE_RECONCILE_SQL = f"""
WITH {TOPIC_CTES},
sent AS (
    SELECT name, price, ts, true AS on_topic FROM flat_ticks
    UNION SELECT name, price, ts, true FROM trade_ticks)
SELECT name, ts::DATE AS tick_date, count(*) FILTER (on_topic AND in_store) AS in_both,
       count(*) - count(in_store) AS topic_only, count(*) - count(on_topic) AS store_only
FROM sent FULL JOIN (SELECT DISTINCT *, true AS in_store FROM stored_ticks) USING (name, price, ts)
GROUP BY ALL HAVING count(on_topic) > 0
"""
