"""Topic health metrics for message delivery, throughput and consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    struct,
    when,
)

from tickloom.functions.clock import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    period_index,
)
from tickloom.functions.json_values import json_kind
from tickloom.functions.messages import digest
from tickloom.operators.joins import as_of_join, lookup_join
from tickloom.operators.records import (
    decode_envelope,
    deduplicate_records,
    parse_records,
    with_members,
)
from tickloom.operators.series import (
    PartitionedSeries,
    next_known,
    lag_value,
    running_max,
)
from tickloom.schemas import RECORD_KEY
from tickloom.workspace import materialize

_PARTITION_KEYS = ["topic", "partition_id"]


def filter_confirmed_reports(reports: DataFrame) -> DataFrame:
    """Return the producer delivery reports that have no error and a complete ``RECORD_KEY``."""
    return reports.filter(col("error_text").isNull()).dropna(subset=RECORD_KEY)


def match_deliveries(envelopes: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile broker records with producer confirmations, giving each offset a delivery status."""
    landed = envelopes.select(*RECORD_KEY, col("msg_ts").alias("landed_ts"))
    confirmed = filter_confirmed_reports(reports).select(
        *RECORD_KEY, col("msg_ts").alias("confirmed_ts")
    )
    sent_ts = F.max("landed_ts")
    confirmed_count = count_if(col("landed_ts").isNull())
    status = (
        when(sent_ts.isNull(), "lost")
        .when(confirmed_count == 0, "unconfirmed")
        .when(
            (F.min("confirmed_ts") != sent_ts) | (F.max("confirmed_ts") != sent_ts),
            "time_differs",
        )
        .otherwise("delivered")
    )
    return (
        landed.unionByName(confirmed, allowMissingColumns=True)
        .groupBy(RECORD_KEY)
        .agg(
            period_index(sent_ts, MILLISECOND).alias("sent_millis"),
            status.alias("status"),
            confirmed_count.alias("confirmations"),
        )
    )


def compute_hourly_failures(reports: DataFrame) -> DataFrame:
    """Compute distinct reported sends, failures and the most common error per hour."""
    error, count = col("error_text"), col("count")
    sends = F.sum(count)
    failures = F.sum(when(error.isNotNull(), count).otherwise(0))
    top_error = F.min(when(error.isNotNull(), struct(-count, error)))
    return (
        reports.distinct()
        .groupBy(floor_time(col("reported_at"), HOUR).alias("hour_start"), error)
        .count()
        .groupBy("hour_start")
        .agg(
            sends.alias("sends"),
            failures.alias("failures"),
            (failures / sends).alias("failure_share"),
            top_error["error_text"].alias("top_error"),
        )
    )


def compute_hourly_throughput(envelopes: DataFrame, rate_limit: float) -> DataFrame:
    """Compute records, bytes, peak rate and seconds over ``rate_limit`` per partition and hour."""
    with_size = envelopes.withColumn("size", coalesce(length("msg_value"), lit(0)))
    return (
        deduplicate_records(with_size, "msg_ts", "size")
        .groupBy(*_PARTITION_KEYS, floor_time(col("msg_ts"), SECOND).alias("second"))
        .agg(F.count("*").alias("records"), F.sum("size").alias("size"))
        .groupBy(*_PARTITION_KEYS, floor_time(col("second"), HOUR).alias("hour_start"))
        .agg(
            F.sum("records").alias("records"),
            F.sum("size").alias("value_bytes"),
            F.max("records").alias("peak_per_second"),
            count_if(col("records") > rate_limit).alias("seconds_over_limit"),
        )
    )


def find_offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last record."""
    records = materialize(deduplicate_records(envelopes, "msg_ts"), "positions")
    offset = col("msg_offset")
    prev_offset = col("before.msg_offset")
    return (
        PartitionedSeries(records, _PARTITION_KEYS, ["msg_offset"])
        .running(before=lag_value(struct("msg_offset", "msg_ts")))
        .filter(offset - prev_offset > 1)
        .select(
            *_PARTITION_KEYS,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            col("before.msg_ts").alias("before_ts"),
            col("msg_ts").alias("after_ts"),
        )
    )


def compute_consumer_lag(commits: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Compute the end offset, lag and first unread record's timestamp as of each offset commit."""
    records = materialize(deduplicate_records(envelopes, "msg_ts"), "positions")
    commit_key = ["commit_id", *_PARTITION_KEYS]
    latest_offsets = as_of_join(
        commits, records, _PARTITION_KEYS, "saved_at", "msg_ts", pick=running_max
    )
    first_unread = as_of_join(
        commits, records, _PARTITION_KEYS, "next_offset", "msg_offset", pick=next_known
    )
    lag = greatest(col("end_offset") - col("next_offset"), lit(0))
    return (
        latest_offsets.select(*commit_key, (col("msg_offset") + 1).alias("end_offset"))
        .join(first_unread, commit_key)
        .select(
            *commit_key,
            "end_offset",
            lag.alias("lag_offsets"),
            when(lag > 0, col("msg_ts")).alias("waiting_since"),
        )
    )


def compute_partition_lateness(envelopes: DataFrame) -> DataFrame:
    """Measure how far one topic's flat messages lag their partition's running maximum event time."""
    flat_messages = parse_records(envelopes).filter(col("stamp").isNotNull())
    event_times = materialize(
        flat_messages.select("partition_id", "msg_offset", "stamp").distinct(), "stamps"
    )
    lateness = micros_between(col("stamp"), col("newest"))
    return (
        PartitionedSeries(event_times, ["partition_id"], ["msg_offset"])
        .running(newest=running_max(col("stamp")))
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            count_if(lateness > 0).alias("late"),
            count_if(lateness > MINUTE).alias("over_minute"),
            count_if(lateness > HOUR).alias("over_hour"),
            F.max(lateness).alias("max_late_micros"),
        )
    )


def find_resends(envelopes: DataFrame) -> DataFrame:
    """Find one topic's records that duplicate an earlier value, with the original's position."""
    sort_key = struct("msg_ts", "partition_id", "msg_offset")
    sends = envelopes.filter(length("msg_value") > 0).select(
        digest(col("msg_value")).alias("digest"), "msg_ts", "partition_id", "msg_offset"
    )
    originals = (
        sends.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .filter(col("first") != col("last"))
        .select(
            "digest",
            col("first.msg_ts").alias("first_ts"),
            col("first.partition_id").alias("first_partition_id"),
            col("first.msg_offset").alias("first_offset"),
        )
    )
    delay = micros_between(col("first_ts"), col("msg_ts")).alias("delay_micros")
    return (
        lookup_join(sends, originals, ["digest"])
        .filter("partition_id != first_partition_id OR msg_offset != first_offset")
        .select(
            "partition_id", "msg_offset", "first_partition_id", "first_offset", delay
        )
        .distinct()
    )


def profile_json_fields(envelopes: DataFrame) -> DataFrame:
    """Compute the record count and first and last seen times per top-level key and JSON type."""
    records = decode_envelope(deduplicate_records(envelopes, "msg_ts", "msg_value"))
    return (
        with_members(records, col("payload"))
        .select("msg_ts", explode("members").alias("member_key", "value"))
        .groupBy("member_key", json_kind(col("value")).alias("json_kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
