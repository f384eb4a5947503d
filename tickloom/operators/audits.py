"""Audit and reconciliation reports for ingested records and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode_outer,
    when,
)

from tickloom.functions.clock import HOUR, to_utc_date, floor_time, truncate_millis
from tickloom.functions.prices import coerce_price
from tickloom.operators.extent import BatchExtent
from tickloom.operators.projection import compute_once
from tickloom.operators.records import TopicLayout, parse_records, extract_topic_ticks
from tickloom.operators.ticks import find_new_ticks, stored_forms, tick_rejection_reason
from tickloom.schemas import RECORD_KEY, TICK_KEY
from tickloom.workspace import materialize


def audit_batches(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Count quarantined, inserted and unchanged ticks per batch, assuming batches merge in order.

    Each new tick is attributed to the first batch containing it, so no merge has to be replayed.
    """
    batch_counts = batches.groupBy("batch_id").agg(
        count("*").alias("received"),
        count(tick_rejection_reason()).alias("quarantined"),
    )
    new_ticks = find_new_ticks(stored_forms(batches), stored)
    insert_counts = new_ticks.groupBy("batch_id").agg(count("*").alias("inserted"))
    return (
        batch_counts.join(insert_counts, "batch_id", "left")
        .fillna({"inserted": 0})
        .withColumn("unchanged", expr("received - quarantined - inserted"))
    )


def compute_hourly_funnel(envelopes: DataFrame) -> DataFrame:
    """Count the records and ticks at each consumer stage, by hour of the message timestamp."""
    copy_count = count("*").alias("copies")
    records = envelopes.groupBy(*RECORD_KEY, "msg_ts", "msg_value").agg(copy_count)
    ticks = parse_records(records).select(
        floor_time(col("msg_ts"), HOUR).alias("hour_start"),
        "copies",
        "reason",
        posexplode_outer("ticks").alias("index", "tick"),
    )
    is_tick = col("index").isNotNull()
    is_rejected = col("reason").isNotNull()
    is_first_in_record = ~is_tick | (col("index") == 0)
    dedup_key = ["tick.name", "price", truncate_millis(col("tick.ts"))]
    return (
        compute_once(ticks, "price", coerce_price(col("tick.price")))
        .groupBy("hour_start")
        .agg(
            F.sum(when(is_first_in_record, col("copies"))).alias("landed_rows"),
            count_if(is_first_in_record).alias("records"),
            count_if(is_rejected).alias("rejected"),
            count_if(~is_rejected & ~is_tick).alias("empty_messages"),
            count_if(is_tick).alias("ticks"),
            count_if(is_tick & col("price").isNull()).alias("bad_prices"),
            count_distinct(*dedup_key).alias("distinct_ticks"),
        )
    )


def reconcile(envelopes: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matched, topic-only and table-only ticks for each asset and day on the topic."""
    topic_ticks = materialize(
        extract_topic_ticks(envelopes, layout=TopicLayout.EITHER), "topic-ticks"
    )
    stored_in_range = stored.filter(
        BatchExtent.of(topic_ticks).whole_days().covers(col("ts"))
    )
    on_topic = col("on_topic")
    in_store = col("in_store")
    return (
        topic_ticks.withColumn("on_topic", lit(True))
        .unionByName(stored_in_range.withColumn("on_topic", lit(False)))
        .groupBy(TICK_KEY)
        .agg(bool_or(on_topic).alias("on_topic"), bool_or(~on_topic).alias("in_store"))
        .groupBy("name", to_utc_date(col("ts")).alias("tick_date"))
        .agg(
            count_if(on_topic & in_store).alias("in_both"),
            count_if(~in_store).alias("topic_only"),
            count_if(~on_topic).alias("store_only"),
        )
        .filter("in_both + topic_only > 0")
    )
