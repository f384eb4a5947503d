"""Tick table maintenance: statistics, compaction, downsampling and deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    to_utc_date,
    floor_time,
    from_micros,
    period_index,
)
from tickloom.functions.prices import is_finite
from tickloom.operators.sketches import build_daily_price_sketches
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_KEY
from tickloom.sources.daily import DayPartitionedTable
from tickloom.sources.swaps import FileSwapLog
from tickloom.sources.tick_table import TickTable
from tickloom.workspace import materialize


class CompactionError(RuntimeError):
    """Raised when row counts after compaction do not match the input."""


def build_manifest(ticks: DataFrame) -> DataFrame:
    """Compute the tick count, timestamp range and finite price range per date and name."""
    finite_price = when(is_finite(col("price")), col("price"))
    return ticks.groupBy(to_utc_date(col("ts")).alias("tick_date"), "name").agg(
        count("*").alias("ticks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(finite_price).alias("min_price"),
        F.max(finite_price).alias("max_price"),
    )


def daily_inventory(table: TickTable) -> DataFrame:
    """Return daily counts of ticks, distinct names, files and bytes, plus the timestamp range."""
    file_stats = [
        (day, len(sizes), sum(sizes))
        for day, sizes in table.storage.file_sizes().items()
    ]
    file_stats_df = table.spark.createDataFrame(
        file_stats, "tick_date date, files bigint, file_bytes bigint"
    )
    ticks_by_date = table.read().groupBy(to_utc_date(col("ts")).alias("tick_date"))
    tick_stats_df = ticks_by_date.agg(
        count("*").alias("ticks"),
        count_distinct("name").alias("names"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return tick_stats_df.join(file_stats_df, "tick_date")


def retract_misprints(table: TickTable, reviews: DataFrame) -> None:
    """Permanently delete ticks that are labelled as bad in all of their reviews."""
    tick_labels = reviews.groupBy(TICK_KEY).agg(bool_and("is_bad").alias("is_bad"))
    table.retract(tick_labels.filter("is_bad AND ts IS NOT NULL"))


def compact(ticks: DataFrame, target: TickTable) -> DataFrame:
    """Overwrite matching ``target`` partitions with key-sorted ``ticks``; return their manifest."""
    expected_counts = dict(ticks.groupBy(to_utc_date(col("ts"))).count().collect())
    target.storage.replace_days(ticks.select(TICK_KEY))
    target.create_if_absent()
    manifest = materialize(build_manifest(target.read(expected_counts)), "manifest")
    actual_counts = dict(manifest.groupBy("tick_date").sum("ticks").collect())
    if actual_counts != expected_counts:
        days = sorted(
            str(day)
            for day in expected_counts
            if actual_counts.get(day) != expected_counts[day]
        )
        raise CompactionError(f"row counts changed on {', '.join(days)}")
    return manifest


def downsample_history(ticks: DataFrame, retention_days: int = 7) -> DataFrame:
    """Downsample ticks before the last ``retention_days`` days to the last per asset and hour.

    ``stands_for`` counts the original ticks each row represents, so downsampling is idempotent.
    """
    if "stands_for" not in ticks.columns:
        ticks = ticks.withColumn("stands_for", lit(1).cast("bigint"))
    last_day = ticks.agg(period_index(F.max("ts"), DAY)).first()[0]
    if last_day is None:
        return ticks
    is_recent = col("ts") >= from_micros((last_day - retention_days + 1) * DAY)
    hourly_closes = (
        ticks.filter(~is_recent)
        .groupBy("name", floor_time(col("ts"), HOUR))
        .agg(
            F.max(struct("ts", "price")).alias("last"),
            F.sum("stands_for").alias("stands_for"),
        )
        .select("name", "last.price", "last.ts", "stands_for")
    )
    return ticks.filter(is_recent).unionByName(hourly_closes)


def apply_retention(
    ticks: DataFrame, location: str, retention_days: int = 7
) -> DataFrame:
    """Overwrite matching partitions at ``location`` with downsampled ticks; return the table."""
    schema = f"{STORED_TICKS_SCHEMA}, stands_for bigint"
    target = DayPartitionedTable(ticks.sparkSession, location, schema, "ts", TICK_KEY)
    target.replace_days(downsample_history(ticks, retention_days))
    return target.read()


def write_price_sketches(ticks: DataFrame, location: str) -> DataFrame:
    """Write daily price sketches of ``ticks`` to ``location`` and return all stored sketches."""
    sketches = build_daily_price_sketches(ticks)
    swap_log = FileSwapLog(ticks.sparkSession, location)
    swap_log.recover()
    swap_log.swap(
        sketches.repartitionByRange("tick_date", "name").write.partitionBy("tick_date")
    )
    return ticks.sparkSession.read.schema(sketches.schema).parquet(location)
