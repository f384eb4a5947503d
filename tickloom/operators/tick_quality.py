"""Data quality checks for the tick table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    first,
    lower,
    pandas_udf,
    trim,
)

from tickloom.functions.clock import MINUTE, micros_between, period_index
from tickloom.functions.prices import row_median
from tickloom.operators.projection import compute_once
from tickloom.operators.series import PartitionedSeries, lag_value
from tickloom.operators.ticks import filter_finite_ticks
from tickloom.schemas import TICK_KEY
from tickloom.workspace import materialize

# Column names and row offsets of the lag and lead prices around a tick, nearest first.
PRECEDING_OFFSETS = {f"before_{distance}": -distance for distance in range(1, 6)}
FOLLOWING_OFFSETS = {f"after_{distance}": distance for distance in range(1, 6)}
MIN_NEIGHBOURS = 4
SPIKE_TOLERANCE = 0.1


def find_conflicts(ticks: DataFrame) -> DataFrame:
    """Find timestamps where an asset has multiple finite prices, which the table's key allows."""
    return (
        filter_finite_ticks(ticks)
        .groupBy("name", "ts")
        .agg(
            count_distinct("price").alias("prices"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .where("prices > 1")
    )


def with_neighbours(ticks: DataFrame) -> DataFrame:
    """Return finite ticks with their neighbouring prices and those prices' ``local_median``."""
    series = PartitionedSeries(filter_finite_ticks(ticks), ["name"], ["ts", "price"])
    median = row_median(*map(col, [*PRECEDING_OFFSETS, *FOLLOWING_OFFSETS]))
    return compute_once(
        series.shifted("price", **PRECEDING_OFFSETS, **FOLLOWING_OFFSETS),
        "local_median",
        median,
    )


def _is_spike(tolerance: float) -> Column:
    neighbour_count = sum(
        col(name).isNotNull().cast("int")
        for name in [*PRECEDING_OFFSETS, *FOLLOWING_OFFSETS]
    )
    median = col("local_median")
    exceeds_tolerance = F.abs(col("price") - median) > tolerance * F.abs(median)
    return (neighbour_count >= MIN_NEIGHBOURS) & exceeds_tolerance


def find_spikes(ticks: DataFrame, tolerance: float = SPIKE_TOLERANCE) -> DataFrame:
    """Find ticks whose relative deviation from their neighbours' median exceeds ``tolerance``."""
    return (
        with_neighbours(ticks)
        .where(_is_spike(tolerance))
        .select(*TICK_KEY, "local_median")
    )


def remove_spikes(ticks: DataFrame, tolerance: float = SPIKE_TOLERANCE) -> DataFrame:
    """Return the finite ticks that :func:`find_spikes` does not flag."""
    return with_neighbours(ticks).where(~_is_spike(tolerance)).select(TICK_KEY)


def find_name_variants(ticks: DataFrame) -> DataFrame:
    """Find names that differ from a more frequent one only in case, padding or Unicode form."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    frequency_window = Window.partitionBy("spelling").orderBy(desc("ticks"), "name")
    canonical_cols = {
        f"usual_{name}": first(name).over(frequency_window)
        for name in ("name", "ticks")
    }
    return (
        ticks.groupBy("name")
        .agg(count("*").alias("ticks"), F.max("ts").alias("last_ts"))
        .withColumn("spelling", lower(normalize_nfc(trim("name"))))
        .withColumns(canonical_cols)
        .where("name != usual_name")
        .drop("spelling")
    )


def find_stale_runs(
    ticks: DataFrame, min_ticks: int = 5, min_duration: int = 30 * MINUTE
) -> DataFrame:
    """Find long runs of consecutive ticks in which an asset's price did not change."""
    duration = micros_between(col("started_at"), col("ended_at"))
    return (
        PartitionedSeries(filter_finite_ticks(ticks), ["name"], ["ts", "price"])
        .runs("price", keep=(col("length") >= min_ticks) & (duration >= min_duration))
        .select("name", "started_at", "ended_at", "price", col("length").alias("ticks"))
    )


def find_outages(ticks: DataFrame, max_gap: int = 10 * MINUTE) -> DataFrame:
    """Find gaps longer than ``max_gap`` with no ticks for any asset.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps need to be sorted.
    """
    periods = ticks.groupBy(period_index(col("ts"), max_gap).alias("period")).agg(
        F.min("ts").alias("silent_until"), F.max("ts").alias("last_ts")
    )
    gap = micros_between(col("silent_from"), col("silent_until"))
    return (
        PartitionedSeries(materialize(periods, "active-periods"), [], ["period"])
        .running(silent_from=lag_value(col("last_ts")))
        .where(gap > max_gap)
        .select("silent_from", "silent_until", gap.alias("silent_micros"))
    )
