"""OHLC price bars and the hourly returns used by most analyses.

Ticks are ordered by timestamp, then price: on a timestamp tie, the lowest price opens a bar and the
highest closes it. Bars are partially aggregated before the shuffle, and each asset has at most one
bar per period. Per-asset window partitions are therefore bounded by time range, not tick volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    add_micros,
)
from tickloom.functions.prices import log_ratio
from tickloom.operators.ticks import filter_positive_ticks

# Intermediate bar state. It keeps the first and last tick timestamps so that bars can be merged.
BAR_STATE_SCHEMA = (
    "name string, bar_start timestamp_ntz, first struct<ts:timestamp_ntz,price:double>, "
    "high_price double, low_price double, last struct<ts:timestamp_ntz,price:double>, ticks bigint"
)
BAR_SCHEMA = (
    "name string, bar_start timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, ticks bigint"
)


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a group of ticks to a mergeable bar."""
    tick = struct("ts", "price")
    return [
        F.min(tick).alias("first"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick).alias("last"),
        count("*").alias("ticks"),
    ]


def build_bars(ticks: DataFrame, period: int) -> DataFrame:
    """Aggregate ticks with a positive price into one mergeable bar per asset and period."""
    start = floor_time(col("ts"), period).alias("bar_start")
    return filter_positive_ticks(ticks).groupBy("name", start).agg(*bar_aggregates())


def merge_bars(bars: DataFrame, period: int | None = None) -> DataFrame:
    """Merge bars with the same asset and start, or resample to a longer ``period`` if given.

    The input bars must be built from disjoint sets of ticks.
    """
    start = col("bar_start") if period is None else floor_time(col("bar_start"), period)
    return bars.groupBy("name", start.alias("bar_start")).agg(
        F.min("first").alias("first"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("last").alias("last"),
        F.sum("ticks").alias("ticks"),
    )


def ohlc_columns() -> list[Column | str]:
    """Return the open, high, low, close and tick count columns of a mergeable bar."""
    return [
        col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last.price").alias("close_price"),
        "ticks",
    ]


def format_bars(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Project mergeable bars to the OHLC output schema, followed by ``extra_cols``."""
    return bars.select("name", "bar_start", *ohlc_columns(), *extra_cols)


def build_multi_resolution_bars(ticks: DataFrame) -> DataFrame:
    """Build minute, hour and day bars. Each rolls up the previous level, so ticks are read once."""

    def with_resolution(bars: DataFrame, resolution: str) -> DataFrame:
        label = lit(resolution).alias("resolution")
        return bars.select("name", label, "bar_start", *ohlc_columns())

    minute_bars = build_bars(ticks, MINUTE)
    hour_bars = merge_bars(minute_bars, HOUR)
    return (
        with_resolution(minute_bars, "minute")
        .unionByName(with_resolution(hour_bars, "hour"))
        .unionByName(with_resolution(merge_bars(hour_bars, DAY), "day"))
    )


def get_close_prices(ticks: DataFrame, period: int) -> DataFrame:
    """Return the last positive price as ``close_price`` for each asset and ``bar_start``."""
    return format_bars(build_bars(ticks, period)).select(
        "name", "bar_start", "close_price"
    )


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute ``log_return`` per asset and hour, if that hour and the previous one have a close."""
    window = Window.partitionBy("name").orderBy("bar_start")
    is_consecutive = lag("bar_start").over(window) == add_micros(
        col("bar_start"), -HOUR
    )
    return (
        get_close_prices(ticks, HOUR)
        .withColumn(
            "previous_close", when(is_consecutive, lag("close_price").over(window))
        )
        .filter(col("previous_close").isNotNull())
        .select(
            "name",
            col("bar_start").alias("hour_start"),
            log_ratio(col("close_price"), col("previous_close")).alias("log_return"),
        )
    )


def build_return_histories(returns: DataFrame, min_hours: int = 1) -> DataFrame:
    """Return one row per asset with time-ordered arrays of epoch ``hours`` and ``returns``."""
    point = struct(period_index(col("hour_start"), HOUR).alias("hour"), "log_return")
    return (
        returns.groupBy("name")
        .agg(sort_array(collect_list(point)).alias("points"))
        .filter(size("points") >= min_hours)
        .selectExpr("name", "points.hour AS hours", "points.log_return AS returns")
    )
