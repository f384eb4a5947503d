"""Quotes, resampling, averages and chart data from irregular ticks. Uses only positive prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_multiply,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    from_micros,
    micros_between,
    integer_divide,
    add_micros,
    to_micros,
)
from tickloom.operators.frames import frame_trades
from tickloom.operators.joins import as_of_join, lookup_join
from tickloom.operators.series import PartitionedSeries, lead_value
from tickloom.operators.ticks import filter_positive_ticks, parse_tick_prices
from tickloom.schemas import TICK_KEY

MAX_VOLUME = 1_000_000_000


def build_quote_board(ticks: DataFrame, lookback: int = DAY) -> DataFrame:
    """Return each asset's latest price and its change since ``lookback`` before that tick."""
    ticks = filter_positive_ticks(ticks)
    cutoffs = ticks.groupBy("name").agg(
        add_micros(F.max("ts"), -lookback).alias("cutoff")
    )
    tick = struct("ts", "price")
    return (
        lookup_join(ticks, cutoffs, ["name"])
        .groupBy("name")
        .agg(
            F.max(tick).alias("now"),
            F.max(when(col("ts") <= col("cutoff"), tick)).alias("earlier"),
        )
        .select(
            "name",
            "now.price",
            "now.ts",
            col("earlier.price").alias("day_ago_price"),
            (col("now.price") / col("earlier.price") - 1).alias("day_change"),
        )
    )


def resample(ticks: DataFrame, step: int = MINUTE, max_age: int = HOUR) -> DataFrame:
    """Forward-fill prices onto a regular time grid while they are less than ``max_age`` old."""
    tick_micros = to_micros(col("tick.ts"))
    replaced_at = lead("first_point").over(
        Window.partitionBy("name").orderBy("first_point")
    )
    return (
        filter_positive_ticks(ticks)
        .groupBy("name", to_micros(ceil_time(col("ts"), step)).alias("first_point"))
        .agg(F.max(struct("ts", "price")).alias("tick"))
        .withColumn("valid_through", least(replaced_at, tick_micros + max_age) - 1)
        .filter("first_point <= valid_through")
        .withColumn(
            "point", explode(sequence("first_point", "valid_through", lit(step)))
        )
        .select(
            "name",
            from_micros(col("point")).alias("grid_ts"),
            "tick.price",
            col("tick.ts").alias("tick_ts"),
        )
    )


def compute_twap(ticks: DataFrame, max_hold: int = HOUR) -> DataFrame:
    """Compute each asset's hourly time-weighted average price (TWAP).

    A price stays in effect until the next tick, for at most ``max_hold``.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    prices = filter_positive_ticks(ticks).select(
        "name", "price", to_micros(col("ts")).alias("start")
    )
    hours = sequence(start - pmod(start, HOUR), end - 1, lit(HOUR))
    duration = least(end, hour + HOUR) - greatest(start, hour)
    return (
        PartitionedSeries(prices, ["name"], ["start", "price"])
        .running(replaced=lead_value(start))
        .withColumn("end", least("replaced", start + max_hold))
        .filter(end > start)
        .withColumn("hour", explode(hours))
        .groupBy("name", "hour")
        .agg(
            F.sum(duration).alias("held_micros"),
            (F.sum(col("price") * (duration / HOUR)) / (F.sum(duration) / HOUR)).alias(
                "mean_price"
            ),
        )
        .select(
            "name", from_micros(hour).alias("hour_start"), "held_micros", "mean_price"
        )
    )


def compute_vwap(frames: DataFrame) -> DataFrame:
    """Compute trade count, volume and VWAP per stock and minute from deduplicated frames."""
    price, volume = col("price"), col("volume")
    return (
        parse_tick_prices(frame_trades(frames.distinct()))
        .filter((price > 0) & volume.between(1, MAX_VOLUME))
        .groupBy("name", floor_time(col("received_at"), MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("trades"),
            F.sum(volume).alias("volume"),
            (F.sum(price * volume) / F.sum(volume)).alias("vwap"),
        )
    )


def reprice(ticks: DataFrame, base: str | None, max_age: int = MINUTE) -> DataFrame:
    """Convert other assets' ticks to units of ``base``, if its price is at most ``max_age`` old."""
    ticks = filter_positive_ticks(ticks)
    is_base = col("name") == lit(base)
    base_prices = ticks.filter(is_base).selectExpr(
        "ts AS base_ts", "price AS base_price"
    )
    return (
        as_of_join(ticks.filter(~is_base), base_prices, [], "ts", "base_ts")
        .filter(micros_between(col("base_ts"), col("ts")) <= max_age)
        .select(*TICK_KEY, "base_ts", (col("price") / col("base_price")).alias("rate"))
    )


def downsample_for_chart(ticks: DataFrame, num_slots: int = 200) -> DataFrame:
    """Keep each asset's first, last, lowest and highest tick per equal-width time slot.

    With one slot per pixel column, these render the same line chart as the full data (Jugel et
    al., "M4: A Visualization-Oriented Time Series Data Aggregation", 2014).
    """
    ticks = filter_positive_ticks(ticks)
    time_ranges = ticks.groupBy("name").agg(
        F.min("ts").alias("first_ts"),
        (micros_between(F.min("ts"), F.max("ts")) + 1).alias("span"),
    )
    elapsed = micros_between(col("first_ts"), col("ts"))
    span = col("span")
    # Decimals are slower, so use them only on 64-bit overflow (histories of many centuries).
    slot = coalesce(
        integer_divide(try_multiply(elapsed, lit(num_slots)), span),
        integer_divide(elapsed.cast("decimal(20,0)") * num_slots, span),
    )
    tick = struct("ts", "price")
    m4_points = array(
        F.min(tick),
        F.max(tick),
        min_by(tick, struct("price", "ts")),
        min_by(tick, struct(-col("price"), "ts")),
    )
    return (
        lookup_join(ticks, time_ranges, ["name"])
        .groupBy("name", slot.alias("slot"))
        .agg(m4_points.alias("roles"))
        .select("name", "slot", inline(array_distinct("roles")))
        .select(*TICK_KEY, "slot")
    )
