"""Approximate per-asset price statistics from fixed-size sketches that merge before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tickloom.functions.clock import to_utc_date
from tickloom.operators.ticks import filter_finite_ticks, filter_positive_ticks

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the day's tick count.
QUANTILE_ACCURACY = 500

# 2 ** 13 registers: 4 KB per sketch at most, with a standard error of about 1.2%.
SKETCH_BITS = 13


def _group_by_asset_day(ticks: DataFrame) -> GroupedData:
    return ticks.groupBy("name", to_utc_date(col("ts")).alias("tick_date"))


def estimate_daily_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the quantiles of each asset's positive prices per day."""
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return _group_by_asset_day(filter_positive_ticks(ticks)).agg(
        count("*").alias("ticks"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def build_daily_price_sketches(ticks: DataFrame) -> DataFrame:
    """Count finite ticks and build a HyperLogLog sketch of their prices per asset and day."""
    # hll_sketch_agg does not support doubles, so pass their 64-bit hashes instead.
    sketch = hll_sketch_agg(xxhash64("price"), SKETCH_BITS)
    grouped = _group_by_asset_day(filter_finite_ticks(ticks))
    return grouped.agg(count("*").alias("ticks"), sketch.alias("sketch"))


def estimate_cumulative_cardinality(sketches: DataFrame) -> DataFrame:
    """Compute daily and cumulative tick counts and distinct-price estimates from daily sketches."""
    cumulative_window = Window.partitionBy("name").orderBy("tick_date")
    return sketches.select(
        "name",
        "tick_date",
        "ticks",
        F.sum("ticks").over(cumulative_window).alias("ticks_to_date"),
        hll_sketch_estimate("sketch").alias("prices"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "prices_to_date"
        ),
    )
