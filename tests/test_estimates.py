"""Test that approximate aggregates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import col, floor, lit

from tests import wire_model
from tests.support import (
    EPOCH,
    get_positive_price_series,
    collect_rows,
    read_table_rows,
)
from tickloom.functions.clock import DAY, from_micros
from tickloom.operators.sketches import (
    estimate_cumulative_cardinality,
    build_daily_price_sketches,
    estimate_daily_quantiles,
)
from tickloom.plans.feed_monitoring import approx_feed_latency
from tickloom.plans.tick_monitoring import (
    approx_key_cardinality,
    approx_price_quantiles,
)


def assert_near_rank(values, estimate, quantile, relative_error):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_price_quantiles_within_error_bounds(spark, data_dir):
    daily_prices = defaultdict(list)
    for name, series in get_positive_price_series(
        read_table_rows(data_dir, "stored_ticks")
    ).items():
        for ts, price in series:
            daily_prices[name, ts.date()].append(price)
    result = collect_rows(approx_price_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(daily_prices[key])) for key in daily_prices
    )
    for name, day, _, *estimates in result:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, [0.05, 0.5, 0.95]):
            assert_near_rank(daily_prices[name, day], estimate, quantile, 0.01)


def test_distinct_price_counts_within_error_bounds(spark, data_dir):
    history = defaultdict(list)
    for name, price, ts in read_table_rows(data_dir, "stored_ticks"):
        if math.isfinite(price):
            history[name].append((ts.date(), price))
    result = collect_rows(approx_key_cardinality(spark, data_dir))
    assert sum(row[2] for row in result) == sum(map(len, history.values()))
    for name, day, ticks, ticks_to_date, prices, prices_to_date in result:
        daily_prices = [price for tick_date, price in history[name] if tick_date == day]
        cumulative_prices = [
            price for tick_date, price in history[name] if tick_date <= day
        ]
        assert (ticks, ticks_to_date) == (len(daily_prices), len(cumulative_prices))
        assert math.isclose(prices, len(set(daily_prices)), rel_tol=0.05, abs_tol=2)
        assert math.isclose(
            prices_to_date, len(set(cumulative_prices)), rel_tol=0.05, abs_tol=2
        )


def test_sketches_stay_accurate_for_large_groups(spark):
    ticks = spark.range(600_000).select(
        lit("hot").alias("name"),
        (col("id") * 7919 % 300_000 + 1.0).alias("price"),
        from_micros(floor(col("id") / 300_000) * DAY).alias("ts"),
    )
    for row in estimate_daily_quantiles(ticks).collect():
        assert abs(row["p05"] - 15_000) <= 3_000 and abs(row["p95"] - 285_000) <= 3_000
    for row in estimate_cumulative_cardinality(
        build_daily_price_sketches(ticks)
    ).collect():
        assert math.isclose(row["prices_to_date"], 300_000, rel_tol=0.05)


def test_feed_latency_within_error_bounds(spark, data_dir):
    hourly_latencies = defaultdict(list)
    for _, feed, text, received_at in read_table_rows(data_dir, "raw_frames"):
        payload = wire_model.json_object(text) or {}
        trades = (
            payload.get("trades")
            if (feed, payload.get("type")) == ("stock", "trade")
            else []
        )
        for trade in trades or []:
            is_trade = isinstance(trade, dict) and isinstance(trade.get("symbol"), str)
            event_time_ms = trade.get("time") if is_trade else None
            if (
                isinstance(event_time_ms, Decimal)
                and event_time_ms.as_tuple().exponent == 0
                and event_time_ms < 253e12
            ):
                hour = received_at.replace(minute=0, second=0, microsecond=0)
                hourly_latencies[hour].append(
                    (received_at - EPOCH) // timedelta(milliseconds=1)
                    - int(event_time_ms)
                )
    result = collect_rows(approx_feed_latency(spark, data_dir))
    expected = [
        (hour, len(latencies), max(latencies))
        for hour, latencies in hourly_latencies.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    for hour, _, _, median, p99 in result:
        assert_near_rank(hourly_latencies[hour], median, 0.5, 0.005)
        assert_near_rank(hourly_latencies[hour], p99, 0.99, 0.005)
