"""Tests for timestamp and price column functions."""

import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests import wire_model
from tests.awkward import PRICE_STRINGS
from tests.support import EPOCH, time_at, create_df, collect_rows
from tickloom.functions import clock
from tickloom.functions.prices import coerce_price, log_ratio, row_median


def apply_column_function(spark, data_type, values, column_fn):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(column_fn(col("value"))))]


@given(st.lists(st.datetimes(), min_size=1, max_size=40))
def test_epoch_conversion_round_trips_in_seconds_and_milliseconds(spark, timestamps):
    for unit in (clock.SECOND, clock.MILLISECOND):

        def round_trip(ts, unit=unit):
            return clock.epoch_to_timestamp(clock.timestamp_to_epoch(ts, unit), unit)

        assert (
            apply_column_function(spark, "timestamp_ntz", timestamps, round_trip)
            == timestamps
        )


def test_epoch_to_timestamp_rounds_and_returns_null_for_invalid_values(spark):
    cases = {
        "1700000000.1234567": datetime(2023, 11, 14, 22, 13, 20, 123457),
        "-1.5": datetime(1969, 12, 31, 23, 59, 58, 500000),
        "253402300799.999999": datetime.max,
        "253402300799.9999996": None,
        "-62135596800": datetime.min,
        "-62135596800.000001": None,
        "1700000000123.4": None,
        "soon": None,
    }
    actual = apply_column_function(
        spark,
        "string",
        cases,
        lambda text: clock.epoch_to_timestamp(text, clock.SECOND),
    )
    assert actual == list(cases.values())


def test_millisecond_epochs_preserve_fractional_part(spark):
    def to_epoch_millis(ts):
        return clock.timestamp_to_epoch(ts, clock.MILLISECOND)

    timestamps = [EPOCH + timedelta(microseconds=1_500_001)]
    assert apply_column_function(
        spark, "timestamp_ntz", timestamps, to_epoch_millis
    ) == [Decimal("1500.001")]


def test_timestamp_floor_and_ceil_handle_pre_epoch_values(spark):
    timestamps = [
        EPOCH - timedelta(microseconds=1),
        time_at(0.123999),
        time_at(hours=2, minutes=30),
    ]
    assert apply_column_function(
        spark, "timestamp_ntz", timestamps, clock.truncate_millis
    ) == [
        EPOCH - timedelta(milliseconds=1),
        time_at(0.123),
        time_at(hours=2, minutes=30),
    ]
    rounded_up = apply_column_function(
        spark, "timestamp_ntz", timestamps, lambda ts: clock.ceil_time(ts, clock.MINUTE)
    )
    assert rounded_up == [EPOCH, time_at(60), time_at(hours=2, minutes=30)]


def test_format_timestamp_preserves_hour_in_session_timezone_dst_gap(spark):
    def format_ts(ts):
        return clock.format_timestamp(ts, "yyyy-MM-dd, HH:mm:ss")

    timestamps = [time_at(59.9, hours=2), None]
    assert apply_column_function(spark, "timestamp_ntz", timestamps, format_ts) == [
        "2024-03-10, 02:00:59",
        None,
    ]


def test_timestamp_literals_are_utc(spark):
    tz_aware = datetime(2024, 3, 10, 2, tzinfo=timezone(timedelta(hours=2)))
    literals = spark.range(1).select(
        clock.timestamp_literal(time_at()), clock.timestamp_literal(tz_aware).alias("b")
    )
    assert collect_rows(literals) == [(time_at(), time_at())]


@given(st.lists(st.text(" +-.019eEdx\n\t", max_size=6), max_size=60))
def test_coerce_price_accepts_only_finite_ascii_decimals(spark, raw_prices):
    raw_prices = [*PRICE_STRINGS, *raw_prices]
    actual = apply_column_function(spark, "string", raw_prices, coerce_price)
    assert list(map(repr, actual)) == [
        repr(wire_model.parse_price(text)) for text in raw_prices
    ]


def test_log_ratio_stays_finite_when_the_ratio_overflows(spark):
    actual = apply_column_function(
        spark, "double", [1e300, 2e-300], lambda price: log_ratio(price, lit(1e-300))
    )
    assert actual == pytest.approx([600 * math.log(10), math.log(2)])


def test_median_ignores_nulls(spark):
    rows = [(3.0, 1.0, 2.0), (3.0, None, 2.0), (None, None, 5.0), (None, None, None)]
    df = create_df(spark, "a double, b double, c double", rows)
    medians = df.select(row_median(*map(col, "abc")))
    assert collect_rows(medians) == [(2.0,), (2.5,), (5.0,), (None,)]
