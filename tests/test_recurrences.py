"""Tests that compare jobs not expressible in SQL with sequential loops over each asset's ticks."""

import math
import random

import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    get_positive_price_series,
    read_table_rows,
)
from tickloom.operators.indicators import compute_close_indicators
from tickloom.operators.moves import find_significant_moves
from tickloom.operators.slicing import SLICE_ROWS_SETTING
from tickloom.plans.pricing import significant_price_moves, smoothed_indicators
from tickloom.schemas import STORED_TICKS_SCHEMA


def sequential_moves(ticks):
    for name, series in get_positive_price_series(ticks).items():
        anchor_price = None
        move_count = 0
        skipped_count = 0
        for ts, price in series:
            if (
                anchor_price is None
                or price >= anchor_price * 1.01
                or price <= anchor_price * 0.99
            ):
                anchor_price, move_count = price, move_count + 1
                yield name, move_count, price, ts, skipped_count
                skipped_count = 0
            else:
                skipped_count += 1


def sequential_indicators(ticks):
    for name, series in get_positive_price_series(ticks).items():
        closes = {ts.replace(second=0, microsecond=0): price for ts, price in series}
        fast_ema = slow_ema = prev_close = next(iter(closes.values()))
        avg_gain = avg_loss = 0.0
        for count, (minute, close) in enumerate(closes.items(), 1):
            fast_ema = fast_ema + (close - fast_ema) * 2 / 13
            slow_ema = slow_ema + (close - slow_ema) * 2 / 27
            gain = max(close - prev_close, 0)
            loss = max(prev_close - close, 0)
            prev_close = close
            if count <= 15:
                avg_gain = avg_gain + gain / 14
                avg_loss = avg_loss + loss / 14
            else:
                avg_gain = avg_gain + (gain - avg_gain) / 14
                avg_loss = avg_loss + (loss - avg_loss) / 14
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else 50.0
            )
            yield name, minute, close, fast_ema, slow_ema, rsi if count >= 15 else None


def test_moves_match_sequential_reference(spark, data_dir):
    expected = sequential_moves(read_table_rows(data_dir, "stored_ticks"))
    assert_same_rows(significant_price_moves(spark, data_dir), expected)


@pytest.mark.parametrize("slice_rows", [2, 17, 150])
def test_moves_match_reference_on_path_dependent_series(spark, configure, slice_rows):
    configure(SLICE_ROWS_SETTING, slice_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(slice_rows)
    price_paths = {
        "drift": lambda step: 100 * 1.0007**step,
        "wave": lambda step: 100 + 1.004 * math.sin(step / 9),
        "frozen": lambda step: 5.0 if step < 390 else 6.0,
        "on the edge": lambda step: rng.choice([100.0, 100 * 1.01, 100 * 0.99, 100.5]),
        "noise": lambda step: 100 * math.exp(rng.gauss(0, 0.004)),
    }
    ticks = [
        (name, price_paths[name](step), time_at(step // 2))
        for name in price_paths
        for step in range(400)
    ]
    assert_same_rows(
        find_significant_moves(create_df(spark, STORED_TICKS_SCHEMA, ticks)),
        sequential_moves(ticks),
    )


def test_moves_handle_duplicates_exceeding_slice_size(spark, configure):
    configure(SLICE_ROWS_SETTING, 3)
    ticks = [
        ("a", 100.0 + step // 20 * 0.6, time_at(step // 20)) for step in range(100)
    ]
    assert_same_rows(
        find_significant_moves(create_df(spark, STORED_TICKS_SCHEMA, ticks)),
        sequential_moves(ticks),
    )


def test_indicators_match_sequential_reference(spark, data_dir):
    expected = sequential_indicators(read_table_rows(data_dir, "stored_ticks"))
    assert_same_rows(smoothed_indicators(spark, data_dir), expected)


def test_indicators_at_rsi_warmup_boundary(spark):
    ticks = [
        (f"{length} closes", 1.0 + step * (length % 2), time_at(minutes=7 * step))
        for length in (1, 14, 15, 16)
        for step in range(length)
    ]
    result = compute_close_indicators(create_df(spark, STORED_TICKS_SCHEMA, ticks))
    assert_same_rows(result, sequential_indicators(ticks))
