"""Backtest a trading strategy on historical ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit, row_number, when

from tickloom.functions.clock import MINUTE
from tickloom.operators.bars import build_bars


def backtest_breakout(
    ticks: DataFrame,
    period: int = 5 * MINUTE,
    entry_lookback: int = 20,
    exit_lookback: int = 10,
) -> DataFrame:
    """Return the trades from buying above the highest recent close and selling below the lowest.

    Signals are filled at the first tick after their bar to avoid look-ahead bias. Entry and exit
    signals are mutually exclusive, so the position follows from the last signal without a loop.
    Ticks are aggregated into bars first, so the row count per asset is bounded by the time range.
    """
    window = Window.partitionBy("name").orderBy("bar_start")
    close, is_buy = col("last.price"), col("buys")
    high = F.max(close).over(window.rowsBetween(-entry_lookback, -1))
    low = F.min(close).over(window.rowsBetween(-exit_lookback, -1))
    has_full_lookback = row_number().over(window) > entry_lookback
    signal = when(has_full_lookback & (close > high), True).when(close < low, False)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    in_position = coalesce(
        last(is_buy, ignorenulls=True).over(preceding_window), lit(False)
    )
    return (
        build_bars(ticks, period)
        .withColumns({"buys": signal, "fill": lead("first").over(window)})
        .withColumn("holds", in_position)
        .filter((is_buy != col("holds")) & col("fill").isNotNull())
        .withColumn("sale", lead("fill").over(window))
        .filter(is_buy)
        .select(
            "name",
            row_number().over(window).cast("bigint").alias("trade_no"),
            col("fill.ts").alias("entry_ts"),
            col("fill.price").alias("entry_price"),
            col("sale.ts").alias("exit_ts"),
            col("sale.price").alias("exit_price"),
            (col("sale.price") / col("fill.price") - 1).alias("trade_return"),
        )
    )
