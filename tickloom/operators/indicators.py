"""Per-asset technical indicators. Only positive prices are used."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    to_utc_date,
    from_micros,
    micros_into_period,
    period_index,
    to_micros,
)
from tickloom.functions.prices import log_ratio
from tickloom.operators.bars import get_close_prices
from tickloom.operators.series import (
    RunningAggregate,
    PartitionedSeries,
    running_max,
    running_min,
    running_sum,
)
from tickloom.operators.ticks import filter_positive_ticks

EMA_SPANS = (12, 26)
RSI_SPAN = 14


def compute_rolling_stats(ticks: DataFrame, span: int = HOUR) -> DataFrame:
    """Compute the asset's count, mean, low and high over the trailing ``span`` at each tick.

    A sliding window frame would re-aggregate every window. Instead, each window is split into the
    head of the tick's fixed period and the tail of the previous one, each a running aggregate.
    """
    ts, is_tail = col("ts"), col("is_tail")
    # Place each tick's tail copy at the end of the last window that includes the tick.
    exploded_ticks = (
        filter_positive_ticks(ticks)
        .withColumn("is_tail", explode(lit([False, True])))
        .select(
            "name",
            "price",
            "is_tail",
            (period_index(ts, span) + is_tail.cast("int")).alias("period"),
            (micros_into_period(ts, span) - is_tail.cast("int")).alias("offset"),
        )
    )

    def build_aggs(
        prefix: str, condition: Column, reverse: bool
    ) -> dict[str, RunningAggregate]:
        price = when(condition, col("price"))
        return {
            f"{prefix}_ticks": running_sum(condition.cast("int"), reverse=reverse),
            f"{prefix}_sum": running_sum(price.otherwise(0.0), reverse=reverse),
            f"{prefix}_low": running_min(price, reverse=reverse),
            f"{prefix}_high": running_max(price, reverse=reverse),
        }

    tick_count = col("head_ticks") + col("tail_ticks")
    return (
        PartitionedSeries(
            exploded_ticks, ["name", "period"], ["offset"], spread_ties=True
        )
        .running(
            **build_aggs("head", ~is_tail, False), **build_aggs("tail", is_tail, True)
        )
        .where(~is_tail)
        .select(
            "name",
            "price",
            from_micros(col("period") * span + col("offset")).alias("ts"),
            tick_count.alias("ticks"),
            ((col("head_sum") + col("tail_sum")) / tick_count).alias("mean_price"),
            least("head_low", "tail_low").alias("low_price"),
            greatest("head_high", "tail_high").alias("high_price"),
        )
    )


def _wilder_average(changes: pd.Series) -> pd.Series:
    """Apply Wilder smoothing, seeded with the first full span's mean. Earlier rows are omitted."""
    seeded = changes.iloc[RSI_SPAN:].copy()
    seeded.iloc[:1] = changes.iloc[1 : RSI_SPAN + 1].mean()
    return seeded.ewm(alpha=1 / RSI_SPAN, adjust=False).mean()


def _add_ema_and_rsi(minutes: pd.DataFrame) -> pd.DataFrame:
    minutes = minutes.sort_values("minute_start", ignore_index=True)
    close = minutes["close_price"]
    for span in EMA_SPANS:
        minutes[f"ema_{span}"] = close.ewm(span=span, adjust=False).mean()
    avg_gain = _wilder_average(close.diff().clip(lower=0))
    avg_abs_change = avg_gain + _wilder_average((-close.diff()).clip(lower=0))
    minutes[f"rsi_{RSI_SPAN}"] = (avg_gain / avg_abs_change * 100).where(
        avg_abs_change > 0, 50.0
    )
    return minutes


def compute_close_indicators(ticks: DataFrame) -> DataFrame:
    """Compute minute closes with their exponential moving averages and relative strength index.

    The recurrences cannot be expressed as window functions, so they run in pandas, on at most
    1,440 closes per asset per day.
    """
    minute_start = to_micros(col("bar_start")).alias("minute_start")
    minute_closes = get_close_prices(ticks, MINUTE).select(
        "name", minute_start, "close_price"
    )
    indicator_fields = [
        *(f"ema_{span} double" for span in EMA_SPANS),
        f"rsi_{RSI_SPAN} double",
    ]
    return (
        minute_closes.groupBy("name")
        .applyInPandas(
            _add_ema_and_rsi,
            ", ".join([minute_closes.schema.toDDL(), *indicator_fields]),
        )
        .withColumn("minute_start", from_micros(col("minute_start")))
    )


def compute_daily_volatility(ticks: DataFrame, period: int = 5 * MINUTE) -> DataFrame:
    """Compute each asset's daily realized volatility from intraday close-to-close log returns."""
    daily_window = Window.partitionBy("name", "tick_date").orderBy("bar_start")
    log_return = log_ratio(col("close_price"), col("previous_close"))
    return (
        get_close_prices(ticks, period)
        .withColumn("tick_date", to_utc_date(col("bar_start")))
        .withColumn("previous_close", lag("close_price").over(daily_window))
        .groupBy("name", "tick_date")
        .agg(
            count("previous_close").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def find_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Find each asset's maximum drawdown, with its peak, trough and recovery timestamps.

    A drawdown episode runs from a tick at the running high through the next tick that reaches it,
    so a single pass finds both the trough and the recovery.
    """
    price, ts = col("price"), col("ts")
    negated_micros = (-to_micros(ts)).alias("earliness")
    with_highs = PartitionedSeries(
        filter_positive_ticks(ticks), ["name"], ["ts", "price"]
    ).running(
        last_touch=running_max(struct(price, ts), exclusive=True),
        first_touch=running_max(struct(price, negated_micros), exclusive=True),
    )
    peak_price = col("last_touch.price")
    trough = struct((price / peak_price - 1).alias("change"), ts)
    episodes = with_highs.groupBy("name", "last_touch", "first_touch").agg(
        F.min(when(price < peak_price, trough)).alias("trough"),
        F.min(when(struct(price, ts) > col("last_touch"), ts)).alias("recovered_ts"),
    )
    episode = struct("trough", "first_touch", "recovered_ts")
    return (
        episodes.groupBy("name")
        .agg(F.min(when(col("trough").isNotNull(), episode)).alias("worst"))
        .select(
            "name",
            coalesce(-col("worst.trough.change"), lit(0.0)).alias("drawdown"),
            from_micros(-col("worst.first_touch.earliness")).alias("peak_ts"),
            col("worst.trough.ts").alias("trough_ts"),
            "worst.recovered_ts",
        )
    )
