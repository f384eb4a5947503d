"""Market-wide statistics and per-asset risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    row_number,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.clock import DAY, to_utc_date
from tickloom.operators.bars import build_bars
from tickloom.operators.joins import lookup_join
from tickloom.operators.series import PartitionedSeries, position, running_sum
from tickloom.workspace import materialize

MIN_MARKET_ASSETS = 3
MIN_BETA_HOURS = 24
INDEX_BASE = 100


def rank_daily_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by the change from first to last positive price."""
    change = col("day_change")
    rank_window = Window.partitionBy("tick_date", "direction").orderBy(
        F.abs(change).desc(), "name"
    )
    return (
        build_bars(ticks, DAY)
        .withColumn("tick_date", to_utc_date(col("bar_start")))
        .withColumn("day_change", col("last.price") / col("first.price") - 1)
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("tick_date", "direction", col("place").cast("bigint"), "name", change)
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the exact median return and advance/decline counts for each hour with enough assets.

    The median is derived from ranks in a sliced series, because Spark's built-in median would hold
    all of an hour's returns in memory. ``returns`` is read more than once.
    """
    log_return = col("log_return")
    ranked = PartitionedSeries(returns, ["hour_start"], ["log_return", "name"]).running(
        from_bottom=position(), from_top=position(reverse=True)
    )
    is_median_row = F.abs(col("from_bottom") - col("from_top")) <= 1
    return (
        ranked.groupBy("hour_start")
        .agg(
            count("*").alias("assets"),
            count_if(log_return > 0).alias("advancing"),
            count_if(log_return < 0).alias("declining"),
            avg(when(is_median_row, log_return)).alias("market_return"),
        )
        .filter(col("assets") >= MIN_MARKET_ASSETS)
    )


def build_median_index(returns: DataFrame) -> DataFrame:
    """Build an hourly index by compounding the median return, which is robust to a bad tick."""
    market_returns = materialize(
        compute_market_returns(materialize(returns, "returns")), "market-returns"
    )
    cumulative_return = running_sum(col("market_return"))
    compounded = PartitionedSeries(market_returns, [], ["hour_start"]).running(
        total=cumulative_return
    )
    return compounded.select(
        *market_returns.columns, (INDEX_BASE * exp("total")).alias("index_level")
    )


def compute_betas(returns: DataFrame) -> DataFrame:
    """Compute the beta and R-squared of each asset's returns against the market's.

    A constant series is detected by its min and max, since its computed variance may be nonzero.
    """
    returns = materialize(returns, "returns")
    market_returns = compute_market_returns(returns).select(
        "hour_start", "market_return"
    )
    asset = col("log_return")
    market = col("market_return")
    asset_varies = F.min(asset) < F.max(asset)
    market_varies = F.min(market) < F.max(market)
    slope = try_divide(covar_pop(asset, market), var_pop(market))
    reverse_slope = try_divide(covar_pop(asset, market), var_pop(asset))
    return (
        lookup_join(returns, market_returns, ["hour_start"])
        .groupBy("name")
        .agg(
            count("*").alias("hour_count"),
            when(market_varies, when(asset_varies, slope).otherwise(0.0)).alias("beta"),
            when(market_varies & asset_varies, slope * reverse_slope).alias(
                "r_squared"
            ),
        )
        .filter(col("hour_count") >= MIN_BETA_HOURS)
    )


def compute_tail_risk(returns: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute per-asset historical VaR and expected shortfall for the ``1 / tail_divisor`` tail."""
    asset_window = Window.partitionBy("name")
    return_count = col("return_count")
    rank = col("rank")
    return (
        returns.withColumn(
            "rank", row_number().over(asset_window.orderBy("log_return"))
        )
        .withColumn("return_count", count("*").over(asset_window))
        .filter(
            (return_count >= tail_divisor) & (rank <= ceil(return_count / tail_divisor))
        )
        .groupBy("name", return_count)
        .agg(
            (0.0 - F.max("log_return")).alias("value_at_risk"),
            (0.0 - avg("log_return")).alias("expected_shortfall"),
        )
    )
