"""Jobs that compute per-asset quotes, bars and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import HOUR
from tickloom.operators import backtest, bars, indicators, moves, quotes
from tickloom.operators.tick_quality import remove_spikes
from tickloom.operators.ticks import find_most_active_asset, filter_positive_ticks
from tickloom.plans.run import raw_frames
from tickloom.plans.sql_parts import (
    BAR_COLUMNS_SQL,
    CLOSE_PRICE_SQL,
    OPEN_PRICE_SQL,
    POSITIVE_TICKS_CTE,
    SPIKE_CTES,
    explode_trades_sql,
)
from tickloom.sources.landed import read_table


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest price and 24-hour change.

    The lookback is relative to the asset's own last tick, so a closed market still shows a change.
    """
    return quotes.build_quote_board(read_table(spark, data_dir, "stored_ticks"))


LATEST_PRICES_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
aged AS (SELECT *, ts <= max(ts) OVER (PARTITION BY name) - INTERVAL 24 HOUR AS is_old FROM ticks)
SELECT *, price / day_ago_price - 1 AS day_change
FROM (
    SELECT name, {CLOSE_PRICE_SQL} AS price, max(ts) AS ts,
           {CLOSE_PRICE_SQL} FILTER (is_old) AS day_ago_price
    FROM aged GROUP BY name)
"""


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC bars per asset at minute, hour and day resolution.

    Periods without ticks have no bar. Bad ticks are kept; :func:`clean_hourly_bars` removes them.
    """
    return bars.build_multi_resolution_bars(read_table(spark, data_dir, "stored_ticks"))


OHLC_BARS_SQL = f"""
WITH {POSITIVE_TICKS_CTE}
SELECT name, resolution, date_trunc(resolution, ts) AS bar_start, {BAR_COLUMNS_SQL}
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM ticks) GROUP BY ALL
"""


def clean_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars with spikes removed, so bad ticks do not distort the high, low or close.

    Spikes are detected by comparing neighbouring ticks, including across hour boundaries.
    """
    ticks_df = remove_spikes(read_table(spark, data_dir, "stored_ticks"))
    return bars.format_bars(bars.build_bars(ticks_df, HOUR))


CLEAN_HOURLY_BARS_SQL = f"""
WITH {SPIKE_CTES}
SELECT name, date_trunc('hour', ts) AS bar_start, {BAR_COLUMNS_SQL}
FROM ticks ANTI JOIN spikes USING (name, price, ts) WHERE price > 0 GROUP BY ALL
"""


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to a one-minute grid, forward-filling for up to an hour.

    A common grid aligns assets for comparison. There is no look-ahead, and gaps are left unfilled
    beyond one hour to avoid stale prices.
    """
    return quotes.resample(read_table(spark, data_dir, "stored_ticks"))


PRICE_GRID_SQL = f"""
WITH {POSITIVE_TICKS_CTE}
SELECT name, grid_ts, arg_max(price, (ts, price)) AS price, max(ts) AS tick_ts
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(61))) AS grid_ts FROM ticks)
WHERE grid_ts >= ts AND grid_ts < ts + INTERVAL 1 HOUR GROUP BY ALL
"""


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's hourly time-weighted average price (TWAP).

    An unweighted mean would be biased towards bursts of ticks. A price is carried forward for at
    most an hour, and ``held_micros`` gives the duration covered within each hour.
    """
    return quotes.compute_twap(read_table(spark, data_dir, "stored_ticks"))


TIME_WEIGHTED_PRICES_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
holds AS (
    SELECT *, least(lead(ts) OVER history, ts + INTERVAL 1 HOUR) AS ends
    FROM ticks WINDOW history AS (PARTITION BY name ORDER BY ts, price)),
parts AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(ts, hour_start)) AS held
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM holds))
SELECT name, hour_start, sum(held)::BIGINT AS held_micros,
       sum(price * held) / sum(held) AS mean_price
FROM parts WHERE held > 0 GROUP BY ALL
"""


def trade_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volume and volume-weighted average price (VWAP) per minute.

    Reads raw frames because the tick table does not store volume. Trades must have a positive price
    and an integer share count within a plausible range.
    """
    return quotes.compute_vwap(raw_frames(spark, data_dir))


TRADE_VWAP_SQL = f"""
WITH frames AS (SELECT DISTINCT * FROM raw_frames WHERE feed = 'stock'),
sized AS (
    SELECT *, try_cast(trade ->> '$.volume' AS BIGINT) AS shares FROM ({explode_trades_sql('frames', 'frame')})
    WHERE price > 0 AND json_type(trade, '$.volume') = 'UBIGINT')
SELECT name, date_trunc('minute', received_at) AS minute_start, count(*) AS trades,
       sum(shares)::BIGINT AS volume, sum(price * shares) / sum(shares) AS vwap
FROM sized WHERE shares BETWEEN 1 AND 1000000000 GROUP BY ALL
"""


def cross_rates(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Reprice ticks in units of ``base``, by default the asset with the most positive-price ticks.

    A tick is dropped unless the base asset has a price within the preceding minute, since a stale
    base price would give a misleading rate.
    """
    ticks_df = read_table(spark, data_dir, "stored_ticks")
    return quotes.reprice(
        ticks_df,
        (
            find_most_active_asset(filter_positive_ticks(ticks_df))
            if base is None
            else base
        ),
    )


CROSS_RATES_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
leader AS (SELECT name FROM ticks GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
base AS (SELECT ts AS base_ts, max(price) AS unit FROM ticks JOIN leader USING (name) GROUP BY ts)
SELECT name, price, ts, base_ts, price / unit AS rate
FROM (SELECT * FROM ticks ANTI JOIN leader USING (name)) ASOF JOIN base ON ts >= base_ts
WHERE ts <= base_ts + INTERVAL 60 SECOND
"""


def downsample_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each asset's ticks for charting, preserving peaks and troughs.

    An asset's history is split into 200 equal time buckets. Each keeps at most four ticks: the
    first, last, lowest and highest.
    """
    return quotes.downsample_for_chart(read_table(spark, data_dir, "stored_ticks"))


CHART_POINTS_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
elapsed AS (
    SELECT *, epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY name) AS micros FROM ticks),
slotted AS (
    SELECT name, price, ts,
           (200 * micros::HUGEINT // (max(micros) OVER (PARTITION BY name) + 1))::BIGINT AS slot
    FROM elapsed)
SELECT DISTINCT * FROM slotted
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY name, slot ORDER BY ts, price),
    row_number() OVER (PARTITION BY name, slot ORDER BY ts DESC, price DESC),
    row_number() OVER (PARTITION BY name, slot ORDER BY price, ts),
    row_number() OVER (PARTITION BY name, slot ORDER BY price DESC, ts))
"""


def trailing_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its asset's mean, low and high over a trailing one-hour window.

    Ticks with the same timestamp share a window frame and get the same values. A tick exactly one
    hour older is outside the window.
    """
    return indicators.compute_rolling_stats(read_table(spark, data_dir, "stored_ticks"))


TRAILING_PRICE_STATS_SQL = f"""
WITH {POSITIVE_TICKS_CTE}
SELECT name, price, ts, count(*) OVER recent AS ticks, avg(price) OVER recent AS mean_price,
       min(price) OVER recent AS low_price, max(price) OVER recent AS high_price
FROM ticks
WINDOW recent AS (PARTITION BY name ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
"""


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and the relative strength index (RSI) per asset.

    The EMAs span 12 and 26 one-minute closes. The RSI uses Wilder's smoothing over 14 periods and
    starts at the 15th close. Minutes without ticks are skipped.
    """
    return indicators.compute_close_indicators(
        read_table(spark, data_dir, "stored_ticks")
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily realised volatility from five-minute returns.

    Five-minute closes reduce tick-level noise. The result is not annualised and excludes overnight
    returns.
    """
    return indicators.compute_daily_volatility(
        read_table(spark, data_dir, "stored_ticks")
    )


REALIZED_VOLATILITY_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
closes AS (
    SELECT name, ts::DATE AS tick_date, time_bucket(INTERVAL 5 MINUTE, ts) AS period,
           {CLOSE_PRICE_SQL} AS price
    FROM ticks GROUP BY ALL),
changes AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY name, tick_date ORDER BY period)) AS change
    FROM closes)
SELECT name, tick_date, count(change) AS return_count, sqrt(sum(change * change)) AS volatility
FROM changes GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery timestamp.

    Drawdown is a fraction of the peak price. An asset that never fell has a drawdown of 0 and null
    timestamps; one that has not regained its peak has a null ``recovered_ts``.
    """
    return indicators.find_max_drawdowns(read_table(spark, data_dir, "stored_ticks"))


MAX_DRAWDOWN_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
numbered AS (
    SELECT *, row_number() OVER history AS place, max(price) OVER history AS high
    FROM ticks WINDOW history AS (PARTITION BY name ORDER BY ts, price)),
troughs AS (
    SELECT *, 1 - price / high AS drawdown FROM numbered
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY drawdown DESC, place) = 1)
SELECT trough.name, drawdown, min(tick.ts) AS peak_ts,
       if(drawdown > 0, trough.ts, NULL) AS trough_ts,
       min(tick.ts) FILTER (tick.place > trough.place) AS recovered_ts
FROM troughs trough LEFT JOIN numbered tick
    ON tick.name = trough.name AND tick.price >= trough.high AND drawdown > 0
GROUP BY trough.name, drawdown, trough.ts
"""


def significant_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's ticks that move at least 1% from the last retained tick.

    Comparing with the last retained tick rather than the previous tick also detects gradual drift.
    ``skipped`` counts the ticks dropped in between.
    """
    return moves.find_significant_moves(read_table(spark, data_dir, "stored_ticks"))


def trading_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy on each asset's stored history and return the trades.

    Buys when a five-minute close exceeds the previous 20 closes and sells when one falls below the
    previous 10. Orders are filled at the next tick. Open positions have null exit columns.
    """
    return backtest.backtest_breakout(read_table(spark, data_dir, "stored_ticks"))


TRADING_RULE_BACKTEST_SQL = f"""
WITH RECURSIVE {POSITIVE_TICKS_CTE},
bars AS (
    SELECT name, min(ts) AS first_ts, {OPEN_PRICE_SQL} AS open, {CLOSE_PRICE_SQL} AS close
    FROM ticks GROUP BY name, time_bucket(INTERVAL 5 MINUTE, ts)),
signals AS MATERIALIZED (
    SELECT name, row_number() OVER history AS n,
           close > max(close) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS rises,
           close < min(close) OVER (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS falls,
           lead(first_ts) OVER history AS ts, lead(open) OVER history AS price
    FROM bars WINDOW history AS (PARTITION BY name ORDER BY first_ts)),
steps AS (
    SELECT DISTINCT name, 20::BIGINT AS n, 0::BIGINT AS step FROM signals
    UNION ALL
    SELECT name, min(signals.n), step + 1 FROM steps JOIN signals USING (name)
    WHERE signals.n > steps.n AND if(step % 2 = 0, rises, falls) AND ts IS NOT NULL
    GROUP BY name, step)
SELECT name, (step + 1) // 2 AS trade_no, ts AS entry_ts, price AS entry_price,
       lead(ts) OVER fills AS exit_ts, lead(price) OVER fills AS exit_price,
       exit_price / price - 1 AS trade_return
FROM steps JOIN signals USING (name, n) WINDOW fills AS (PARTITION BY name ORDER BY step)
QUALIFY step % 2 = 1
"""
