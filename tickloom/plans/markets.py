"""Cross-asset correlation and market risk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, market
from tickloom.operators.bars import compute_hourly_returns
from tickloom.operators.similar_days import find_similar_days
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.plans.sql_parts import (
    CLOSE_PRICE_SQL,
    OPEN_PRICE_SQL,
    POSITIVE_TICKS_CTE,
    HOURLY_RETURN_CTES,
)
from tickloom.sources.landed import read_table


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_hourly_returns(read_table(spark, data_dir, "stored_ticks"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day.

    The change is measured from an asset's first price of the day to its last. Ties are broken by
    name.
    """
    return market.rank_daily_movers(read_table(spark, data_dir, "stored_ticks"))


TOP_MOVERS_SQL = f"""
WITH {POSITIVE_TICKS_CTE},
days AS (
    SELECT name, ts::DATE AS tick_date, {CLOSE_PRICE_SQL} / {OPEN_PRICE_SQL} - 1 AS day_change
    FROM ticks GROUP BY ALL)
SELECT tick_date, if(day_change > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY tick_date, direction ORDER BY abs(day_change) DESC, name)
           AS place,
       name, day_change
FROM days WHERE day_change <> 0 QUALIFY place <= 10
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly market index from median returns.

    The base level is 100. The median makes the index robust to a single bad tick or outlier asset.
    Hours with fewer than three assets are excluded.
    """
    return market.build_median_index(_load_hourly_returns(spark, data_dir))


MARKET_INDEX_SQL = f"""
WITH {HOURLY_RETURN_CTES}
SELECT *, 100 * exp(sum(market_return) OVER (ORDER BY hour_start)) AS index_level
FROM (
    SELECT hour_start, count(*) AS assets, count(*) FILTER (log_return > 0) AS advancing,
           count(*) FILTER (log_return < 0) AS declining, median(log_return) AS market_return
    FROM hourly GROUP BY ALL HAVING assets >= 3)
"""


def asset_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's market beta.

    The market return is the hourly median return. ``beta`` is the regression slope over at least 24
    hours, and ``r_squared`` is the fraction of the asset's variance explained by the market.
    """
    return market.compute_betas(_load_hourly_returns(spark, data_dir))


ASSET_BETAS_SQL = f"""
WITH {HOURLY_RETURN_CTES},
hours AS (
    SELECT hour_start, median(log_return) AS market FROM hourly GROUP BY ALL HAVING count(*) >= 3)
SELECT name, count(*) AS hour_count,
       CASE WHEN count(DISTINCT market) = 1 THEN NULL WHEN count(DISTINCT log_return) = 1 THEN 0
            ELSE regr_slope(log_return, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1
            THEN corr(log_return, market) ** 2 END AS r_squared
FROM hourly JOIN hours USING (hour_start) GROUP BY name HAVING hour_count >= 24
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's historical one-hour value at risk (VaR) and expected shortfall at 95%.

    VaR is the smallest loss in the worst 5% of hours, and expected shortfall is the mean loss in
    those hours. Both are negated log returns.
    """
    return market.compute_tail_risk(_load_hourly_returns(spark, data_dir))


VALUE_AT_RISK_SQL = f"""
WITH {HOURLY_RETURN_CTES}
SELECT name, return_count, -list_max(worst) AS value_at_risk, -list_avg(worst) AS expected_shortfall
FROM (
    SELECT name, count(*) AS return_count,
           list_slice(list(log_return ORDER BY log_return), 1, (count(*) + 19) // 20) AS worst
    FROM hourly GROUP BY name HAVING return_count >= 20)
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five most correlated peers by hourly return.

    Each pair is compared only on overlapping hours (at least 24), so stocks and crypto assets can
    be peers despite different trading hours.
    """
    return correlation.find_top_peers(_load_hourly_returns(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into the connected components of the return correlation graph.

    An edge requires a correlation of at least 0.5. Each cluster is labelled with its minimum asset
    name, and an asset with no edges forms a singleton cluster.
    """
    ticks_df = read_table(spark, data_dir, "stored_ticks")
    assets_df = filter_positive_ticks(ticks_df).select("name").distinct()
    return correlation.cluster_by_correlation(
        assets_df, compute_hourly_returns(ticks_df)
    )


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE {HOURLY_RETURN_CTES},
links AS MATERIALIZED (
    SELECT own.name, other.name AS peer FROM hourly own JOIN hourly other USING (hour_start)
    GROUP BY ALL
    HAVING count(*) >= 24 AND corr(own.log_return, other.log_return) >= 0.5
       AND min(own.log_return) < max(own.log_return)
       AND min(other.log_return) < max(other.log_return)),
reached(name, member) AS (
    SELECT DISTINCT name, name FROM ticks
    UNION SELECT reached.name, peer FROM reached JOIN links ON links.name = member)
SELECT name, min(member) AS cluster_name, count(*) AS cluster_size FROM reached GROUP BY name
"""


def correlation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of the correlation graph to summarise market structure.

    Keeps only the pairs needed to connect the assets, maximising total correlation.
    """
    return correlation.build_correlation_forest(_load_hourly_returns(spark, data_dir))


def similar_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each asset-day, across all assets.

    Each day is a vector of 24 hourly returns, compared by cosine similarity so that magnitude does
    not matter. About 98% of the matches are in the exact top five.
    """
    return find_similar_days(_load_hourly_returns(spark, data_dir))
