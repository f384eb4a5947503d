"""Data quality checks for the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.upkeep import write_price_sketches
from tickloom.operators import sketches, tick_quality
from tickloom.plans.run import RunWorkspace
from tickloom.plans.sql_parts import FINITE_TICKS_CTE, SPIKE_CTES
from tickloom.sources.landed import read_table


def conflicting_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which an asset has multiple prices.

    Price is part of the key, so the table keeps them all and readers must resolve the conflict.
    """
    return tick_quality.find_conflicts(read_table(spark, data_dir, "stored_ticks"))


CONFLICTING_TICKS_SQL = f"""
WITH {FINITE_TICKS_CTE}
SELECT name, ts, count(DISTINCT price) AS prices, min(price) AS low_price, max(price) AS high_price
FROM ticks GROUP BY ALL HAVING prices > 1
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate by more than 10% from the median of the ten surrounding ticks.

    The median is used because it is robust to the outliers being detected. Ticks with fewer than
    four neighbours are skipped.
    """
    return tick_quality.find_spikes(read_table(spark, data_dir, "stored_ticks"))


PRICE_SPIKES_SQL = f"WITH {SPIKE_CTES} SELECT * FROM spikes"


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split an asset's history and map each to the most common spelling.

    Names are matched exactly, so queries for the common spelling miss ticks stored under a variant.
    """
    return tick_quality.find_name_variants(read_table(spark, data_dir, "stored_ticks"))


NAME_VARIANTS_SQL = """
SELECT *, first(name) OVER alike AS usual_name, first(ticks) OVER alike AS usual_ticks
FROM (SELECT name, count(*) AS ticks, max(ts) AS last_ts FROM stored_ticks GROUP BY name)
WINDOW alike AS (PARTITION BY lower(nfc_normalize(trim(name))) ORDER BY ticks DESC, name)
QUALIFY name <> usual_name
"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five ticks where an asset's price is unchanged for 30 minutes or more.

    Such a feed appears healthy but may have lost its upstream source.
    """
    return tick_quality.find_stale_runs(read_table(spark, data_dir, "stored_ticks"))


STALE_PRICE_RUNS_SQL = f"""
WITH {FINITE_TICKS_CTE},
numbered AS (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY ts, price)
            - rank() OVER (PARTITION BY name, price ORDER BY ts) AS run
    FROM ticks)
SELECT name, min(ts) AS started_at, max(ts) AS ended_at, price, count(*) AS ticks
FROM numbered GROUP BY name, price, run
HAVING count(*) >= 5 AND ended_at >= started_at + INTERVAL 30 MINUTE
"""


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes with no ticks for any asset.

    A gap in one asset is normal, but a table-wide gap suggests that a feed or consumer stopped.
    """
    return tick_quality.find_outages(read_table(spark, data_dir, "stored_ticks"))


INGEST_OUTAGES_SQL = """
SELECT lag(ts) OVER (ORDER BY ts) AS silent_from, ts AS silent_until,
       epoch_us(ts) - epoch_us(silent_from) AS silent_micros
FROM (SELECT DISTINCT ts FROM stored_ticks) QUALIFY silent_micros > 600e6
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles for each asset.

    The 5th, 50th and 95th percentiles are observed prices with a rank error of at most 1%.
    """
    return sketches.estimate_daily_quantiles(
        read_table(spark, data_dir, "stored_ticks")
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per asset and day, and return the derived tick and distinct price counts.

    Sketches are mergeable, so cumulative distinct counts do not need to rescan old ticks. Tick
    counts are exact, and distinct price counts are typically within 2%.
    """
    ticks = read_table(spark, data_dir, "stored_ticks")
    daily_sketches = write_price_sketches(
        ticks, RunWorkspace.begin(spark, "sketches").output
    )
    return sketches.estimate_cumulative_cardinality(daily_sketches)
