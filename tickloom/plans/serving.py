"""User-facing queries on the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import reads
from tickloom.operators.ticks import find_most_active_asset
from tickloom.plans.sql_parts import FINITE_TICKS_CTE, POSITIVE_TICKS_CTE
from tickloom.sources.landed import read_table

_IN_RANGE = """ticks.name = request.name
    AND NOT isnan(coalesce(min_price, 0)) AND NOT isnan(coalesce(max_price, 0))
    AND price BETWEEN coalesce(min_price, '-inf') AND coalesce(max_price, 'inf')"""


def _read_requests_and_ticks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "read_requests"), read_table(
        spark, data_dir, "stored_ticks"
    )


def asset_ticks_by_price(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return one asset's ticks, numbered by price and then time.

    Defaults to the most active asset. The ordering matches the table's key, so the file layout is
    optimized for this query.
    """
    ticks = read_table(spark, data_dir, "stored_ticks")
    return reads.read_ticks(
        ticks, find_most_active_asset(ticks) if name is None else name
    )


ASSET_TICKS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY price, ts) AS row_no, name, price, ts
FROM stored_ticks
WHERE name = (SELECT name FROM stored_ticks GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
"""


def price_range_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick count and the first and last tick in each request's price range.

    Both bounds are inclusive, and a null bound means unbounded. Ticks are ordered by price, then
    time. Requests with no matching ticks still produce a row.
    """
    return reads.answer_range_reads(*_read_requests_and_ticks(spark, data_dir))


PRICE_RANGE_READS_SQL = f"""
WITH {FINITE_TICKS_CTE}
SELECT request_id, count(price) AS ticks,
       min(price) AS first_price, arg_min(ts, (price, ts)) AS first_ts,
       max(price) AS last_price, arg_max(ts, (price, ts)) AS last_ts
FROM read_requests request LEFT JOIN ticks ON {_IN_RANGE}
GROUP BY request_id
"""


def price_as_of_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the asset's price as of each request's timestamp.

    Returns the latest positive price at or before ``as_of``, with no staleness limit.
    ``age_micros`` is the age of that price at ``as_of``.
    """
    return reads.answer_as_of(*_read_requests_and_ticks(spark, data_dir))


PRICE_AS_OF_LOOKUPS_SQL = f"""
WITH {POSITIVE_TICKS_CTE}
SELECT request_id, arg_max(price, (ts, price)) AS price, max(ts) AS ts,
       epoch_us(as_of) - epoch_us(max(ts)) AS age_micros
FROM read_requests request LEFT JOIN ticks ON ticks.name = request.name AND ts <= as_of
GROUP BY request_id, as_of
"""


def price_alert_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first tick after ``as_of`` that falls in each request's price range.

    This shows when an alert set at ``as_of`` would have fired. Alerts do not expire, and the hit
    columns are null for alerts that never fire.
    """
    return reads.answer_alerts(*_read_requests_and_ticks(spark, data_dir))


PRICE_ALERT_HITS_SQL = f"""
WITH {POSITIVE_TICKS_CTE}
SELECT request_id, arg_min(price, (ts, price)) AS hit_price, min(ts) AS hit_ts
FROM read_requests request LEFT JOIN ticks ON {_IN_RANGE} AND ts > as_of
GROUP BY request_id
"""
