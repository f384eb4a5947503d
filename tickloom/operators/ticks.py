"""Type conversion, validation and deduplication of ticks.

An incoming tick has a string price and a microsecond timestamp. Its *stored form*, as written to
the tick table, has a double price and a millisecond timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, when

from tickloom.functions.clock import truncate_millis
from tickloom.functions.prices import coerce_price, is_finite, is_positive
from tickloom.operators.extent import BatchExtent
from tickloom.operators.projection import compute_once
from tickloom.operators.sieve import find_duplicate_candidates
from tickloom.operators.sizing import repartition_by_keys
from tickloom.schemas import TICK_KEY


def filter_finite_ticks(ticks: DataFrame) -> DataFrame:
    """Return stored ticks with a finite price, including zero and negative prices."""
    return ticks.filter(is_finite(col("price")))


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return stored ticks with a finite price greater than zero."""
    return ticks.filter(is_positive(col("price")))


def filter_assets(ticks: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the ticks for the given asset names."""
    return ticks.filter(col("name").isin(list(names)))


def find_most_active_asset(ticks: DataFrame) -> str | None:
    """Return the asset with the most ticks (smallest name on ties), or ``None`` for empty input."""
    top_row = ticks.groupBy("name").count().orderBy(desc("count"), "name").first()
    return top_row["name"] if top_row else None


def tick_rejection_reason() -> Column:
    """Return the rejection reason for an incoming tick, or null if it is valid."""
    return (
        when(col("name").isNull(), "missing_name")
        .when(col("ts").isNull(), "missing_time")
        .when(coerce_price(col("price")).isNull(), "bad_price")
    )


def unstorable_ticks(arrivals: DataFrame) -> DataFrame:
    """Return incoming ticks that fail validation, unchanged except for an added ``reason``."""
    return compute_once(arrivals, "reason", tick_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def parse_tick_prices(arrivals: DataFrame) -> DataFrame:
    """Convert incoming prices to doubles, dropping ticks whose price cannot be parsed."""
    parsed = compute_once(arrivals, "price", coerce_price(col("price")))
    return parsed.filter(col("price").isNotNull())


def stored_forms(arrivals: DataFrame) -> DataFrame:
    """Convert valid incoming ticks to their stored form, keeping other columns and duplicates."""
    non_null = arrivals.filter(col("name").isNotNull() & col("ts").isNotNull())
    return parse_tick_prices(non_null).withColumn("ts", truncate_millis(col("ts")))


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks in stored form. Different prices at one timestamp are distinct ticks."""
    return ticks.select(TICK_KEY).distinct()


def find_new_ticks(
    ticks: DataFrame, stored: DataFrame, extent: BatchExtent | None = None
) -> DataFrame:
    """Return the distinct stored-form ``ticks`` that are not already in ``stored``.

    Non-key columns take their minimum value across a tick's duplicates. Only stored ticks within
    the batch's ``extent`` are read, and those are filtered map-side, so the table is not shuffled.
    ``ticks`` is read multiple times.
    """
    extent = extent or BatchExtent.of(ticks)
    candidates = stored.select(TICK_KEY).filter(extent.covers(col("ts")))
    candidates = find_duplicate_candidates(candidates, ticks, extent.rows, TICK_KEY)
    non_key_aggs = [
        F.min(name).alias(name) for name in ticks.columns if name not in TICK_KEY
    ]
    combined = ticks.withColumn("is_stored", lit(False)).unionByName(
        candidates.withColumn("is_stored", lit(True)), allowMissingColumns=True
    )
    # Size for twice the batch: in a replay, every tick matches a stored one.
    return (
        repartition_by_keys(combined, 2 * extent.rows, *TICK_KEY)
        .groupBy(TICK_KEY)
        .agg(bool_or("is_stored").alias("is_stored"), *non_key_aggs)
        .filter("NOT is_stored")
        .select(ticks.columns)
    )
