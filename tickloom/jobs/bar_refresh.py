"""Incremental refresh of the hourly bar table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from tickloom.functions.clock import HOUR, floor_time
from tickloom.operators.bars import BAR_SCHEMA, bar_aggregates, build_bars, format_bars
from tickloom.operators.extent import BatchExtent
from tickloom.operators.joins import lookup_join
from tickloom.operators.ticks import find_new_ticks, filter_positive_ticks, stored_forms
from tickloom.schemas import TICK_KEY
from tickloom.sources.outputs import RollupTable, keep_max_per_key
from tickloom.workspace import materialize

_BAR_KEY = ["name", "bar_start"]


def hourly_bar_table(spark: SparkSession, path: str) -> RollupTable:
    """Return the bar table at ``path``. Bars only gain ticks, so the highest count is latest."""
    return RollupTable(spark, path, BAR_SCHEMA, keep_max_per_key(_BAR_KEY, ["ticks"]))


def build_bar_table(bar_table: RollupTable, stored_ticks: DataFrame) -> None:
    """Run the initial load of the bar table from ``stored_ticks``, unless it has already run."""
    bar_table.add(format_bars(build_bars(stored_ticks, HOUR)), "initial")


def refresh_bars(
    bar_table: RollupTable, stored_ticks: DataFrame, incoming_ticks: DataFrame
) -> DataFrame:
    """Upsert the bars affected by ``incoming_ticks`` and return them with an ``is_new`` flag.

    Call this before merging the incoming ticks into ``stored_ticks``. Affected bars are fully
    recomputed from their ticks, so the refresh is idempotent.
    """
    valid_ticks = filter_positive_ticks(stored_forms(incoming_ticks)).select(TICK_KEY)
    extent = BatchExtent.of(valid_ticks)

    def with_bar_columns(ticks: DataFrame, is_new: bool) -> DataFrame:
        bar_start = floor_time(col("ts"), HOUR)
        return ticks.withColumns({"bar_start": bar_start, "is_new": lit(is_new)})

    new_ticks = with_bar_columns(
        materialize(find_new_ticks(valid_ticks, stored_ticks, extent), "new-ticks"),
        True,
    )
    same_day_ticks = filter_positive_ticks(stored_ticks).filter(
        extent.whole_days().covers(col("ts"))
    )
    affected_keys = new_ticks.select(_BAR_KEY).distinct()
    changed_bars = (
        lookup_join(
            with_bar_columns(same_day_ticks, False),
            affected_keys,
            _BAR_KEY,
            "left_semi",
        )
        .unionByName(new_ticks)
        .groupBy(_BAR_KEY)
        .agg(*bar_aggregates(), bool_and("is_new").alias("is_new"))
    )
    changed_bars = materialize(format_bars(changed_bars, "is_new"), "changed-bars")
    bar_table.add(changed_bars.drop("is_new"), uuid.uuid4().hex)
    return changed_bars
