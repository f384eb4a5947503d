"""Split long series into evenly sized slices to mitigate data skew.

``Window.partitionBy("name")`` sends all of an asset's ticks to one task, and a single asset may
hold a third of the table. Fixed time buckets only move the skew to the busiest hour. Instead, each
long series is split at quantiles of its sort key, which gives every slice about the same number of
rows however the data is skewed. Short series are not split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.operators.projection import compute_once
from tickloom.operators.sizing import task_rows

SLICE = "_slice"
CUT_COUNT = "_cut_count"

SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4

# Slices are hash-partitioned, so the load is balanced only if each task gets many of them.
SLICES_PER_FULL_TASK = 16

# Bounds all data collected or broadcast by this module. Past this limit, slices grow instead.
MAX_CUTS = 250_000
DRAWS_PER_SLICE = 16


def _rows_per_slice(spark: SparkSession, total: int) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    balanced_rows = total // (num_partitions * SLICES_PER_PARTITION)
    max_rows = math.ceil(task_rows(spark) / SLICES_PER_FULL_TASK)
    default_rows = min(max(balanced_rows, MIN_SLICE_ROWS), max_rows)
    target_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows)))
    return max(target_rows, math.ceil(total / MAX_CUTS))


def _find_split_points(
    df: DataFrame, keys: list[str], total: int
) -> tuple[DataFrame | None, int]:
    """Return each long series' sorted split points and the maximum number in any one series.

    The quantiles are estimated from a random sample, as in Spark's range partitioning. They are
    collected to the driver so that every pass and every retried task sees the same split points.
    """
    spark = df.sparkSession
    slice_rows = _rows_per_slice(spark, total)
    if total <= slice_rows:
        return None, 0
    stride = min(DRAWS_PER_SLICE, slice_rows)
    splits = (
        df.sample(stride / slice_rows, seed=0)
        .withColumn(
            "_draw", row_number().over(Window.partitionBy(*keys).orderBy("_point"))
        )
        .filter(col("_draw") % stride == 0)
        .drop("_draw")
        .distinct()
        .groupBy(*keys)
        .agg(sort_array(collect_list("_point")).alias("_cuts"))
        .withColumn(CUT_COUNT, size("_cuts"))
    )
    collected = splits.toArrow()
    if not collected.num_rows:
        return None, 0
    return spark.createDataFrame(collected, splits.schema), max(
        collected[CUT_COUNT].to_pylist()
    )


def _assign_slices(
    df: DataFrame,
    splits: DataFrame,
    max_splits: int,
    keys: list[str],
    isolate_ties: bool,
) -> DataFrame:
    """Assign slice IDs by counting split points at or before each row (binary search in codegen).

    With ``isolate_ties``, rows equal to a split point get their own odd-numbered slice.
    """
    index = col("_found")
    indexed = df.join(broadcast(splits), keys, "left").withColumn("_found", lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        can_advance = get("_cuts", index + ((1 << bit) - 1)) <= col("_point")
        indexed = indexed.withColumn(
            "_found", index + when(can_advance, 1 << bit).otherwise(0)
        )
    if isolate_ties:
        index = 2 * index - get("_cuts", index - 1).eqNullSafe(col("_point")).cast(
            "int"
        )
    # Block predicate pushdown: a filter on the slice would double in size at each search step.
    sliced = compute_once(indexed, SLICE, index).fillna({CUT_COUNT: 0})
    return sliced.select(*df.columns, SLICE, CUT_COUNT).drop("_point")


def slice_at_boundaries(
    rows: DataFrame, boundaries: DataFrame, keys: list[str], value: str
) -> DataFrame:
    """Add a ``SLICE`` ID shared by rows whose ``value`` compares the same way to every boundary.

    ``boundaries`` has the ``keys`` and a non-null ``value``. It is broadcast, so check its size
    first.
    """
    splits = (
        boundaries.distinct()
        .groupBy(*keys)
        .agg(sort_array(collect_list(value)).alias("_cuts"))
        .withColumn(CUT_COUNT, size("_cuts"))
    )
    with_sort_key = rows.withColumn("_point", col(value))
    return _assign_slices(
        with_sort_key, splits, boundaries.count(), keys, isolate_ties=True
    ).drop(CUT_COUNT)


def slice_series(
    rows: DataFrame,
    total: int,
    keys: list[str],
    order_by: list[str],
    isolate_ties: bool = False,
) -> tuple[DataFrame, bool]:
    """Add a ``SLICE`` ID and the series' ``CUT_COUNT`` to each of the ``total`` rows.

    Returns the resulting DataFrame and whether any series was split.
    """
    with_sort_key = rows.withColumn("_point", struct(*order_by))
    splits, max_splits = _find_split_points(
        with_sort_key.select(*keys, "_point"), keys, total
    )
    if splits is None:
        return rows.withColumns({SLICE: lit(0), CUT_COUNT: lit(0)}), False
    return _assign_slices(with_sort_key, splits, max_splits, keys, isolate_ties), True
