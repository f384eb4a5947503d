"""Partition sizing for sorts and aggregations, keeping task size bounded as the data grows.

Spark sizes post-shuffle partitions by compressed bytes and caps their number at the session's
shuffle partition count. A tick takes many times its compressed size in a sort or a hash table, so
stages that hold every row are sized by row count instead.
"""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tickloom.functions.clock import DAY, HOUR, period_index, integer_divide
from tickloom.operators.extent import BatchExtent

SPAN_COLUMN = "_span"

TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 500_000


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks, or ``None`` to let Spark choose if the rows fit in one."""
    required_tasks = math.ceil(row_count / task_rows(spark))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def repartition_by_range(
    df: DataFrame, row_count: int, *order_by: str | Column
) -> DataFrame:
    """Range-partition ``df`` on ``order_by``, sized for at most ``row_count`` rows in total."""
    num_tasks = _task_count(df.sparkSession, row_count)
    return (
        df.repartitionByRange(num_tasks, *order_by)
        if num_tasks
        else df.repartitionByRange(*order_by)
    )


def repartition_by_time_span(
    df: DataFrame, extent: BatchExtent, time_col: Column
) -> DataFrame:
    """Repartition the rows counted in ``extent`` into task-sized time spans (``SPAN_COLUMN``).

    Boundaries come from the hourly counts, which avoids the extra sampling pass of range
    partitioning. A high-volume hour is split across several spans. Identical rows stay together.
    """
    spark = df.sparkSession
    num_tasks = _task_count(spark, extent.rows)
    if num_tasks is None:
        return df.withColumn(SPAN_COLUMN, period_index(time_col, DAY)).repartition(
            SPAN_COLUMN
        )
    hour_ids, counts = zip(*extent.hours)
    offsets = list(accumulate(counts[:-1], initial=0))
    hours = spark.createDataFrame(
        pa.table({"_hour": hour_ids, "_own": counts, "_earlier": offsets})
    )
    position = col("_earlier") + pmod(xxhash64(*df.columns), "_own")
    return (
        df.join(broadcast(hours), period_index(time_col, HOUR) == col("_hour"), "left")
        .select(
            *df.columns,
            integer_divide(position * num_tasks, extent.rows)
            .cast("int")
            .alias(SPAN_COLUMN),
        )
        .repartitionById(num_tasks, SPAN_COLUMN)
    )


def repartition_by_keys(
    df: DataFrame, row_count: int, *keys: str | Column
) -> DataFrame:
    """Hash-partition about ``row_count`` rows for a window or an aggregation over ``keys``.

    This replaces that operation's own shuffle. Small inputs are returned unchanged and rely on it.
    """
    num_tasks = _task_count(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks else df
