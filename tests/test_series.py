"""Sliced series match a single window per key, regardless of slice boundaries."""

import itertools
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, last, lead, row_number

from tests.support import assert_same_rows, create_df
from tickloom.operators import series, slicing
from tickloom.operators.series import PartitionedSeries
from tickloom.operators.slicing import SLICE, SLICE_ROWS_SETTING

SCHEMA = "key string, step double, value bigint, sparse bigint"


def sample_rows():
    rng = random.Random(1)
    steps = [None, math.nan, -math.inf, *map(float, range(-40, 110))]
    rows = [("hot", step) for step in steps] + [
        (f"k{n % 9}", float(n)) for n in range(30)
    ]
    values = [
        index // 20 if index % 70 < 45 else rng.randrange(3)
        for index in range(len(rows))
    ]
    sparse = [rng.choice([None] * 12 + [index]) for index in range(len(rows))]
    return [(*row, *extra_values) for row, *extra_values in zip(rows, values, sparse)]


@pytest.fixture(params=[1, 3, 40, 10_000])
def rows(request, spark, configure):
    configure(SLICE_ROWS_SETTING, request.param)
    return create_df(spark, SCHEMA, sample_rows())


def test_running_values_match_native_window_functions(rows):
    value, sparse = col("value"), col("sparse")
    asc_window = Window.partitionBy("key").orderBy("step")
    desc_window = Window.partitionBy("key").orderBy(desc("step"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "position": (series.position(), row_number().over(asc_window)),
        "countdown": (series.position(reverse=True), row_number().over(desc_window)),
        "total": (series.running_sum(sparse), F.sum(sparse).over(asc_window)),
        "low_ahead": (
            series.running_min(sparse, reverse=True),
            F.min(sparse).over(desc_window),
        ),
        "high_before": (
            series.running_max(value, exclusive=True),
            F.max(value).over(preceding_window),
        ),
        "last_known": (series.last_known(sparse), last(sparse, True).over(asc_window)),
        "next_known": (series.next_known(sparse), last(sparse, True).over(desc_window)),
        "previous": (series.lag_value(value), lag(value).over(asc_window)),
        "following": (series.lead_value(value), lead(value).over(asc_window)),
    }
    actual_df = PartitionedSeries(rows, ["key"], ["step"]).running(
        **{name: c[0] for name, c in cases.items()}
    )
    assert_same_rows(
        actual_df, rows.withColumns({name: case[1] for name, case in cases.items()})
    )


def test_shifted_values_span_multiple_slices(rows):
    window = Window.partitionBy("key").orderBy("step")
    offsets = {"far_back": -4, "back": -1, "ahead": 3}
    expected_columns = {
        name: lead("value", offset).over(window) for name, offset in offsets.items()
    }
    actual_df = PartitionedSeries(rows, ["key"], ["step"]).shifted("value", **offsets)
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("shortest", [1, 4])
def test_runs_are_merged_across_slice_boundaries(rows, shortest):
    expected = []
    finite_rows = sorted(
        row[:3] for row in sample_rows() if row[1] is not None and abs(row[1]) < 999
    )
    for key, key_rows in itertools.groupby(finite_rows, lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        for run, next_start in zip(runs, [*(run[0][1] for run in runs[1:]), None]):
            if len(run) >= shortest:
                expected.append(
                    (key, run[0][2], run[0][1], run[-1][1], len(run), next_start)
                )
    partitioned = PartitionedSeries(
        rows.filter("step BETWEEN -999 AND 999"), ["key"], ["step"]
    )
    assert_same_rows(
        partitioned.runs("value", keep=col("length") >= shortest), expected
    )


def test_series_without_keys_matches_global_window(rows):
    hot_key_df = rows.filter("key = 'hot'").select("step")
    expected_df = hot_key_df.withColumn("n", row_number().over(Window.orderBy("step")))
    assert_same_rows(
        PartitionedSeries(hot_key_df, [], ["step"]).running(n=series.position()),
        expected_df,
    )


def test_duplicates_get_consecutive_row_numbers(spark, configure):
    configure(SLICE_ROWS_SETTING, 2)
    duplicates_df = create_df(
        spark, "step bigint", [(step // 5,) for step in range(20)]
    )
    numbered_df = PartitionedSeries(duplicates_df, [], ["step"]).running(
        n=series.position()
    )
    assert_same_rows(numbered_df, [(step // 5, step + 1) for step in range(20)])


def test_hot_key_with_skewed_timestamps_is_sliced_evenly(spark, configure):
    configure(SLICE_ROWS_SETTING, 2_000)
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key",
        "if(id < 80000, 0, id) AS ts",
        "id AS price",
    )
    slice_sizes_df = (
        PartitionedSeries(skewed_df, ["key"], ["ts", "price"])
        .rows.groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4_500


@pytest.mark.parametrize("slice_rows", [300, 10_000])
def test_spread_ties_bounds_partition_size_and_matches_range_frame(
    spark, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    df = spark.range(6_000).selectExpr("id", "if(id % 3 = 0, 500, id DIV 4) AS step")
    partitioned = PartitionedSeries(df, [], ["step"], spread_ties=True)
    actual_df = partitioned.running(
        total=series.running_sum(col("id")),
        low=series.running_min(col("id"), reverse=True),
    )
    expected_df = df.selectExpr(
        "*", "sum(id) OVER (ORDER BY step)", "min(id) OVER (ORDER BY -step)"
    )
    assert_same_rows(actual_df, expected_df)
    window_sizes_df = partitioned.rows.select(
        count("*").over(partitioned.window()).alias("rows")
    )
    assert window_sizes_df.agg(F.max("rows")).first()[0] < 3 * slice_rows
    with pytest.raises(ValueError, match="spread_ties"):
        partitioned.running(n=series.position())


def test_slice_count_is_bounded(spark, configure, monkeypatch):
    configure(SLICE_ROWS_SETTING, 1)
    monkeypatch.setattr(slicing, "MAX_CUTS", 50)
    sliced_df = PartitionedSeries(spark.range(20_000), [], ["id"]).rows
    assert 25 < sliced_df.select(SLICE).distinct().count() < 65


def test_filter_on_slice_column_does_not_inflate_query_plan(spark, configure, capsys):
    configure(SLICE_ROWS_SETTING, 1)
    PartitionedSeries(spark.range(4_000), [], ["id"]).rows.filter(
        col(SLICE) > 3
    ).explain()
    assert len(capsys.readouterr().out) < 10_000
