"""Full-table sorts and aggregations scale by adding tasks, keeping rows per task bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    make_flat_message,
    create_df,
    collect_rows,
    write_tables,
)
from tickloom.operators.joins import BROADCAST_BYTES_SETTING
from tickloom.operators.series import PartitionedSeries, running_sum
from tickloom.operators.sizing import TASK_ROWS_SETTING
from tickloom.operators.tick_quality import remove_spikes
from tickloom.plans import consuming, storing
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_KEY
from tickloom.sources import daily
from tickloom.sources.daily import DayPartitionedTable

TASK_ROWS = 300
HISTORICAL_TICKS = [("coin", 100.0 + step % 7, time_at(step)) for step in range(6_000)]
INCOMING_TICKS = [
    ("coin", 100.0 + step % 7, time_at(step)) for step in range(5_000, 9_000)
]
RECORDS = [
    make_envelope(n, make_flat_message(ts, coin=price))
    for n, (_, price, ts) in enumerate(INCOMING_TICKS)
]


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def assert_computed_by_small_tasks(df, rows_per_task=TASK_ROWS):
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 2 * rows_per_task


def assert_written_by_small_tasks(ticks_df):
    for path in ticks_df.inputFiles():
        rows = collect_rows(pq.read_table(path, columns=list(TICK_KEY)))
        assert len(rows) <= 2 * TASK_ROWS and rows == sorted(rows)


def test_restart_writes_historical_and_incoming_ticks_in_small_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_ticks=HISTORICAL_TICKS + HISTORICAL_TICKS[::9],
        envelopes=RECORDS,
    )
    result_df = consuming.tick_table_restart(spark, data_dir)
    assert_same_rows(result_df, {*HISTORICAL_TICKS, *INCOMING_TICKS})
    assert_written_by_small_tasks(result_df)


def test_large_batch_is_deduplicated_against_table_in_small_tasks(spark, table):
    table.merge(
        create_df(
            spark,
            STORED_TICKS_SCHEMA,
            [*HISTORICAL_TICKS, ("a", 0.0, time_at()), ("a", float("nan"), time_at())],
        )
    )
    batch = [
        *INCOMING_TICKS,
        *INCOMING_TICKS[::9],
        ("a", -0.0, time_at()),
        ("a", -float("nan"), time_at()),
    ]
    missing_df = table.missing(create_df(spark, STORED_TICKS_SCHEMA, batch))
    assert_same_rows(missing_df, set(INCOMING_TICKS) - set(HISTORICAL_TICKS))
    assert_computed_by_small_tasks(missing_df)


def test_batches_are_upserted_in_small_tasks(spark, tmp_path):
    batches = [(1, name, str(price), ts) for name, price, ts in INCOMING_TICKS]
    data_dir = write_tables(
        tmp_path, stored_ticks=HISTORICAL_TICKS, tick_batches=batches
    )
    result_df = storing.upsert_tick_batches(spark, data_dir)
    assert_same_rows(result_df, {*HISTORICAL_TICKS, *INCOMING_TICKS})
    assert_written_by_small_tasks(result_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_retraction_sorts_stored_ticks_only_in_small_tasks(
    spark, table, configure, monkeypatch, capsys, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    table.append(create_df(spark, STORED_TICKS_SCHEMA, HISTORICAL_TICKS))
    original_writer = DayPartitionedTable._writer

    def writer_with_explain(storage, df):
        df.explain()
        return original_writer(storage, df)

    monkeypatch.setattr(DayPartitionedTable, "_writer", writer_with_explain)
    table.retract(create_df(spark, STORED_TICKS_SCHEMA, HISTORICAL_TICKS[::50]))
    plans = capsys.readouterr().out
    assert "LeftAnti" in plans and "SortMergeJoin" not in plans
    assert_same_rows(table.read(), set(HISTORICAL_TICKS) - set(HISTORICAL_TICKS[::50]))
    assert_written_by_small_tasks(table.read())


@pytest.mark.parametrize("history", [HISTORICAL_TICKS, []], ids=["filled", "empty"])
def test_backfill_finds_missing_ticks_in_small_tasks(spark, tmp_path, history):
    data_dir = write_tables(
        tmp_path, stored_ticks=history, envelopes=RECORDS + RECORDS[::9]
    )
    added_df = storing.topic_backfill(spark, data_dir)
    assert_same_rows(added_df, set(INCOMING_TICKS) - set(history))
    assert (
        max(pq.read_table(path).num_rows for path in added_df.inputFiles())
        <= 2 * TASK_ROWS
    )


def test_large_partition_is_compacted_by_multiple_tasks_into_few_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(daily, "SPLIT_FILE_BYTES", 1_000)
    table.append(create_df(spark, STORED_TICKS_SCHEMA, HISTORICAL_TICKS))
    table.compact()
    row_counts = [pq.read_table(path).num_rows for path in table.read().inputFiles()]
    assert (
        len(row_counts) < daily.MAX_SMALL_FILES
        and max(row_counts) < len(HISTORICAL_TICKS) / 2
    )
    assert_same_rows(table.read(), HISTORICAL_TICKS)


def test_small_partitions_are_compacted_by_separate_tasks(spark, table):
    batches = [
        [("a", 1.0, time_at(second, days=day)) for day in range(4)]
        for second in range(5)
    ]
    for batch in batches:
        table.append(create_df(spark, STORED_TICKS_SCHEMA, batch))
    table.compact()
    # A task uses the same file name in every date partition it writes to.
    file_names = [Path(path).name for path in table.read().inputFiles()]
    assert len(file_names) == len(set(file_names)) == 4
    assert_same_rows(table.read(), sum(batches, []))


def test_spikes_are_removed_in_small_tasks(spark, configure):
    # Slices must be much larger than their ten boundary ticks, which are processed in one task.
    configure(TASK_ROWS_SETTING, 3_000)
    valid_ticks = [("coin", 100.0 + step % 7, time_at(step)) for step in range(30_000)]
    spikes = [("coin", 900.0, time_at(step + 0.5)) for step in range(10, 30_000, 37)]
    cleaned_df = remove_spikes(
        create_df(spark, STORED_TICKS_SCHEMA, valid_ticks + spikes)
    )
    assert_same_rows(cleaned_df, valid_ticks)
    assert_computed_by_small_tasks(cleaned_df, 3_000)


@pytest.mark.parametrize("spread_ties", [False, True])
@pytest.mark.parametrize("keys", [2, 3_000])
def test_long_and_short_series_are_summed_in_small_tasks(spark, keys, spread_ties):
    df = spark.range(6_000).selectExpr(f"id % {keys} AS key", "id DIV 4 AS step", "id")
    actual_df = PartitionedSeries(df, ["key"], ["step"], spread_ties).running(
        total=running_sum(col("id"))
    )
    assert_same_rows(
        actual_df, df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY step)")
    )
    assert_computed_by_small_tasks(actual_df.filter("total >= 0"))
