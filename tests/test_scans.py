"""Tests that writes avoid redundant scans of their input. The malformed messages are synthetic."""

import math
import random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    make_flat_message,
    create_df,
)
from tickloom.operators.records import parse_for_storage, extract_quarantine_rows
from tickloom.operators.sizing import TASK_ROWS_SETTING
from tickloom.schemas import ENVELOPES_SCHEMA, STORED_TICKS_SCHEMA
from tickloom.sources import daily
from tickloom.sources.tick_table import AutoCompactingTickTable

TICKS = [("coin", 100.0 + step % 7, time_at(minutes=step)) for step in range(3_000)]


def with_row_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts its evaluated rows."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


@pytest.mark.parametrize("task_rows", [500, 5_000])
def test_append_scans_once_for_sizing_and_once_for_writing(
    spark, table, configure, task_rows
):
    configure(TASK_ROWS_SETTING, task_rows)
    edge_cases = [
        (None, 1.0, time_at()),
        ("a", None, time_at()),
        ("a", math.nan, time_at()),
        ("", 0.0, time_at()),
    ]
    rows = [*TICKS, *TICKS[::9], *edge_cases, *edge_cases, ("", -0.0, time_at())]
    ticks, row_counter = with_row_counter(create_df(spark, STORED_TICKS_SCHEMA, rows))
    table.append(ticks, distinct=True)
    table.append(create_df(spark, STORED_TICKS_SCHEMA, []))
    assert_same_rows(table.read(), TICKS + edge_cases)
    assert row_counter.value == 2 * len(rows)


def test_append_splits_skewed_timestamp_across_tasks(spark, table, configure):
    configure(TASK_ROWS_SETTING, 500)
    rows = TICKS + [("burst", float(price), time_at(hours=5)) for price in range(3_000)]
    table.append(create_df(spark, STORED_TICKS_SCHEMA, rows), distinct=True)
    assert_same_rows(table.read(), rows)
    assert (
        max(pq.read_table(path).num_rows for path in table.read().inputFiles()) <= 750
    )


def test_rejected_records_and_bad_prices_are_extracted_in_one_pass(spark):
    payloads = [
        make_flat_message(time_at(), good=1, bad="n/a", worse=""),
        make_flat_message(time_at()),
        b"\xff{",
        None,
        '{"a": "1"}',
    ]
    records = [
        make_envelope(offset, payload) for offset, payload in enumerate(payloads)
    ] * 2
    envelopes, row_counter = with_row_counter(
        create_df(spark, ENVELOPES_SCHEMA, records)
    )
    quarantined = extract_quarantine_rows(parse_for_storage(envelopes)).drop(
        "topic", "partition_id", "msg_ts"
    )
    expected = [
        (0, "bad_price", None, "bad", "n/a", time_at()),
        (0, "bad_price", None, "worse", "", time_at()),
        (2, "not_object", b"\xff{", None, None, None),
        (3, "not_object", None, None, None, None),
        (4, "bad_timestamp", b'{"a": "1"}', None, None, None),
    ]
    assert_same_rows(quarantined, expected * 2)
    assert row_counter.value == len(records)


def test_auto_compacting_table_evaluates_batch_once(spark, table):
    batch, row_counter = with_row_counter(
        create_df(spark, STORED_TICKS_SCHEMA, TICKS * 2)
    )
    AutoCompactingTickTable(table).merge(batch)
    AutoCompactingTickTable(table).merge(create_df(spark, STORED_TICKS_SCHEMA, []))
    assert_same_rows(table.read(), TICKS)
    assert row_counter.value == 2 * len(TICKS)


def test_late_ticks_are_compacted_without_rewriting_large_files(spark, table):
    rng = random.Random(3)
    history = [("coin", rng.random(), time_at(step / 2)) for step in range(100_000)]
    table.append(create_df(spark, STORED_TICKS_SCHEMA, history))
    large_files = set(table.read().inputFiles())
    late_ticks = [
        (name, 2.0, time_at(step)) for step in range(4) for name in ("coin", None)
    ]
    for tick in late_ticks:
        table.append(create_df(spark, STORED_TICKS_SCHEMA, [tick]))
        table.compact()
        current_files = set(table.read().inputFiles())
        assert (
            large_files < current_files and len(current_files) <= daily.MAX_SMALL_FILES
        )
    assert_same_rows(table.read(), history + late_ticks)


def test_small_day_partitions_are_compacted_in_one_pass(spark, table, monkeypatch):
    batches = [
        [("a", 1.0, time_at(step, days=day)) for day in (-738_000, 0, 1)]
        for step in range(5)
    ]
    for batch in batches:
        table.append(create_df(spark, STORED_TICKS_SCHEMA, batch))
    original_scan = daily.DayPartitionedTable._scan_paths
    row_counters = []

    def scan_with_counter(storage, paths):
        df, row_counter = with_row_counter(original_scan(storage, paths))
        row_counters.append(row_counter)
        return df

    monkeypatch.setattr(daily.DayPartitionedTable, "_scan_paths", scan_with_counter)
    table.compact()
    assert sum(row_counter.value for row_counter in row_counters) == 15
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(table.read(), sum(batches, []))
