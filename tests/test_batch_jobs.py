"""Tests for the output and idempotency of batch jobs."""

import json
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import wire_model
from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    make_flat_message,
    create_df,
    write_landing_file,
    collect_rows,
    read_table_rows,
)
from tickloom.functions.clock import HOUR
from tickloom.jobs import loading, upkeep
from tickloom.jobs.bar_refresh import build_bar_table, hourly_bar_table, refresh_bars
from tickloom.operators.bars import build_bars, format_bars
from tickloom.operators.sketches import estimate_cumulative_cardinality
from tickloom.operators.tick_quality import find_name_variants
from tickloom.operators.ticks import dedup_ticks, stored_forms
from tickloom.plans.storing import replay_store_to_topic
from tickloom.schemas import ENVELOPES_SCHEMA, STORED_TICKS_SCHEMA
from tickloom.sources.daily import DayPartitionedTable
from tickloom.sources.landed import read_table
from tickloom.sources.topics import LandedTopic


@pytest.fixture
def stored(spark, sample_dir):
    return read_table(spark, sample_dir, "stored_ticks")


def test_backfill_is_idempotent(spark, tmp_path, table, reports):
    table.merge(create_df(spark, STORED_TICKS_SCHEMA, [("a", 1.0, time_at())]))
    # The second record is synthetic and deliberately truncated.
    records = [
        make_envelope(0, make_flat_message(time_at(), a=1, b=2, c="n/a")),
        make_envelope(1, "{"),
    ]
    topic = LandedTopic(
        spark, write_landing_file(tmp_path / "topic", ENVELOPES_SCHEMA, records)
    )
    assert collect_rows(loading.backfill(topic, table, reports, "march")) == [
        ("b", 2.0, time_at())
    ]
    assert collect_rows(loading.backfill(topic, table, reports, "march")) == []
    assert table.read().count() == reports.rejected_records.read().count() == 2


def test_repair_stores_recovered_ticks_and_reports_unrepaired_records(
    spark, table, reports
):
    # Synthetic malformed messages, followed by one valid message.
    values = [
        json.dumps('{"a":"1","b":"n/a","timestamp":"1710028800000.5"}'),
        '{"a":"n/a","timestamp":1710028800000}',
        "{",
        make_flat_message(time_at(), fine=1),
    ]
    records_df = create_df(
        spark, ENVELOPES_SCHEMA, [make_envelope(*args) for args in enumerate(values)]
    )
    recovered_df = loading.repair_dead_letters(
        loading.extract_dead_letters(records_df), table, reports, "left"
    )
    assert collect_rows(recovered_df) == [
        (0, 0, "a", 1.0, time_at(), "unwrap+unquote+rescale")
    ]
    assert collect_rows(table.read()) == [("a", 1.0, time_at())]
    rejected_df = reports.rejected_records.read().select("msg_value")
    assert_same_rows(rejected_df, [(value.encode(),) for value in values[1:3]])


def test_compaction_sorts_files_and_overwrites_only_affected_partitions(
    spark, stored, table
):
    other_day_tick = ("kept", 1.0, time_at())
    table.merge(create_df(spark, STORED_TICKS_SCHEMA, [other_day_tick]))
    for _ in range(2):
        assert_same_rows(upkeep.compact(stored, table), upkeep.build_manifest(stored))
    assert_same_rows(table.read(), [*collect_rows(stored), other_day_tick])
    for path in Path(table.location).glob("*/*.parquet"):
        rows = collect_rows(pq.read_table(path, columns=["name", "price", "ts"]))
        assert rows == sorted(rows)
        assert {f"tick_date={ts.date()}" for *_, ts in rows} == {path.parent.name}


def test_compaction_raises_on_data_loss(stored, table, monkeypatch):
    original_replace_days = DayPartitionedTable.replace_days

    def lossy_write(partitioned_table, df):
        original_replace_days(partitioned_table, df.filter("price > 0"))

    monkeypatch.setattr(DayPartitionedTable, "replace_days", lossy_write)
    with pytest.raises(upkeep.CompactionError):
        upkeep.compact(stored, table)


def test_retention_is_idempotent(stored, tmp_path):
    first_run_rows = collect_rows(
        upkeep.apply_retention(stored, str(tmp_path / "thin"))
    )
    second_run_df = upkeep.apply_retention(stored, str(tmp_path / "thin"))
    assert len(first_run_rows) < sum(row[3] for row in first_run_rows) == stored.count()
    assert_same_rows(second_run_df, first_run_rows)
    assert_same_rows(upkeep.downsample_history(second_run_df), first_run_rows)


def test_price_sketches_accumulate_across_days(spark, tmp_path):
    for day, prices in enumerate([[1.0, 2.0, 0.0], [2.0, 3.0, -0.0]]):
        ticks_df = create_df(
            spark,
            STORED_TICKS_SCHEMA,
            [("a", price, time_at(days=day)) for price in prices],
        )
        sketches_df = upkeep.write_price_sketches(ticks_df, str(tmp_path / "sketches"))
    counts_df = estimate_cumulative_cardinality(sketches_df).select(
        "ticks_to_date", "prices", "prices_to_date"
    )
    assert_same_rows(counts_df, [(3, 3, 3), (6, 3, 4)])


def test_replayed_messages_round_trip_to_stored_ticks(spark, data_dir):
    consumed_counts, ticks_by_layer = Counter(), {}
    for ts, layer, tick_count, payload in collect_rows(
        replay_store_to_topic(spark, data_dir)
    ):
        ticks = wire_model.stored_ticks(payload)
        assert len(ticks) == tick_count and {tick[2] for tick in ticks} == {ts}
        assert ticks_by_layer.setdefault((ts, layer), ticks) is ticks
        consumed_counts.update(ticks)
    stored_ticks = set(read_table_rows(data_dir, "stored_ticks"))
    assert consumed_counts == Counter(
        t for t in stored_ticks if math.isfinite(t[1]) and t[0] != "timestamp"
    )
    for (ts, layer), ticks in ticks_by_layer.items():
        if layer > 1:
            previous_layer_prices = {
                name: price for name, price, _ in ticks_by_layer[ts, layer - 1]
            }
            assert all(previous_layer_prices[name] < price for name, price, _ in ticks)


def test_incremental_bar_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    stored_df = dedup_ticks(read_table(spark, awkward_dir, "stored_ticks"))
    incoming_df = read_table(spark, awkward_dir, "tick_batches")
    all_ticks_df = dedup_ticks(
        stored_df.unionByName(dedup_ticks(stored_forms(incoming_df)))
    )
    bar_table = hourly_bar_table(spark, str(tmp_path / "bars"))
    for _ in range(2):
        build_bar_table(bar_table, stored_df)
        assert refresh_bars(bar_table, stored_df, incoming_df).count() > 0
        assert_same_rows(bar_table.read(), format_bars(build_bars(all_ticks_df, HOUR)))
    assert refresh_bars(bar_table, all_ticks_df, incoming_df).count() == 0


def test_name_variants_differ_only_by_case_surrounding_spaces_or_unicode_form(spark):
    names = [
        "caf\xe9",
        "caf\xe9",
        " CAFE\u0301",
        "カ",
        "か",
        "x١",
        "x1",
        "a\x01b",
        "ab",
        "cafe",
    ]
    ticks_df = create_df(
        spark,
        STORED_TICKS_SCHEMA,
        [(name, 1.0, time_at(n)) for n, name in enumerate(names)],
    )
    variants_df = find_name_variants(ticks_df).select("name", "usual_name")
    assert collect_rows(variants_df) == [(" CAFE\u0301", "caf\xe9")]
