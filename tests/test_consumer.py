"""Tests for consumer start positions, rate limits and restarts. Malformed messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import wire_model
from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    make_flat_message,
    delete_last_commit,
    create_df,
    write_landing_file,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
)
from tickloom.plans.consuming import rate_limited_catch_up, unattended_tick_store
from tickloom.plans.sql_parts import TOPIC_CTES
from tickloom.schemas import ENVELOPES_SCHEMA, SAVED_OFFSETS_SCHEMA, STORED_TICKS_SCHEMA
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import EARLIEST, LATEST, LandedTopic
from tickloom.streaming.consumer import start_consumer, start_auto_compacting_consumer
from tickloom.streaming.recovery import (
    catch_up,
    simulate_crash_recovery,
    resume_from_commits,
)


def make_record(offset, partition=0):
    return make_envelope(
        offset,
        make_flat_message(time_at(offset), coin=offset),
        time_at(offset),
        partition,
    )


def prices(table):
    return sorted(price for _, price, _ in collect_rows(table.read()))


@pytest.fixture
def landed(spark, tmp_path):
    return lambda rows: LandedTopic(
        spark, write_landing_file(tmp_path / "topic", ENVELOPES_SCHEMA, rows)
    )


@pytest.fixture
def consume(landed, table, reports, checkpoint):
    def run_consumer(rows, **options):
        start_consumer(
            landed(rows), table, reports, checkpoint, **options
        ).awaitTermination()

    return run_consumer


def test_replayed_batch_does_not_duplicate_ticks_or_quarantined_records(
    consume, table, reports, checkpoint
):
    consume(
        [
            make_envelope(0, make_flat_message(time_at(), good=1, bad="n/a")),
            make_envelope(1, b"\xff{"),
        ]
    )
    delete_last_commit(checkpoint)
    consume(
        [
            make_envelope(2, make_flat_message(time_at(days=-900), good=2)),
            make_envelope(3, make_flat_message(time_at(), good="1.0")),
        ]
    )

    assert_same_rows(
        table.read(), [("good", 1.0, time_at()), ("good", 2.0, time_at(days=-900))]
    )
    assert_same_rows(
        reports.rejected_records.read().select(
            "msg_offset", "reason", "msg_value", "price"
        ),
        [(0, "bad_price", None, "n/a"), (1, "not_object", b"\xff{", None)],
    )


def test_restart_skips_expired_records(consume, table, checkpoint, tmp_path):
    consume([make_record(1)])
    delete_last_commit(checkpoint)
    write_landing_file(tmp_path / "topic", ENVELOPES_SCHEMA, [make_record(2)])
    (tmp_path / "topic" / "0000.parquet").rename(tmp_path / "topic" / "_expired")
    consume([make_record(3)])
    assert prices(table) == [1, 2, 3]


def test_new_checkpoint_appends_to_existing_reports(landed, table, reports, tmp_path):
    for attempt in range(2):
        topic = landed([make_envelope(attempt, "{")])
        start_consumer(
            topic, table, reports, str(tmp_path / f"run{attempt}")
        ).awaitTermination()
    assert reports.rejected_records.read().select("msg_offset").distinct().count() == 2


@pytest.mark.parametrize(
    "first_start, later_start, expected",
    [
        (LATEST, EARLIEST, [3, 4]),
        (EARLIEST, LATEST, [1, 2, 3, 4]),
        (time_at(2), time_at(99), [2, 3, 4]),
    ],
)
def test_checkpoint_overrides_start_position(
    consume, table, first_start, later_start, expected
):
    consume([make_record(1), make_record(2)], start=first_start)
    consume(
        [make_record(1), make_record(3), make_record(4, partition=1)], start=later_start
    )
    assert prices(table) == expected


def test_stores_only_listed_assets(consume, table):
    consume(
        [make_envelope(0, make_flat_message(time_at(), coin=1, Coin=2, other=3))],
        assets=["coin"],
    )
    assert prices(table) == [1]


def test_resume_skips_missing_offsets_and_saves_new_offsets(
    spark, landed, table, reports, tmp_path
):
    commits = [
        (1, "market_data", 0, 9, time_at()),
        (2, "market_data", 0, 3, time_at()),
        (5, "other", 1, 99, time_at()),
    ]
    topic = landed(
        [
            make_record(2),
            make_record(5),
            make_record(5),
            make_record(8),
            make_record(20, partition=1),
        ]
    )
    saved_offsets = create_df(spark, SAVED_OFFSETS_SCHEMA, commits)
    progress = resume_from_commits(
        topic, saved_offsets, table, reports, str(tmp_path / "first")
    )
    assert_same_rows(progress, [(0, 3, 9, 2, 4, 2), (1, 20, 21, 1, 0, 1)])

    topic = landed([make_record(10)])
    saved_offsets = reports.saved_offsets.read()
    progress = resume_from_commits(
        topic, saved_offsets, table, reports, str(tmp_path / "second")
    )
    assert_same_rows(progress, [(0, 9, 11, 1, 1, 1), (1, 21, 21, 0, 0, 0)])
    assert prices(table) == [5, 8, 10, 20]


@pytest.mark.parametrize("records, limit", [(3, 1), (50, 21)])
def test_no_trigger_exceeds_rate_limit(
    landed, table, reports, checkpoint, records, limit
):
    landed([make_record(0)])
    topic = landed([make_record(offset) for offset in range(1, records)])
    [report] = catch_up(topic, table, reports, checkpoint, limit).collect()
    batch_sizes = [
        row["count"]
        for row in reports.journal.read().groupBy("trigger").count().collect()
    ]
    assert max(batch_sizes) <= limit and sum(batch_sizes) == records
    assert tuple(report) == (0, records, records - 1, records, len(batch_sizes))
    assert prices(table) == list(range(records))


def test_catch_up_reports_every_partition(spark, data_dir):
    partitions = {}
    for offset, partition, topic, *_, value, _ in read_table_rows(
        data_dir, "envelopes"
    ):
        if topic == "market_data":
            offsets, ticks = partitions.setdefault(partition, (set(), set()))
            offsets.add(offset)
            ticks.update(wire_model.stored_ticks(value))
    report = collect_rows(rate_limited_catch_up(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in report],
        [
            (key, len(seen_offsets), max(seen_offsets), len(ticks))
            for key, (seen_offsets, ticks) in partitions.items()
        ],
    )
    assert min(row[4] for row in report) >= 1 and max(row[4] for row in report) >= 3


def test_auto_compaction_limits_file_count_and_preserves_ticks(spark, data_dir):
    daily_stats = collect_rows(unattended_tick_store(spark, data_dir))
    expected = run_duckdb_query(
        data_dir,
        f"""WITH {TOPIC_CTES}, ticks AS (
                SELECT name, price, ts, bool_and(is_new) AS is_new FROM (
                    SELECT name, price, ts, false AS is_new FROM stored_ticks
                    UNION ALL SELECT name, price, ts, true FROM flat_ticks
                    UNION ALL SELECT name, price, ts, true FROM trade_ticks) GROUP BY ALL)
            SELECT ts::DATE, count(*), count(*) FILTER (is_new), count(DISTINCT name),
                   min(ts), max(ts)
            FROM ticks GROUP BY ALL""",
    )
    assert_same_rows([row[:6] for row in daily_stats], expected)
    assert all(
        1 <= file_count <= 4 and size > 0 for *_, file_count, size in daily_stats
    )


def test_consumes_new_partitions_without_quarantining_valid_records(
    landed, table, reports, checkpoint, tmp_path
):
    for partition in range(2):
        topic = landed([make_record(partition, partition)])
        start_auto_compacting_consumer(
            topic, table, reports, checkpoint
        ).awaitTermination()
    assert prices(table) == [0, 1] and not (tmp_path / "reports").exists()


def test_crash_simulation_replays_write_and_is_idempotent(
    spark, landed, table, reports, checkpoint, monkeypatch
):
    table.merge(
        create_df(
            spark,
            STORED_TICKS_SCHEMA,
            [("coin", 0.5, time_at()), ("coin", 1.0, time_at(1))],
        )
    )
    merged_batches = []
    original_merge = TickTable.merge

    def merge_spy(self, ticks):
        merged_batches.append(sorted(row["price"] for row in ticks.collect()))
        original_merge(self, ticks)

    monkeypatch.setattr(TickTable, "merge", merge_spy)
    topic = landed([make_record(offset) for offset in range(1, 5)])
    for _ in range(2):
        simulate_crash_recovery(
            topic, table, reports, checkpoint, late_before=time_at(3)
        )
        assert merged_batches == [[3, 4], [3, 4], [1, 2]]
        assert prices(table) == [0.5, 1, 2, 3, 4]


def test_crash_simulation_propagates_unexpected_errors(
    landed, table, reports, checkpoint, monkeypatch
):
    def failing_merge(self, ticks):
        raise OSError("disk full")

    monkeypatch.setattr(TickTable, "merge", failing_merge)
    with pytest.raises(StreamingQueryException, match="disk full"):
        simulate_crash_recovery(
            landed([make_record(1)]), table, reports, checkpoint, late_before=time_at()
        )
