"""Test that live view results are independent of arrival order, trigger boundaries and failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    make_flat_message,
    delete_last_commit,
    write_landing_file,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
)
from tickloom import schemas
from tickloom.operators.records import extract_topic_ticks
from tickloom.operators.ticks import stored_forms
from tickloom.plans import live
from tickloom.sources import landed
from tickloom.sources.backlog import SortedBacklog
from tickloom.sources.landed import read_table, stream_files
from tickloom.sources.outputs import AppendLog, RollupTable
from tickloom.sources.tick_table import TickTable
from tickloom.streaming.closed_bars import ClosedBars
from tickloom.streaming.monitors import FeedHealth, LatestPrices
from tickloom.streaming.price_jumps import PriceJumpDetector
from tickloom.streaming.tick_views import (
    ActivitySessions,
    LiveBars,
    RangeBreakouts,
    SlidingStats,
)
from tickloom.streaming.unconfirmed import UnconfirmedSends

NUM_BATCHES = 3


def market(envelopes):
    return envelopes.filter("topic = 'market_data'")


def market_ticks(envelopes):
    return extract_topic_ticks(market(envelopes))


def as_they_are(rows):
    return rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds rows to a table's landing directory and streams all its files."""

    def write_and_stream(table, rows):
        schema = schemas.TABLE_SCHEMAS[table]
        return stream_files(
            spark, write_landing_file(tmp_path / table, schema, rows), schema
        )

    return write_and_stream


def split_into_random_batches(data_dir, table):
    rows = read_table_rows(data_dir, table)
    random.Random(3).shuffle(rows)
    return [rows[batch_index::NUM_BATCHES] for batch_index in range(NUM_BATCHES)]


@pytest.mark.parametrize(
    "kind, table, prepare, sql",
    [
        (LiveBars, "envelopes", market_ticks, live.STREAM_MINUTE_BARS_SQL),
        (
            ActivitySessions,
            "envelopes",
            market_ticks,
            live.STREAM_ACTIVITY_SESSIONS_SQL,
        ),
        (SlidingStats, "tick_batches", stored_forms, live.STREAM_SLIDING_STATS_SQL),
        (LatestPrices, "envelopes", market, live.STREAM_LATEST_PRICES_SQL),
        (FeedHealth, "raw_frames", as_they_are, live.STREAM_FEED_HEALTH_SQL),
    ],
    ids=["bars", "sessions", "sliding", "latest", "health"],
)
def test_view_handles_out_of_order_input_and_replayed_batches(
    spark, awkward_dir, deliver, tmp_path, checkpoint, kind, table, prepare, sql
):
    view = kind(spark, str(tmp_path / "view"))
    for batch in split_into_random_batches(awkward_dir, table):
        view.start(prepare(deliver(table, batch)), checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    assert_same_rows(view.read(), run_duckdb_query(awkward_dir, sql))


def test_breakout_ranges_persist_across_restarts(
    spark, awkward_dir, deliver, tmp_path, checkpoint
):
    history = read_table(spark, awkward_dir, "stored_ticks")
    for batch in split_into_random_batches(awkward_dir, "envelopes"):
        view = RangeBreakouts.against(history, str(tmp_path / "view"))
        view.start(
            market_ticks(deliver("envelopes", batch)), checkpoint
        ).awaitTermination()
        history = history.limit(0)
    assert_same_rows(
        view.read(), run_duckdb_query(awkward_dir, live.STREAM_RANGE_BREAKOUTS_SQL)
    )


def test_records_and_confirmations_may_arrive_in_any_order(
    spark, awkward_dir, deliver, tmp_path, checkpoint
):
    view = UnconfirmedSends(spark, str(tmp_path / "view"))
    tables = ["envelopes", "delivery_reports"]
    for batches in zip(
        *(split_into_random_batches(awkward_dir, table) for table in tables)
    ):
        view.start(*map(deliver, tables, batches), checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    assert_same_rows(
        view.read(), run_duckdb_query(awkward_dir, live.STREAM_UNCONFIRMED_SENDS_SQL)
    )


def fail_once(monkeypatch, target, method_name):
    def fail(*_):
        monkeypatch.undo()
        raise OSError("storage lost")

    monkeypatch.setattr(target, method_name, fail)


def test_price_jumps_are_emitted_exactly_once_regardless_of_batching(
    spark, awkward_dir, deliver, tmp_path, checkpoint, monkeypatch
):
    view = PriceJumpDetector(spark, str(tmp_path / "view"))
    rows = read_table_rows(awkward_dir, "tick_batches")
    for batch_ids in [range(0, 10), range(10, 70), range(70, 200)]:
        batches = deliver("tick_batches", [row for row in rows if row[0] in batch_ids])
        fail_once(monkeypatch, RollupTable, "add")
        with pytest.raises(StreamingQueryException, match="storage lost"):
            view.start(batches, checkpoint).awaitTermination()
        view.start(batches, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    assert_same_rows(
        view.read(), run_duckdb_query(awkward_dir, live.STREAM_PRICE_JUMPS_SQL)
    )


@pytest.mark.parametrize("interleaved", [False, True])
@pytest.mark.parametrize(
    "job, sql, table",
    [
        (live.stream_closed_bars, live.STREAM_CLOSED_BARS_SQL, "envelopes"),
        (live.stream_price_jumps, live.STREAM_PRICE_JUMPS_SQL, "tick_batches"),
    ],
    ids=["closed-bars", "jumps"],
)
def test_results_are_independent_of_micro_batch_size(
    spark, sample_dir, tmp_path, monkeypatch, job, sql, table, interleaved
):
    rows = read_table_rows(sample_dir, table)
    trigger_ids = set()
    original_add = AppendLog.add
    key_indices = {
        key: index for index, key in enumerate(dict.fromkeys(row[1] for row in rows))
    }
    for file_index in range(4):
        file_rows = (
            rows[file_index::4]
            if interleaved
            else [row for row in rows if key_indices[row[1]] % 4 == file_index]
        )
        write_landing_file(
            tmp_path / f"{table}.parquet", schemas.TABLE_SCHEMAS[table], file_rows
        )
    monkeypatch.setattr(landed, "BYTES_PER_TRIGGER", 1)
    monkeypatch.setattr(
        AppendLog, "add", lambda *args: trigger_ids.add(args[2]) or original_add(*args)
    )
    assert_same_rows(job(spark, str(tmp_path)), run_duckdb_query(sample_dir, sql))
    assert len(trigger_ids) >= 4


def test_price_jump_detector_fails_on_out_of_order_batch(spark, tmp_path, checkpoint):
    view = PriceJumpDetector(spark, str(tmp_path / "view"))
    schema = schemas.TICK_BATCHES_SCHEMA

    def process_batch(batch_id):
        path = write_landing_file(
            tmp_path / "batches",
            schema,
            [(batch_id, "a", str(batch_id), time_at(batch_id))],
        )
        backlog = SortedBacklog(
            spark, path, schema, view.order(), str(tmp_path / "sorted")
        )
        backlog.feed(view.start(backlog.stream(), checkpoint), None)

    process_batch(1)
    process_batch(3)
    assert collect_rows(view.read()) == [("a", time_at(3), 3.0, 3, 1.0, time_at(1))]
    with pytest.raises(StreamingQueryException, match="batch 2 arrived out of order"):
        process_batch(2)


@pytest.mark.parametrize("owner, method", [(RollupTable, "add"), (TickTable, "append")])
def test_view_recovers_from_rollup_or_tick_write_failure(
    spark, deliver, tmp_path, checkpoint, monkeypatch, owner, method
):
    view = LiveBars(spark, str(tmp_path / "view"))
    ticks = deliver("stored_ticks", [("a", 1.0, time_at(1)), ("a", 2.0, time_at(2))])
    fail_once(monkeypatch, owner, method)
    with pytest.raises(StreamingQueryException, match="storage lost"):
        view.start(ticks, checkpoint).awaitTermination()
    ticks = deliver("stored_ticks", [("a", 2.0, time_at(2)), ("a", 3.0, time_at(0))])
    view.start(ticks, checkpoint).awaitTermination()
    assert collect_rows(view.read()) == [("a", time_at(), 3.0, 3.0, 1.0, 2.0, 3)]


def test_closed_bars_are_immutable_and_late_or_future_ticks_are_quarantined(
    spark, deliver, tmp_path, checkpoint
):
    view = ClosedBars(spark, str(tmp_path / "view"))

    def process_ticks(*ticks):
        records = [
            make_envelope(
                price, make_flat_message(time_at(ts), a=price), time_at(sent_at)
            )
            for price, ts, sent_at in ticks
        ]
        query = view.start(deliver("envelopes", records), checkpoint)
        query.awaitTermination()
        delete_last_commit(checkpoint)
        return query

    process_ticks((1, 10, 10), (1, 10, 11), (2, 659, 659))
    assert view.read().count() == 0
    process_ticks((3, 5, 660), (4, 6, 661), (5, 780, 780), (6, 9_000, 660))
    first_bar = ("a", time_at(), 3.0, 3.0, 1.0, 1.0, 2)
    assert collect_rows(view.read()) == [first_bar]
    last_query = process_ticks((7, 20, 20), (8, 60, 60), (9, 3_000, 3_000))

    single_tick_prices = {60: 8.0, 600: 2.0, 780: 5.0}
    later_bars = [
        ("a", time_at(start), *[price] * 4, 1)
        for start, price in single_tick_prices.items()
    ]
    assert_same_rows(view.read(), [first_bar, *later_bars])
    assert_same_rows(
        view.set_aside.read().select("price", "reason"),
        [(4.0, "sent_late"), (6.0, "ahead_of_clock"), (7.0, "bar_closed")],
    )
    assert [state.numRowsTotal for state in last_query.lastProgress.stateOperators] == [
        1,
        1,
    ]


def test_closed_bars_account_for_every_tick_across_consecutive_micro_batches(
    spark, tmp_path, checkpoint
):
    rng = random.Random(5)
    topic_dir = tmp_path / "topic"
    for batch_index in range(5):
        prices = range(batch_index * 40 + 1, batch_index * 40 + 41)
        event_seconds = {
            price: batch_index * 900 + rng.randrange(-2400, 900) for price in prices
        }
        records = [
            make_envelope(price, make_flat_message(time_at(ts), a=price), time_at(ts))
            for price, ts in event_seconds.items()
        ]
        write_landing_file(topic_dir, schemas.ENVELOPES_SCHEMA, records)
    write_landing_file(
        topic_dir,
        schemas.ENVELOPES_SCHEMA,
        [
            make_envelope(
                999, make_flat_message(time_at(days=1), last=1), time_at(days=1)
            )
        ],
    )

    view = ClosedBars(spark, str(tmp_path / "view"))
    records = stream_files(
        spark, str(topic_dir), schemas.ENVELOPES_SCHEMA, files_per_trigger=1
    )
    view.start(records, checkpoint).awaitTermination()
    bars = view.read().collect()
    quarantined_count = view.set_aside.read().count()
    assert len({bar["bar_start"] for bar in bars}) == len(bars)
    assert (
        quarantined_count > 0
        and sum(bar["ticks"] for bar in bars) + quarantined_count == 200
    )
