"""Tests for the producers, in isolation and with the consumer. Malformed frames are synthetic."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests import wire_model
from tests.support import (
    EPOCH,
    assert_same_rows,
    time_at,
    delete_last_commit,
    create_df,
    write_landing_file,
    collect_rows,
    read_table_rows,
    wait_until,
)
from tickloom.functions.messages import TradePaths
from tickloom.operators.frames import stamp_frames
from tickloom.operators.records import TopicLayout
from tickloom.operators.topic_health import match_deliveries
from tickloom.plans.feeds import (
    crypto_feed_to_topic,
    producer_send_log,
    stock_feed_to_topic,
)
from tickloom.schemas import RAW_FRAMES_SCHEMA
from tickloom.sources.landed import read_frames
from tickloom.sources.topics import LandedTopic
from tickloom.streaming.consumer import start_consumer
from tickloom.streaming.producers import start_producer
from tickloom.streaming.system import run_system

PING = '{"type":"ping"}'
TRADE = '{"type":"trade","trades":[{"symbol":"ABC","price":189.7},{"symbol":"XYZ","price":"n/a"}]}'


@pytest.fixture
def topic(spark, tmp_path):
    return LandedTopic.create(spark, str(tmp_path / "topic"))


def hashable(value):
    if isinstance(value, dict):
        return frozenset((key, hashable(member)) for key, member in value.items())
    return (
        tuple(map(hashable, value)) if isinstance(value, list) else (type(value), value)
    )


def trade_entries(members):
    return len(members["trades"]) if isinstance(members.get("trades"), list) else None


@pytest.mark.parametrize(
    "job, feed, unit, measure",
    [
        (crypto_feed_to_topic, "crypto", 1_000_000, len),
        (stock_feed_to_topic, "stock", 1_000, trade_entries),
    ],
)
def test_messages_preserve_frame_content_and_add_timestamp(
    spark, data_dir, job, feed, unit, measure
):
    expected = Counter()
    for _, frame_feed, text, received_at in read_table_rows(data_dir, "raw_frames"):
        fields = wire_model.json_object(text)
        if (
            frame_feed == feed
            and fields is not None
            and (feed, text) != ("stock", PING)
        ):
            content = wire_model.drop_timestamp(fields)
            expected[hashable(content), received_at, measure(content)] += 1

    published = Counter()
    for topic, payload, ts, entry_count in collect_rows(job(spark, data_dir)):
        fields = wire_model.json_object(payload)
        assert (topic, ts) == ("market_data", wire_model.parse_timestamp(fields, unit))
        published[hashable(wire_model.drop_timestamp(fields)), ts, entry_count] += 1
    assert published == expected


def test_stamp_frames_preserves_field_types_and_values(spark):
    texts = [
        '{"a":1e999,"b":[-1e999]}',
        '{"a":1e999,"b":"Infinity"}',
        '{"a":"\\u0049nfinity"}',
        '{"a":1234567890123456789012345678901234567890123,"timestamp":1e3}',
        '{"a\\"1e5":"2e5\\\\", "b":true,"c":false,"d":{"e":1.00000000000000000001E-400},"b":null}',
        '{"a":1e5,"long":"' + "\\n7" * 100_000 + '"}',
        '{"a":1e5,"b":01}',
    ]
    frames = create_df(
        spark, RAW_FRAMES_SCHEMA, [(1, "crypto", text, EPOCH) for text in texts]
    )
    actual = [
        wire_model.json_object(row[-1])
        for row in collect_rows(stamp_frames(frames, "crypto"))
    ]
    parsed_frames = map(wire_model.json_object, texts)
    assert actual == [
        fields and {**fields, "timestamp": Decimal(0)} for fields in parsed_frames
    ]


def test_every_send_is_logged_with_offset_or_error(spark, data_dir):
    failure = (None, "record too large")
    expected = [
        (connection_id, feed, ts, *(failure if len(text.encode()) > 90 else (ts, None)))
        for connection_id, feed, text, ts in read_table_rows(data_dir, "raw_frames")
        if feed in ("crypto", "stock")
        and wire_model.json_object(text) is not None
        and (feed, text) != ("stock", PING)
    ]
    send_log = collect_rows(producer_send_log(spark, data_dir, max_bytes=90))
    assert_same_rows([(*row[:3], *row[7:]) for row in send_log], expected)
    assert {row[3:7] for row in send_log if row[8]} == {(None,) * 4}
    partition_offsets = sorted(row[4:6] for row in send_log if not row[8])
    partition_sizes = Counter(partition for partition, _ in partition_offsets)
    assert partition_offsets == [
        (partition, n)
        for partition, size in partition_sizes.items()
        for n in range(size)
    ]


def test_send_log_confirms_each_record_once_after_restart(
    spark, tmp_path, topic, reports, checkpoint
):
    for texts in [[TRADE, "{}", "{}"], ["{}"]]:
        rows = [(1, "stock", text, time_at()) for text in texts]
        frames = read_frames(
            spark, write_landing_file(tmp_path / "frames", RAW_FRAMES_SCHEMA, rows)
        )
        options = {"max_bytes": 2, "log_sends": True}
        start_producer(
            frames, "stock", topic, reports, checkpoint, **options
        ).awaitTermination()
        delete_last_commit(checkpoint)
    send_log = reports.sends.read()
    assert send_log.count() == 4
    deliveries = match_deliveries(topic.read(), send_log).select(
        "status", "confirmations"
    )
    assert collect_rows(deliveries) == [("delivered", 1)] * 3


def test_ingests_frames_with_custom_vendor_paths(
    spark, tmp_path, topic, table, reports
):
    vendors = [
        TradePaths("data", "s", "p"),
        TradePaths("body.items", "it's.code", "last.value"),
    ]
    items = [{"it's": {"code": "C"}, "last": {"value": "3"}}, {"it's": "D"}, None, 7]
    texts = [
        '{"data":[{"s":"A","p":1.5},{"s":"B"},{"s":5,"p":1},{"S":"E","p":1}]}',
        json.dumps({"body": {"items": items}}),
        TRADE,
    ]
    landing_path = write_landing_file(
        tmp_path / "frames",
        RAW_FRAMES_SCHEMA,
        [(1, "stock", text, time_at()) for text in texts],
    )
    frames = read_frames(spark, landing_path)
    checkpoint_dir = str(tmp_path / "progress")
    start_producer(
        frames, "stock", topic, reports, f"{checkpoint_dir}/stock"
    ).awaitTermination()
    options = {"layout": TopicLayout.BY_HEADER, "vendors": vendors}
    start_consumer(
        topic, table, reports, f"{checkpoint_dir}/consumer", **options
    ).awaitTermination()
    assert_same_rows(table.read(), [("A", 1.5, time_at()), ("C", 3.0, time_at())])
    rejected = reports.rejected_records.read().select("name", "reason")
    assert_same_rows(rejected, [("B", "bad_price"), (None, "not_trade")])


def test_producer_publishes_exactly_once_across_restarts(
    spark, tmp_path, topic, reports, checkpoint
):
    def produce(rows):
        frames = read_frames(
            spark, write_landing_file(tmp_path / "frames", RAW_FRAMES_SCHEMA, rows)
        )
        start_producer(frames, "stock", topic, reports, checkpoint).awaitTermination()

    produce(
        [(1, "stock", text, time_at(1.5)) for text in [TRADE, TRADE, PING, "{", None]]
    )
    delete_last_commit(checkpoint)
    produce(
        [(1, "stock", '{"type": "ping"}', time_at(2)), (2, "crypto", "{}", time_at(2))]
    )

    assert_same_rows(
        topic.read().select("msg_ts"), [(time_at(1.5),), (time_at(1.5),), (time_at(2),)]
    )
    assert collect_rows(reports.closed_notices.read()) == [
        (1, time_at(1.5), "2024-03-10, 00:00:01")
    ]
    malformed = reports.malformed_frames.read().select("frame", "reason")
    assert_same_rows(malformed, [("{", "not_object"), (None, "not_object")])


def test_ingests_frames_from_json_lines(
    spark, tmp_path, topic, table, reports, checkpoint
):
    record = {
        "connection_id": 1,
        "feed": "stock",
        "frame": TRADE,
        "received_at": "2024-03-10T02:00",
    }
    (tmp_path / "socket.jsonl").write_text(json.dumps(record))
    frames = read_frames(spark, str(tmp_path / "socket.jsonl"), file_format="json")
    run_system(frames, topic, table, reports, checkpoint)
    assert collect_rows(table.read()) == [("ABC", 189.7, time_at(hours=2))]


def test_producer_rejects_unknown_feed(spark, topic, reports, checkpoint):
    with pytest.raises(ValueError, match="unknown feed"):
        start_producer(
            create_df(spark, RAW_FRAMES_SCHEMA, []), "forex", topic, reports, checkpoint
        )


def test_pipeline_resumes_every_stage_from_checkpoint(
    spark, tmp_path, topic, table, reports, checkpoint
):
    def run_pipeline(rows):
        frames = read_frames(
            spark, write_landing_file(tmp_path / "frames", RAW_FRAMES_SCHEMA, rows)
        )
        run_system(frames, topic, table, reports, checkpoint)

    run_pipeline(
        [
            (1, "stock", TRADE, time_at(1.0009)),
            (2, "crypto", '{"coin":"2","timestamp":3}', time_at(2)),
        ]
    )
    for stage in ["crypto", "stock", "consumer"]:
        delete_last_commit(f"{checkpoint}/{stage}")
    run_pipeline([(2, "crypto", '{"coin":"3"}', time_at(-5))])

    expected = [
        ("ABC", 189.7, time_at(1)),
        ("coin", 2.0, time_at(2)),
        ("coin", 3.0, time_at(-5)),
    ]
    assert_same_rows(table.read(), expected)
    assert topic.read().count() == 3
    rejected = reports.rejected_records.read().select("name", "reason")
    assert collect_rows(rejected) == [("XYZ", "bad_price")]


def test_pipeline_tolerates_pathological_frames(
    spark, tmp_path, topic, table, reports, checkpoint
):
    texts = [
        '{"\\ud800":"n/a","\\ud801":"n/a","?":"n/a","surrogates":"1"}',
        '{"\\u0049nfinity":"n/a","escaped":"1"}',
        '{"deep":"1","x":' + "[" * 300 + "]" * 300 + "}",
        '{"too deep":"1","x":' + "[" * 100_000 + "}",
        '{"long":"1","x":"' + "7" * 500_000 + ' x"}',
        json.dumps({"wide": "1", **{f"key{i}": None for i in range(20_000)}}),
    ]
    rows = [
        (1, feed, text, time_at()) for feed in ["crypto", "stock"] for text in texts
    ]
    frames = read_frames(
        spark, write_landing_file(tmp_path / "frames", RAW_FRAMES_SCHEMA, rows)
    )
    run_system(frames, topic, table, reports, checkpoint)
    names = ["surrogates", "escaped", "deep", "long", "wide"]
    assert_same_rows(table.read(), [(name, 1.0, time_at()) for name in names])


def test_live_pipeline_runs_until_a_stage_stops(
    spark, tmp_path, topic, table, reports, checkpoint
):
    frames = read_frames(
        spark,
        write_landing_file(
            tmp_path / "frames", RAW_FRAMES_SCHEMA, [(1, "stock", TRADE, time_at())]
        ),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_system, frames, topic, table, reports, checkpoint, "1 second"
        )
        try:
            wait_until(lambda: table.read().count() == 1)
            assert len(spark.streams.active) == 3
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            spark.streams.active[0].stop()
        future.result(timeout=60)
    assert not spark.streams.active
