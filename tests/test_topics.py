"""Tests for the Kafka connector integration and the file-based topic used in place of a broker."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    create_df,
    write_landing_file,
    run_duckdb_query,
    collect_rows,
)
from tickloom.functions.clock import to_instant
from tickloom.plans.consuming import TOPIC_TO_TICK_TABLE_SQL
from tickloom.schemas import ENVELOPES_SCHEMA
from tickloom.sources.landed import stream_table
from tickloom.sources.topics import (
    LATEST,
    START_OFFSETS_SCHEMA,
    KafkaTopic,
    LandedTopic,
    from_kafka,
    to_kafka,
)
from tickloom.streaming import runner
from tickloom.streaming.consumer import start_consumer

BOOTSTRAP_SERVERS = "broker.example:9092"


def test_reader_options_include_headers_and_tolerate_data_loss(spark):
    options = KafkaTopic(
        spark, BOOTSTRAP_SERVERS, partitions=4, trigger_seconds=10
    ).reader_options(LATEST)
    assert int(options.pop("minPartitions")) >= 1
    assert options == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "market_data",
        "includeHeaders": "true",
        "failOnDataLoss": "false",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "2000",
    }


def test_rate_limit_can_be_disabled_and_options_added(spark):
    extra_options = {"kafka.security.protocol": "SSL"}
    topic = KafkaTopic(
        spark,
        BOOTSTRAP_SERVERS,
        "prices",
        rate=None,
        tolerate_loss=False,
        options=extra_options,
    )
    options = topic.reader_options(LATEST)
    assert "maxOffsetsPerTrigger" not in options
    assert (
        options["failOnDataLoss"] == "true"
        and options["kafka.security.protocol"] == "SSL"
    )
    base_options = {"kafka.bootstrap.servers": BOOTSTRAP_SERVERS, "topic": "prices"}
    assert topic.writer_options() == {**base_options, **extra_options}


def test_starting_positions(spark):
    topic = KafkaTopic(spark, BOOTSTRAP_SERVERS, partitions=2)
    options = topic.reader_options(
        create_df(spark, START_OFFSETS_SCHEMA, [(1, 1 << 33)])
    )
    assert json.loads(options["startingOffsets"]) == {
        "market_data": {"0": -2, "1": 1 << 33}
    }
    assert (
        topic.reader_options(datetime(1970, 1, 1, 0, 0, 2))["startingTimestamp"]
        == "2000"
    )
    with pytest.raises(ValueError, match="starting position"):
        topic.reader_options("newest")


def test_starting_offsets_and_rate_limit_cover_all_saved_partitions(spark, monkeypatch):
    topic = KafkaTopic(spark, BOOTSTRAP_SERVERS)
    offsets_df = create_df(
        spark, START_OFFSETS_SCHEMA, [(partition, 100) for partition in range(8)]
    )
    options = topic.reader_options(offsets_df)
    assert json.loads(options["startingOffsets"]) == {
        "market_data": dict.fromkeys("01234567", 100)
    }
    assert options["maxOffsetsPerTrigger"] == "400"
    with pytest.raises(ValueError, match="partitions"):
        topic.reader_options(LATEST)

    monkeypatch.setattr(KafkaTopic, "partition_count", lambda _: 9)
    assert (
        json.loads(topic.reader_options(offsets_df)["startingOffsets"])["market_data"][
            "8"
        ]
        == -2
    )
    assert topic.reader_options(LATEST)["maxOffsetsPerTrigger"] == "450"


def test_connector_rows_convert_to_envelopes_and_back(spark):
    kafka_df = spark.sql("""
        SELECT CAST(NULL AS BINARY) AS key, X'7B7D' AS value, 'prices' AS topic, 3 AS partition,
               9L AS offset, timestamp_seconds(1710036000) AS timestamp, 0 AS timestampType,
               array(named_struct('key', 'feed', 'value', X'61')) AS headers
        """)
    envelopes_df = from_kafka(kafka_df)
    headers = [{"key": "feed", "value": b"a"}]
    assert envelopes_df.dtypes == create_df(spark, ENVELOPES_SCHEMA, []).dtypes
    assert collect_rows(envelopes_df) == [
        (9, 3, "prices", time_at(hours=2), 0, None, b"{}", headers)
    ]
    assert to_kafka(envelopes_df).toArrow().to_pylist() == [
        {"value": b"{}", "headers": headers}
    ]


def test_consumer_processes_kafka_connector_rows(
    spark, sample_dir, table, reports, checkpoint, monkeypatch
):
    kafka_df = stream_table(spark, sample_dir, "envelopes").select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        "topic",
        col("partition_id").cast("int").alias("partition"),
        col("msg_offset").alias("offset"),
        to_instant(col("msg_ts")).alias("timestamp"),
        col("ts_type").alias("timestampType"),
        "headers",
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: kafka_df.filter("topic = 'market_data'")
    )
    topic = KafkaTopic(spark, BOOTSTRAP_SERVERS, partitions=8, trigger_seconds=900)
    sleep_calls = []
    monkeypatch.setattr(
        runner, "time", SimpleNamespace(monotonic=lambda: 0, sleep=sleep_calls.append)
    )
    start_consumer(topic, table, reports, checkpoint).awaitTermination()
    assert sleep_calls == [900]
    assert_same_rows(
        table.read(), run_duckdb_query(sample_dir, TOPIC_TO_TICK_TABLE_SQL)
    )


def test_published_records_get_unique_offsets_per_partition(spark, tmp_path):
    topic = LandedTopic.create(spark, str(tmp_path / "topic"))
    duplicates_df = spark.range(0, 30, 1, 4).select(
        expr("TIMESTAMP_NTZ '2024-03-10'").alias("msg_ts"),
        lit(b"{}").alias("msg_value"),
        lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    for label in ["one", "two", "one"]:
        topic.publish(duplicates_df, label)
    records_df = topic.read()
    assert (
        records_df.count()
        == records_df.select("partition_id", "msg_offset").distinct().count()
        == 60
    )
    assert records_df.filter("msg_key IS NOT NULL").count() == 0


def test_rate_limiting_copies_only_oversized_files_once(spark, tmp_path):
    for size in [3, 4, 50, 2]:
        records = [
            make_envelope(offset, "{}", partition=size) for offset in range(size)
        ]
        path = write_landing_file(tmp_path / "to pic%", ENVELOPES_SCHEMA, records)
    topic = LandedTopic(spark, path)
    staging_dir = str(tmp_path / "paced")
    for limit, expected_files_per_trigger in [(8, [2, 1]), (25, [3, 3])]:
        sources = topic.paced(limit, staging_dir).values()
        assert [source.read().count() for source in sources] == [9, 50]
        assert [
            source.files_per_trigger for source in sources
        ] == expected_files_per_trigger
    with pytest.raises(ValueError, match="too low"):
        topic.paced(7, staging_dir)
