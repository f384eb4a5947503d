"""Tests for parsing record bytes into ticks. The malformed messages are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import wire_model
from tests.support import (
    assert_same_rows,
    time_at,
    make_envelope,
    make_flat_message,
    create_df,
    collect_rows,
    read_table_rows,
)
from tickloom.functions.sql_functions import register_sql_functions
from tickloom.operators.records import (
    TopicLayout,
    parse_records,
    extract_raw_ticks,
    extract_topic_ticks,
)
from tickloom.plans.parsing import parse_event_sql
from tickloom.schemas import ENVELOPES_SCHEMA

EPOCH_PLUS_ONE_SECOND = datetime(1970, 1, 1, 0, 0, 1)

VALID_MESSAGES = {
    '{"bitcoin":"37000.10","xrp":"0.61","timestamp":1700000000.123456}': (
        {"bitcoin": "37000.10", "xrp": "0.61"},
        datetime(2023, 11, 14, 22, 13, 20, 123456),
    ),
    '{"timestamp":1,"z":"2","a":"3"}': ({"z": "2", "a": "3"}, EPOCH_PLUS_ONE_SECOND),
    '{"a":1.50,"b":1e3,"c":7,"d":12345678.90,"e":20000000.0,"timestamp":1}': (
        {"a": "1.5", "b": "1000.0", "c": "7", "d": "1.23456789E7", "e": "2.0E7"},
        EPOCH_PLUS_ONE_SECOND,
    ),
    '{"a":1e-5,"b":0.00001,"c":1e7,"d":10000000.0,"e":2e23,"f":0.001,"timestamp":1}': (
        {
            "a": "1.0E-5",
            "b": "1.0E-5",
            "c": "1.0E7",
            "d": "1.0E7",
            "e": "2.0E23",
            "f": "0.001",
        },
        EPOCH_PLUS_ONE_SECOND,
    ),
    '{"a":1e999,"b":[-1e999,"Infinity",{"_":"\\"Infinity"}],"c":"\\"Infinity\\"","timestamp":1}': (
        {
            "a": "1e999",
            "b": '[-1e999,"Infinity",{"_":"\\"Infinity"}]',
            "c": '"Infinity"',
        },
        EPOCH_PLUS_ONE_SECOND,
    ),
    '{"a":null,"b":true,"c":{"y": 1, "x": 2},"d":"1E5","timestamp":1}': (
        {"a": None, "b": "true", "c": '{"y":1,"x":2}', "d": "1E5"},
        EPOCH_PLUS_ONE_SECOND,
    ),
    '{"a":"1","b":"2","a":"3","timestamp":1}': (
        {"a": "3", "b": "2"},
        EPOCH_PLUS_ONE_SECOND,
    ),
    '{"timestamp":"x","a":"1","timestamp":1}': ({"a": "1"}, EPOCH_PLUS_ONE_SECOND),
    '{"Timestamp":"5","t\\u0069mestamp":1}': (
        {"Timestamp": "5"},
        EPOCH_PLUS_ONE_SECOND,
    ),
    '{"a":"1","timestamp":0.9999996}': ({"a": "1"}, EPOCH_PLUS_ONE_SECOND),
    '{"timestamp":1}': ({}, EPOCH_PLUS_ONE_SECOND),
}
INVALID_MESSAGES = {
    '{"a":"1"}': "bad_timestamp",
    '{"a":"1","timestamp":null}': "bad_timestamp",
    '{"a":"1","timestamp":true}': "bad_timestamp",
    '{"a":"1","timestamp":"1700000000"}': "bad_timestamp",
    '{"a":"1","timestamp":1700000000123.4}': "bad_timestamp",
    '{"a":"1","timestamp":1e999}': "bad_timestamp",
    '"{\\"a\\":\\"1\\",\\"timestamp\\":1}"': "not_object",
    '[{"a":"1","timestamp":1}]': "not_object",
    "{'a':'1','timestamp':1}": "not_object",
    '{"a":"1","timestamp":1,}': "not_object",
    '{"a":01,"timestamp":1}': "not_object",
    '{"timestamp":1,"a":"1"': "not_object",
    b'{"\xc3":"1","timestamp":1}': "not_object",
    None: "not_object",
}


def create_envelopes_df(spark, payloads, headers=None):
    rows = [
        make_envelope(offset, payload, headers=headers)
        for offset, payload in enumerate(payloads)
    ]
    return create_df(spark, ENVELOPES_SCHEMA, rows)


def test_valid_messages_yield_ticks_in_field_order(spark):
    expected = [
        (0, offset, position, name, price, ts)
        for offset, (prices, ts) in enumerate(VALID_MESSAGES.values())
        for position, (name, price) in enumerate(prices.items(), 1)
    ]
    assert_same_rows(
        extract_raw_ticks(
            create_envelopes_df(spark, [*VALID_MESSAGES, *INVALID_MESSAGES])
        ),
        expected,
    )


def test_every_record_has_timestamp_or_rejection_reason(spark):
    parsed = parse_records(
        create_envelopes_df(spark, [*VALID_MESSAGES, *INVALID_MESSAGES])
    ).select("stamp", "reason")
    accepted = [(ts, None) for _, ts in VALID_MESSAGES.values()]
    assert collect_rows(parsed) == accepted + [
        (None, reason) for reason in INVALID_MESSAGES.values()
    ]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False),
    lambda children: st.lists(children, max_size=2)
    | children.map(str)
    | st.text(max_size=5),
    max_leaves=3,
)
TIMESTAMP_VALUES = st.integers(-(10**11), 10**12) | st.floats(-2e9, 2e9) | JSON_VALUES


@st.composite
def message_bytes(draw):
    fields = draw(
        st.lists(st.tuples(st.sampled_from("ab") | st.text(max_size=4), JSON_VALUES))
    )
    fields.insert(
        draw(st.integers(0, len(fields))), ("timestamp", draw(TIMESTAMP_VALUES))
    )
    text = ",".join(f"{json.dumps(key)}: {json.dumps(value)}" for key, value in fields)
    return f"{{{text}}}".encode()[: draw(st.sampled_from([None, None, None, -1, 9]))]


@given(st.lists(message_bytes(), min_size=10, max_size=30))
def test_ticks_match_python_reference_parser(spark, payloads):
    expected = [
        tick for payload in payloads for tick in wire_model.stored_ticks(payload)
    ]
    assert sorted(
        collect_rows(extract_topic_ticks(create_envelopes_df(spark, payloads)))
    ) == sorted(expected)


def test_topic_layout_selects_wire_format(spark):
    trade = '{"type":"trade","trades":[{"symbol":"ABC","price":1,"price":2}],"timestamp":1.7e12}'
    payloads = [
        make_flat_message(time_at(), coin=1),
        json.dumps(make_flat_message(time_at(), wrapped=1)),
        trade,
        json.dumps(trade),
    ]

    def parse_ticks(layout, headers=None):
        ticks = extract_topic_ticks(
            create_envelopes_df(spark, payloads, headers), layout=layout
        )
        return sorted(f"{name}={price}" for name, price, _ in collect_rows(ticks))

    assert (
        parse_ticks(TopicLayout.FLAT)
        == parse_ticks(TopicLayout.BY_HEADER)
        == ["coin=1.0"]
    )
    assert (
        parse_ticks(TopicLayout.TRADE)
        == parse_ticks(TopicLayout.BY_HEADER, [("feed", b"stock")])
        == ["ABC=2.0"] * 2
    )
    assert parse_ticks(TopicLayout.EITHER) == ["ABC=2.0", "ABC=2.0", "coin=1.0"]


def test_stock_message_rejection_reasons(spark):
    reasons = {
        '{"type":"trade","trades":[],"timestamp":1}': None,
        '{"type":"trade","trades":[]}': "bad_timestamp",
        '{"type":"trade","trades":null,"timestamp":1}': "not_trade",
        '{"type":"error","timestamp":1}': "not_trade",
        '"[]"': "not_object",
    }
    parsed = parse_records(create_envelopes_df(spark, reasons), TopicLayout.TRADE)
    assert [row["reason"] for row in parsed.collect()] == list(reasons.values())


def test_plan_parses_json_once_without_python_udf_or_shuffle(spark, sample_dir, capsys):
    extract_topic_ticks(spark.read.parquet(f"{sample_dir}/envelopes.parquet")).filter(
        "price > 0"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_parse_records_raises_when_session_config_is_missing(spark):
    with pytest.raises(ValueError, match="allow_repeated_json_keys"):
        parse_records(create_envelopes_df(spark.newSession(), []))


def test_parse_event_is_callable_from_sql(spark):
    register_sql_functions(spark)

    def parse(payload):
        return spark.sql("SELECT parse_event(:payload)", {"payload": payload}).first()[
            0
        ]

    assert json.loads(parse(make_flat_message(time_at(0.25, hours=2), coin=1.5))) == [
        {"name": "coin", "price": "1.5", "timestamp": "2024-03-10 02:00:00.250000"}
    ]
    assert parse('{"timestamp":1}') == "[]"
    assert parse("{") is None


def test_parse_event_matches_reference_parser_on_full_topic(spark, data_dir):
    envelopes = read_table_rows(data_dir, "envelopes")
    payloads = {
        (row[1], row[0]): row[6] for row in envelopes if row[2] == "market_data"
    }
    result = collect_rows(parse_event_sql(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(payloads)
    for partition, offset, ticks_json, *extracted_values in result:
        fields = wire_model.json_object(payloads[partition, offset])
        ts = wire_model.parse_timestamp(fields)
        if ts is None:
            assert [ticks_json, *extracted_values] == [None] * 5
            continue
        prices, ticks = wire_model.drop_timestamp(fields), json.loads(ticks_json)
        formatted_ts = ts.isoformat(" ", "microseconds")
        assert [(tick["name"], tick["timestamp"]) for tick in ticks] == [
            (n, formatted_ts) for n in prices
        ]
        for tick, price in zip(ticks, prices.values()):
            if price is None or isinstance(price, str):
                assert tick["price"] == price
            else:
                assert wire_model.json_object(f'{{"price":{tick["price"]}}}') == {
                    "price": price
                }
        first_tick = [next(iter(prices)), formatted_ts, ts] if prices else [None] * 3
        assert extracted_values == [len(prices), *first_tick]
