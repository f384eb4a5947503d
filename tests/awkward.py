"""Small edge-case tables. All rows, including corrupted text, are synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import EPOCH, time_at, make_envelope, make_flat_message

# A hot key, its variants, and two names that sort differently by code point than in UTF-16.
EDGE_CASE_NAMES = [
    "hot",
    "hot",
    "hot",
    "Hot",
    " hot",
    "",
    'quo"te',
    "caf\xe9",
    "cafe\u0301",
    "\uffee",
    "🪙",
]
PRICE_STRINGS = [
    "10",
    "10.00",
    " 1e1 ",
    "+10.3",
    "9.7",
    ".5",
    "5.",
    "0",
    "-0.0",
    "-3",
    "1e999",
    "NaN",
    "1d",
    "0x1p3",
    "1,5",
    "7\n",
    "１２",
    "",
    None,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "12.5",
    "null",
    "{}",
    '{"hot":"1"',
    "{'hot':'1','timestamp':1}",
    '[{"hot":"1","timestamp":1}]',
    '{"type":"ping"}',
    '{"type": "ping"}',
    '{"timestamp":1}',
    '{"hot":"1","timestamp":-1.5005}',
    '{"hot":"1","timestamp":true}',
    '{"hot":"1","timestamp":null}',
    '{"hot":"1","timestamp":1e30}',
    '{"hot":"1","timestamp":"001710028800.25"}',
    '{"hot":"1","timestamp":"1710028800250"}',
    '{"hot":"1","timestamp":"-5"}',
    '{"hot":"n/a","timestamp":1710028800250.5}',
    ' {"hot":"1","cold":2.50,"hot":"3","timestamp":1,"timestamp":1710028800}\n',
    '{"a":null,"b":true,"c":{"x": 1},"d":[1, 2],"Timestamp":"5","timestamp":1710028800}',
    '{"type":"trade","trades":null,"timestamp":1710028800000}',
    '{"type":"quote","trades":[{"symbol":"ABC","price":1}],"timestamp":1710028800000}',
    '{"type":"trade","trades":[{"symbol":"ABC","price":1}],"hot":"2","timestamp":86400}',
]
EDGE_CASE_TRADES = [
    None,
    7,
    "ABC",
    {"price": 1.5},
    {"symbol": 5, "price": 1.5},
    {"symbol": "ABC", "price": "halted", "volume": 3, "time": 1710028800000},
    {"symbol": "ABC", "price": True, "volume": 3, "time": "1710028800000"},
    {
        "symbol": "ABC",
        "price": " 2.5 ",
        "volume": 1_000_000_000,
        "time": 1710028800000.0,
    },
    {"symbol": "ABC", "price": 2.5, "volume": 1_000_000_001, "time": 10**17},
    {"symbol": "ABC", "price": 2.5, "volume": 4.0, "time": 1810028800000},
    {"symbol": "abc", "price": -1, "volume": "4", "time": -5},
    {"symbol": "XYZ", "price": 8, "volume": 10, "time": 1710028799000},
]

# Intervals between ticks that fall exactly on, or just around, the thresholds that jobs use.
_TIME_STEPS_SECONDS = [
    0,
    0,
    0.001,
    1,
    59.999,
    60,
    60,
    300,
    300.001,
    600,
    600.001,
    1800,
    3600,
]


def _generate_trade_message(rng, **extra_fields):
    return json.dumps(
        {"type": "trade", "trades": rng.choices(EDGE_CASE_TRADES, k=4), **extra_fields}
    )


def _generate_stored_ticks(rng):
    market_factors = [rng.gauss(0, 0.02) for _ in range(200)]
    ticks = []
    for name in [*EDGE_CASE_NAMES, "timestamp"]:
        seconds, price = 0, 10.0
        while seconds < 60 * 3600:
            seconds += rng.choice(_TIME_STEPS_SECONDS)
            if rng.random() < 0.6:
                market_effect = market_factors[int(seconds // 3600)] * (len(name) % 2)
                price = round(10 * math.exp(market_effect + rng.gauss(0, 0.005)), 2)
            bad_price = rng.choice([0.0, -10.0, 14.0, math.nan, math.inf, -math.inf])
            ticks.append(
                (
                    name,
                    bad_price if rng.random() < 0.02 else price,
                    time_at(round(seconds, 3)),
                )
            )
    ticks += [("pegged", 1.0, time_at(minutes=20 * step)) for step in range(150)]
    ticks += [("hot", 9 + level / 16, time_at(hours=5)) for level in range(40)]
    ticks += [
        ("old", 2.0 + step % 3, EPOCH + timedelta(hours=step / 4))
        for step in range(-6, 6)
    ]
    ticks += [("lone", 3.0, time_at(7)), ("unpriced", math.nan, time_at(7))]
    ticks += [
        ("ageless", 1.0, datetime(1, 1, 2)),
        ("ageless", 2.0, datetime(2024, 3, 1)),
    ]
    distinct_ticks = list({repr(tick): tick for tick in ticks}.values())
    # The table's key rules out duplicate rows, but every job must still tolerate a few.
    return distinct_ticks + rng.sample(distinct_ticks, 150)


def _generate_envelopes(rng):
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *map(json.dumps, EDGE_CASE_PAYLOADS),
        b'{"hot\xff":"1","timestamp":1}',
    ]
    records, offsets = [], {0: 1 << 33, 1: 0, 2: 5}
    for step in range(500):
        sent_at = time_at(20 * step + rng.choice([0, 0, -45]))
        event_time = sent_at - timedelta(
            seconds=rng.choice([0, 0, 0.0004, 60, 60.5, 700, 3600, 90_000])
        )
        epoch_millis = (event_time - EPOCH) // timedelta(milliseconds=1)
        prices = {
            name: rng.choice(PRICE_STRINGS)
            for name in rng.sample([*EDGE_CASE_NAMES, "old", "lone"], 2)
        }
        candidates = [make_flat_message(event_time, **prices)] * 6 + [
            _generate_trade_message(rng, timestamp=epoch_millis)
        ]
        candidates += [
            json.dumps(candidates[-1]),
            rng.choice(records)[6] if records else None,
        ]
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 1000])
        value = payloads[step] if step < len(payloads) else rng.choice(candidates)
        topic = "smoke_test" if step > 480 else "market_data"
        records.append(
            make_envelope(offsets[partition], value, sent_at, partition, topic)
        )
    records.append(
        make_envelope(
            offsets[2] + 1,
            make_flat_message(time_at(), early=1),
            datetime(2024, 2, 28),
            2,
        )
    )
    return records + rng.sample(records, 40)


def _generate_delivery_reports(rng, envelopes):
    reports = [
        (time_at(600 * step), None, None, None, None, rng.choice("ab "))
        for step in range(20)
    ]
    for offset, partition, topic, sent_at, *_ in rng.choices(envelopes, k=600):
        reported_at = sent_at + timedelta(
            seconds=rng.choice([0, 1, 60, -60, 60.000001, -61, 500])
        )
        position = (
            topic,
            rng.choice([partition] * 9 + [None]),
            offset + rng.choice([0] * 9 + [7]),
        )
        confirmed_at = rng.choice([sent_at] * 5 + [None, time_at()])
        reports.append(
            (reported_at, *position, confirmed_at, rng.choice([None] * 20 + [""]))
        )
    return reports + reports[:30]


def _generate_raw_frames(rng):
    frames = []
    for step in range(600):
        feed = rng.choice(["crypto", "crypto", "stock", "stock", "stock", "forex"])
        prices_json = json.dumps(
            {name: rng.choice(PRICE_STRINGS) for name in rng.sample(EDGE_CASE_NAMES, 2)}
        )
        default_payload = prices_json if feed == "crypto" else '{"type":"ping"}'
        payload = rng.choice(
            [default_payload] * 4
            + [_generate_trade_message(rng), rng.choice(EDGE_CASE_PAYLOADS)]
        )
        frames.append(
            (rng.choice([1, 1, 1, 2, 3]), feed, payload, time_at(step // 3 * 61.999999))
        )
    return [*frames, *frames[:25], (4, "stock", '{"type":"ping"}', time_at())]


def _generate_read_requests(rng, ticks):
    def random_price_bound():
        return rng.choice(
            [None, math.nan, math.inf, *(tick[1] for tick in rng.sample(ticks, 9))]
        )

    def random_timestamp():
        return rng.choice(
            [
                None,
                time_at(-5),
                time_at(days=9),
                *(tick[2] for tick in rng.sample(ticks, 9)),
            ]
        )

    names = [*EDGE_CASE_NAMES, "old", "unknown", None]
    return [
        (
            request_id,
            rng.choice(names),
            random_price_bound(),
            random_price_bound(),
            random_timestamp(),
        )
        for request_id in range(600)
    ]


def generate_tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    ticks = _generate_stored_ticks(rng)
    envelopes = _generate_envelopes(rng)
    replayed_ticks = [
        (name, repr(price), ts + timedelta(microseconds=999))
        for name, price, ts in ticks
    ]
    incoming_ticks = rng.sample(replayed_ticks, 60) + [
        (
            rng.choice([*EDGE_CASE_NAMES, None]),
            rng.choice(PRICE_STRINGS),
            time_at(rng.randrange(900) * 300.0004),
        )
        for _ in range(600)
    ]
    incoming_ticks += [("hot", "1", None), (None, None, None), *incoming_ticks[:90]]
    return {
        "stored_ticks": ticks,
        "envelopes": envelopes,
        "delivery_reports": _generate_delivery_reports(rng, envelopes),
        "raw_frames": _generate_raw_frames(rng),
        "read_requests": _generate_read_requests(rng, ticks),
        "tick_batches": [(rng.randrange(12) * 10, *tick) for tick in incoming_ticks],
        "tick_reviews": [
            (*tick, rng.choice([not 9 < tick[1] < 11] * 9 + [None])) for tick in ticks
        ],
        "subscriptions": [
            (
                rng.randrange(1, 6),
                "crypto",
                rng.choice([*EDGE_CASE_NAMES, "ABC", "{XYZ}", None]),
            )
            for _ in range(30)
        ],
        "socket_events": [
            (
                rng.randrange(2, 7),
                "stock",
                event_type,
                time_at(rng.randrange(3)),
                code,
                None,
            )
            for event_type in ["open", "close", "close", "error", "error", "Close"]
            for code in [None, None, 1000, 1006]
        ],
        "saved_offsets": [
            (
                commit,
                "market_data",
                partition,
                start_offset + 90 * commit,
                time_at(500 * commit - 600),
            )
            for commit in range(12)
            for partition, start_offset in [(0, 1 << 33), (1, 0), (9, 4)]
        ],
    }
