"""Tests that compare bulk reads with a brute-force scan of all ticks for each request."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, time_at, create_df
from tickloom.operators import reads
from tickloom.operators.joins import BROADCAST_BYTES_SETTING, as_of_join
from tickloom.operators.reads import answer_alerts, answer_as_of, answer_range_reads
from tickloom.operators.sizing import TASK_ROWS_SETTING
from tickloom.operators.slicing import SLICE_ROWS_SETTING
from tickloom.schemas import READ_REQUESTS_SCHEMA, STORED_TICKS_SCHEMA

RNG = random.Random(9)
TICKS = sorted(
    {(time_at(RNG.randrange(300)), float(RNG.randrange(1, 400))) for _ in range(600)}
)

# Enough requests for one asset to produce three levels of price bands. A third are identical.
REQUESTS = [
    (
        float(low),
        float(low + RNG.choice([-1, 0, 1, 5, 40, 400])),
        time_at(RNG.randrange(-5, 305)),
    )
    for low in RNG.choices(range(400), k=1_200)
] + [(100.0, 102.0, time_at(150))] * 600


@pytest.fixture
def tables(spark, configure):
    configure(SLICE_ROWS_SETTING, 100)
    requests = [
        (request_id, "a", *request) for request_id, request in enumerate(REQUESTS)
    ]
    ticks = [("a", price, ts) for ts, price in TICKS]
    return create_df(spark, READ_REQUESTS_SCHEMA, requests), create_df(
        spark, STORED_TICKS_SCHEMA, ticks
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, configure):
    if request.param == "shuffled":
        configure(BROADCAST_BYTES_SETTING, 0)


def test_alerts_match_first_subsequent_tick_in_range(tables, either_way):
    expected = []
    for request_id, (low, high, as_of) in enumerate(REQUESTS):
        matches = (
            (price, ts) for ts, price in TICKS if ts > as_of and low <= price <= high
        )
        expected.append((request_id, *next(matches, (None, None))))
    assert_same_rows(answer_alerts(*tables), expected)


@pytest.fixture
def joined(monkeypatch):
    """Capture the two DataFrames that a read passes to the as-of join."""
    join_inputs = {}

    def spy_as_of_join(probes, facts, *args, **kwargs):
        join_inputs.update(probes=probes, facts=facts)
        return as_of_join(probes, facts, *args, **kwargs)

    monkeypatch.setattr(reads, "as_of_join", spy_as_of_join)
    return join_inputs


def test_alerts_prune_non_candidate_ticks_before_join(spark, either_way, joined):
    ticks = create_df(
        spark,
        STORED_TICKS_SCHEMA,
        [("a", 1.0 + n % 3, time_at(n)) for n in range(3_000)],
    )
    requests = [(1, "a", 2.0, 3.0, time_at(1_000)), (2, "a", None, 1.0, time_at(2_001))]
    matches = answer_alerts(create_df(spark, READ_REQUESTS_SCHEMA, requests), ticks)
    assert_same_rows(matches, [(1, 3.0, time_at(1_001)), (2, 1.0, time_at(2_004))])
    assert joined["facts"].count() <= 9


def test_alert_band_expansion_limits_partition_size(tables, configure, joined):
    configure(TASK_ROWS_SETTING, 5_000)
    answer_alerts(*tables)
    partition_sizes = joined["probes"].groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 10_000


def test_alerts_handle_ties_duplicates_and_nulls(spark, configure, either_way):
    configure(SLICE_ROWS_SETTING, 3)
    prices = [7.0, 5.0, 6.0, 5.0, 0.0, -1.0, math.nan, math.inf, None]
    ticks = [
        ("a", price, ts) for price in prices for ts in (time_at(1), time_at(2), None)
    ]
    cases = [
        (("a", None, None, time_at()), (5.0, time_at(1))),
        (("a", 5.5, 9.0, time_at(1)), (6.0, time_at(2))),
        (("a", None, None, time_at(2)), (None, None)),
        (("a", 7.0, 5.0, time_at()), (None, None)),
        (("a", None, math.nan, time_at()), (None, None)),
        (("a", None, None, None), (None, None)),
        ((None, None, None, time_at()), (None, None)),
    ]
    requests = [(request_id, *request) for request_id, (request, _) in enumerate(cases)]
    matches = answer_alerts(
        create_df(spark, READ_REQUESTS_SCHEMA, requests * 2),
        create_df(spark, STORED_TICKS_SCHEMA, [*ticks, (None, 1.0, time_at(1))]),
    )
    assert_same_rows(
        matches,
        [(request_id, *expected) for request_id, (_, expected) in enumerate(cases)] * 2,
    )


@pytest.mark.parametrize("count", [0, 12, len(REQUESTS)])
def test_range_read_bounds_are_inclusive(tables, either_way, count):
    requests, ticks = tables
    expected = []
    for request_id, (low, high, _) in enumerate(REQUESTS[:count]):
        matches = sorted((price, ts) for ts, price in TICKS if low <= price <= high)
        min_max = [*matches[0], *matches[-1]] if matches else [None] * 4
        expected.append((request_id, len(matches), *min_max))
    assert_same_rows(
        answer_range_reads(requests.filter(f"request_id < {count}"), ticks), expected
    )


@pytest.mark.parametrize("count", [0, 12, len(REQUESTS)])
def test_as_of_lookups_return_highest_price_at_latest_timestamp(
    tables, either_way, count
):
    requests, ticks = tables
    expected = [
        (
            request_id,
            *max((tick for tick in TICKS if tick[0] <= as_of), default=(None, None)),
        )
        for request_id, (_, _, as_of) in enumerate(REQUESTS[:count])
    ]
    result = answer_as_of(requests.filter(f"request_id < {count}"), ticks)
    assert_same_rows(result.select("request_id", "ts", "price"), expected)


@pytest.mark.parametrize("answer", [answer_range_reads, answer_as_of, answer_alerts])
def test_broadcast_requests_scan_ticks_once(spark, tables, answer):
    requests, ticks = tables
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    answer(requests, ticks.mapInArrow(count_rows, ticks.schema)).collect()
    assert row_counter.value == len(TICKS)
