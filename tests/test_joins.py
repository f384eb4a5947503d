"""Test lookup and as-of joins against naive reference implementations."""

import random

import pytest

from tests.support import assert_same_rows, create_df
from tickloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    as_of_join,
    is_broadcastable,
    lookup_join,
)
from tickloom.operators.series import last_known, next_known, running_max


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_join_matches_standard_join(spark, configure, how, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    skewed_df = spark.range(6_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, id % 2, id % 900), 5) AS key"
    )
    lookup_df = spark.range(0, 1_000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_is_broadcastable_accounts_for_string_length(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1_000)
    assert is_broadcastable(create_df(spark, "name string", [("short",), (None,)]))
    assert not is_broadcastable(create_df(spark, "name string", [("long" * 300,)]))


@pytest.mark.parametrize(
    "pick, inclusive, qualifies, choose",
    [
        (last_known, True, int.__le__, max),
        (last_known, False, int.__lt__, max),
        (next_known, True, int.__ge__, min),
        (next_known, False, int.__gt__, min),
    ],
)
def test_as_of_join_selects_nearest_match(
    spark, as_if_large, pick, inclusive, qualifies, choose
):
    rng = random.Random(2)
    right_rows = {
        (rng.choice("aaab"), rng.randrange(60), rng.randrange(9)) for _ in range(120)
    }
    left_rows = [
        (row_id, rng.choice("aaabc"), rng.randrange(-3, 63)) for row_id in range(150)
    ]
    expected = []
    for row_id, key, as_of_time in left_rows:
        matches = [
            row[1:]
            for row in right_rows
            if row[0] == key and qualifies(row[1], as_of_time)
        ]
        expected.append(
            (row_id, key, as_of_time, *choose(matches, default=(None, None)))
        )
    joined_df = as_of_join(
        create_df(spark, "id bigint, key string, asked bigint", left_rows),
        create_df(spark, "key string, known bigint, value bigint", list(right_rows)),
        ["key"],
        "asked",
        "known",
        pick=pick,
        inclusive=inclusive,
    )
    assert_same_rows(joined_df, expected)


def test_as_of_join_supports_running_max(spark):
    right_df = create_df(spark, "value bigint, known bigint", [(9, 1), (3, 2), (12, 5)])
    left_df = create_df(spark, "asked bigint", [(0,), (2,), (5,)])
    joined_df = as_of_join(left_df, right_df, [], "asked", "known", pick=running_max)
    assert_same_rows(joined_df, [(0, None, None), (2, 9, 1), (5, 12, 5)])


def test_rejects_unsupported_join_type_and_conflicting_columns(spark):
    df = create_df(spark, "key string, ts bigint", [])
    with pytest.raises(ValueError, match="'full'"):
        lookup_join(df, df, ["key"], "full")
    with pytest.raises(ValueError, match="both have"):
        as_of_join(df, df, ["key"], "ts", "ts")
