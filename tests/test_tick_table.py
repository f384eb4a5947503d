"""Tests for tick table deduplication and idempotency under replays and failures."""

import random
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, time_at, create_df, collect_rows
from tickloom import files
from tickloom.jobs.loading import upsert_ticks
from tickloom.operators.reads import read_ticks
from tickloom.operators.sieve import find_duplicate_candidates
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_BATCHES_SCHEMA, TICK_KEY
from tickloom.sources.tick_table import CassandraTickTable, TickTable

FIRST_BATCH = [
    (1, "xrp", "10.0", time_at(20.123456)),
    (1, "xrp", "10.00", time_at(20.123999)),
    (1, "xrp", "9.5", time_at(20.123456)),
    (1, "xrp", "n/a", time_at(21)),
]
SECOND_BATCH = [
    (2, "xrp", "10.0", time_at(20.123456)),
    (2, "xrp", "10.0", time_at(1)),
    (2, "monero", "10.0", time_at(20.123456)),
]


def ticks(spark, rows):
    return create_df(spark, STORED_TICKS_SCHEMA, rows)


def test_upsert_deduplicates_normalized_ticks_and_keeps_distinct_prices(
    spark, table, reports
):
    for label, batch in [
        ("one", FIRST_BATCH),
        ("two", SECOND_BATCH),
        ("one", FIRST_BATCH),
    ]:
        upsert_ticks(
            create_df(spark, TICK_BATCHES_SCHEMA, batch), table, reports, label
        )
    assert table.read().count() == 4
    assert sorted(collect_rows(read_ticks(table.read(), "xrp"))) == [
        (1, "xrp", 9.5, time_at(20.123)),
        (2, "xrp", 10.0, time_at(1)),
        (3, "xrp", 10.0, time_at(20.123)),
    ]
    assert collect_rows(read_ticks(table.read(), "xrp", 9.5, 9.9)) == [
        (1, "xrp", 9.5, time_at(20.123))
    ]
    assert collect_rows(reports.unstorable_ticks.read()) == [
        (*FIRST_BATCH[3], "bad_price")
    ]


TIMES = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59),
    time_at(),
    time_at(60),
    datetime(9999, 12, 31),
]
TICKS = st.tuples(
    st.sampled_from("aA"), st.sampled_from([0.0, -0.0, 1.5]), st.sampled_from(TIMES)
)


@settings(max_examples=6)
@given(st.lists(st.lists(TICKS, max_size=12), min_size=2, max_size=3))
def test_merging_is_set_union(spark, tmp_path_factory, batches):
    table = TickTable(spark, str(tmp_path_factory.mktemp("ticks")))
    for batch in [*batches, batches[0]]:
        table.merge(ticks(spark, batch))
    assert sorted(collect_rows(table.read())) == sorted(set().union(*batches))


def test_batch_spanning_many_days_is_deduplicated(spark, table, as_if_large):
    batch = [("a", 1.0, time_at(day, days=day)) for day in range(40)]
    table.merge(ticks(spark, batch[::2]))
    table.merge(ticks(spark, batch))
    assert_same_rows(table.read(), batch)


def test_deduplication_prunes_partitions_outside_batch_dates(spark, table, capsys):
    table.merge(ticks(spark, [("a", 1.0, time_at(days=day)) for day in range(5)]))
    missing_df = table.missing(ticks(spark, [("b", 1.0, time_at(days=2))]))
    assert {Path(path).parent.name for path in missing_df.inputFiles()} == {
        "tick_date=2024-03-12"
    }
    missing_df.explain("formatted")
    assert "GreaterThanOrEqual(epoch_minute" in capsys.readouterr().out


def test_late_ticks_in_large_batch_do_not_inflate_duplicate_candidates(
    spark, as_if_large
):
    history = [("a", 1.0, time_at(step / 2)) for step in range(150_000)]
    on_time = [("b", 1.0, time_at(75_000 + step / 100)) for step in range(20_000)]
    duplicates = random.Random(1).sample(history, 2_000)
    batch_df = ticks(spark, on_time + duplicates)
    stored_df = ticks(spark, history + on_time[:9])
    candidates = collect_rows(
        find_duplicate_candidates(stored_df, batch_df, 22_000, TICK_KEY)
    )
    assert set(duplicates + on_time[:9]) <= set(candidates) and len(candidates) < 5_000


def list_data_files(table):
    return set(Path(table.location).glob("tick_date=*/*.parquet"))


@pytest.fixture
def littered(spark, table):
    """Write one file to the first date partition and six to the second, and return the ticks."""
    rows = [
        ("a", 1.0, time_at(days=-1)),
        *(("a", 1.0, time_at(second)) for second in range(6)),
    ]
    for row in rows:
        table.append(ticks(spark, [row]))
    return rows


def test_compaction_removes_source_files_and_skips_unfragmented_partitions(
    table, littered
):
    files_before = list_data_files(table)
    table.compact()
    assert (
        len(list_data_files(table)) == 2
        and len(list_data_files(table) & files_before) == 1
    )
    assert set(Path(table.location).rglob("*.parquet")) == list_data_files(table)
    assert_same_rows(table.read(), littered)


@pytest.mark.parametrize(
    "step, calls", [("rename", 1), ("remove_if_own", 0), ("remove_if_own", 3)]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    table, littered, monkeypatch, step, calls
):
    allowed_calls = iter(range(calls))
    original_func = getattr(files, step)

    def fail_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        return original_func(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, step, fail_after_allowed_calls)
        table.compact()
    assert_same_rows(table.read(), littered)

    # The next run completes the compaction without deleting files written by other runs.
    monkeypatch.setattr(files, "RUN_MARK", "nextrun")
    remaining_files = {path.name for path in list_data_files(table)}
    table.compact()
    assert_same_rows(
        table.spark.read.parquet(table.location).select(TICK_KEY), littered
    )
    assert len(list_data_files(table)) == 2
    assert remaining_files <= {
        path.name for path in Path(table.location).rglob("*.parquet")
    }


def test_retracted_ticks_are_not_reinserted(spark, table):
    retracted = [
        ("a", float("nan"), time_at()),
        ("a", -0.0, time_at(days=1)),
        ("a", 9.0, time_at(days=2)),
    ]
    retained = [("a", 1.0, time_at()), ("A", 9.0, time_at(days=2))]
    table.merge(ticks(spark, [retracted[0], ("a", 0.0, time_at(days=1)), retained[0]]))
    for _ in range(2):
        table.retract(ticks(spark, retracted))
        table.merge(ticks(spark, retracted + retained))
        assert_same_rows(table.read(), retained)


def test_orphaned_files_from_crashed_write_are_not_committed(spark, table, tmp_path):
    batch_df = ticks(spark, [("a", 1.0, time_at())])
    crashed_table = TickTable(spark, str(tmp_path / "elsewhere"))
    crashed_table.merge(batch_df)
    # Simulate the files left by a crash between task commit and job commit.
    shutil.copytree(
        crashed_table.location, f"{table.location}/_temporary/0/task_1_0001_m_000000"
    )
    table.merge(batch_df)
    assert table.read().count() == 1


def test_named_table_is_queryable_with_sql_and_can_be_reregistered(spark, tmp_path):
    table = TickTable.named(spark, "market.ticks", str(tmp_path / "ware house's"))
    table.create_if_absent()
    for day in [0, 0, 1]:
        table.merge(ticks(spark, [("a", 1.0, time_at(days=day))]))
        assert spark.table("market.ticks").count() == day + 1
    spark.sql("DROP TABLE market.ticks")
    table.create_if_absent()
    table.create_if_absent()
    assert_same_rows(
        spark.sql("SELECT name, price, ts FROM market.ticks"), table.read()
    )
    assert table.read().count() == 2


@pytest.mark.parametrize("name", ["ticks", "a.b.c", ".ticks"])
def test_table_name_requires_exactly_one_namespace(spark, name):
    with pytest.raises(ValueError, match="namespace.table"):
        TickTable.named(spark, name)


def test_cassandra_table_is_partitioned_by_name_and_clustered_by_price_and_time(spark):
    table = CassandraTickTable(
        spark, "store.example", "market", "ticks", replication_factor=3
    )
    keyspace_ddl, table_ddl = table.definitions()
    assert "replication_factor = '3'" in keyspace_ddl
    assert (
        "PARTITIONED BY (name)" in table_ddl
        and "'price.asc, timestamp.asc'" in table_ddl
    )
    host_key = "spark.sql.catalog.tick_store.spark.cassandra.connection.host"
    assert table.catalog_settings()[host_key] == "store.example"
