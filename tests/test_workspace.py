"""Tests for scratch storage and idempotent output writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import assert_same_rows, create_df
from tickloom.sources.outputs import AppendLog, RollupTable, keep_max_per_key
from tickloom.workspace import materialize, get_scratch_root

COUNTS_SCHEMA = "name string, n bigint"


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    assert get_scratch_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session("yarn"))


def test_materialized_rows_are_read_from_scratch_root(spark):
    df = materialize(spark.range(5), "numbers")
    root = get_scratch_root(spark).removeprefix("file:")
    assert df.count() == 5
    assert df.inputFiles() and all(root in path for path in df.inputFiles())


def test_append_log_is_idempotent_per_label(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), COUNTS_SCHEMA)
    assert log.read().count() == 0
    for label in ["first", "second", "first"]:
        log.add(create_df(spark, COUNTS_SCHEMA, [(label, 1)]), label)
    assert_same_rows(log.read(), [("first", 1), ("second", 1)])


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint")
    failing_column = when(col("id") < 90, col("id")).otherwise(raise_error(lit("lost")))
    with pytest.raises(PySparkException):
        log.add(spark.range(100).select(failing_column.alias("id")), "batch")
    assert log.read().count() == 0
    log.add(spark.range(100), "batch")
    assert log.read().count() == 100


def test_rollup_applies_updates_exactly_once_across_snapshots(spark, tmp_path):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("n").alias("n"))

    table = RollupTable(
        spark, str(tmp_path / "sums"), COUNTS_SCHEMA, sum_by_name, snapshot_every=2
    )
    assert table.read().count() == 0
    for batch_id in [0, 1, 1, 2, 0, 2, 3, 3, 4, 5]:
        table.add(
            create_df(
                spark, COUNTS_SCHEMA, [("all", 1), (f"odd-{batch_id % 2}", batch_id)]
            ),
            f"batch-{batch_id}",
        )
    assert_same_rows(table.read(), [("all", 6), ("odd-0", 6), ("odd-1", 9)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 2
    assert sorted(path.name[-1] for path in (tmp_path / "sums").iterdir()) == [
        "0",
        "2",
        "3",
    ]


def test_keep_max_per_key_preserves_whole_rows(spark):
    df = create_df(
        spark, "note string, name string, n bigint", [("z", "a", 1), ("y", "a", 2)]
    )
    assert_same_rows(keep_max_per_key(["name"], ["n"])(df), [("y", "a", 2)])
