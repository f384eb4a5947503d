"""Materialize intermediate results between phases of a long job and free their shuffle files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom import files
from tickloom.workspace import materialize, get_scratch_root

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write completes, instead of at garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage, so they survive executor loss, and read them back."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize like :func:`keep`, bucketed so that grouping by ``key`` needs no shuffle.

    Bucketing requires a catalog table. The catalog entry is dropped immediately, which does not
    affect the data files or the returned DataFrame.
    """
    spark = rows.sparkSession
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = files.make_temporary_folder(spark, get_scratch_root(spark), label)
    table_name = f"{label}_{uuid.uuid4().hex}"
    with _shuffle_cleanup(spark):
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, format="parquet", path=path)
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
