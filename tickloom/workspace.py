"""Shared scratch space and helpers for materializing or caching intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch directory, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def generate_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory for one run's tables and checkpoints."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch directory and read the result back.

    This truncates the lineage, survives executor loss, and allows column pruning in later passes.
    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = files.make_temporary_folder(spark, get_scratch_root(spark), prefix)
    rows.write.mode("append").parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
