"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# File name marker for output that this run writes and may delete. Unmarked files are left alone.
RUN_MARK = f"run{uuid.uuid4().hex[:16]}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if missing, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file in ``folder``, keyed by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, which determines its processing order in a file stream."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def with_run_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to include ``RUN_MARK`` in its output file names."""
    return writer.option("mapreduce.output.basename", f"part-{RUN_MARK}")


def remove_if_own(spark: SparkSession, path: str) -> bool:
    """Delete a file or directory if its name contains ``RUN_MARK``; return True if deleted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return RUN_MARK in hadoop_path.getName() and fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    folder = make_folder(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move ``path`` to ``new_path``, which must not exist, creating missing parent directories."""
    fs, target_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, path)[1], target_path):
        raise OSError(f"could not publish {path} as {new_path}")


def write_once(rows: DataFrame, parent: str, name: str, **options) -> None:
    """Write ``rows`` as Parquet to ``parent/name``, unless that directory already exists.

    The data is staged in a hidden directory and renamed on completion. The write is therefore
    atomic for readers, and retrying after a failure neither duplicates nor overwrites rows.
    """
    spark = rows.sparkSession
    if exists(spark, f"{parent}/{name}"):
        return
    staging_path = f"{parent}/_unfinished-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(staging_path)
    rename(spark, staging_path, f"{parent}/{name}")
