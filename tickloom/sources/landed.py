"""Batch and streaming readers for landed Parquet tables, always using the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import files, schemas

# Maximum micro-batch size when no file limit is set. This bounds how much of a backlog is cached
# per trigger and how much is reprocessed after a failure.
BYTES_PER_TRIGGER = 256 << 30


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir`` as a batch DataFrame."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
        table_path(data_dir, table)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int | None = None,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the files at ``path`` as a stream, passing ``options`` to Spark's file source."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    if files_per_trigger is None:
        options["maxBytesPerTrigger"] = BYTES_PER_TRIGGER
    else:
        options["maxFilesPerTrigger"] = files_per_trigger
    return spark.readStream.load(path, file_format, schema, **options)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``table`` from ``data_dir`` as a streaming DataFrame."""
    path = table_path(data_dir, table)
    return stream_files(spark, path, schemas.TABLE_SCHEMAS[table], files_per_trigger)


def read_frames(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream raw socket frames from the Parquet or JSON Lines files at ``path``.

    A frame's payload may be any text, but a log line that cannot be parsed fails the stream.
    """
    schema = schemas.RAW_FRAMES_SCHEMA
    return stream_files(
        spark, path, schema, files_per_trigger, file_format, mode="FAILFAST"
    )
