"""Staging of landed files in the order or size that a streaming job requires.

Spark splits a file stream into micro-batches of whole files, oldest first. Rows are distributed
arbitrarily across landed files, so jobs that need ordering or a row limit read staged copies.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom import files
from tickloom.sources.landed import stream_files

ROWS_PER_SORTED_FILE = 2_000_000


def count_rows_per_file(spark: SparkSession, path: str, schema: str) -> dict[str, int]:
    """Return row counts by URI for non-empty Parquet files at ``path``, reading no data columns."""
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    return dict(df.groupBy(col("_metadata.file_path")).count().collect())


def read_files(spark: SparkSession, uris: Sequence[str], schema: str) -> DataFrame:
    """Read the Parquet files at ``uris``, as returned by :func:`count_rows_per_file`."""
    return spark.read.schema(schema).parquet(*map(unquote, uris))


@dataclass(frozen=True)
class StagedCopies:
    """A directory of staged copies, each with a manifest of its source files."""

    spark: SparkSession
    folder: str

    def sources(self) -> set[str]:
        """Return the URIs of the landed files that have already been staged."""
        copy_ids = files.list_names(self.spark, self.folder)
        manifests = (
            files.read_text(self.spark, f"{self.folder}/{copy_id}/_sources")
            for copy_id in copy_ids
        )
        return {uri for manifest in manifests for uri in json.loads(manifest)}

    def add(self, df: DataFrame, source_uris: Sequence[str], **options) -> None:
        """Stage ``df`` atomically, setting file mtimes so a stream reads it in partition order."""
        copy_id = uuid.uuid4().hex
        temp_dir = f"{self.folder}/_unfinished-{copy_id}"
        df.write.options(**options).parquet(temp_dir)
        part_files = sorted(
            files.list_names(self.spark, temp_dir),
            key=lambda name: int(name.split("-")[1]),
        )
        for mtime_ms, part_file in enumerate(
            part_files, time.time_ns() // 1_000_000 - len(part_files)
        ):
            files.set_modification_time(self.spark, f"{temp_dir}/{part_file}", mtime_ms)
        files.write_text(
            self.spark, f"{temp_dir}/_sources", json.dumps(list(source_uris))
        )
        files.rename(self.spark, temp_dir, f"{self.folder}/{copy_id}")


@dataclass(frozen=True)
class SortedBacklog:
    """A streaming source that orders the rows landed at ``path`` across micro-batches.

    All rows landed between two refreshes are range-partitioned together. Rows that tie on
    ``order`` go to the same file, and therefore the same micro-batch.
    """

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str | Column]
    folder: str

    def refresh(self) -> None:
        """Range-partition and stage newly landed files, with at least one partition per file."""
        staged_copies = StagedCopies(
            self.spark, files.make_folder(self.spark, self.folder)
        )
        row_counts = count_rows_per_file(self.spark, self.path, self.schema)
        if new_files := sorted(row_counts.keys() - staged_copies.sources()):
            num_partitions = max(
                len(new_files),
                math.ceil(sum(map(row_counts.get, new_files)) / ROWS_PER_SORTED_FILE),
            )
            df = read_files(self.spark, new_files, self.schema)
            staged_copies.add(
                df.repartitionByRange(num_partitions, *self.order), new_files
            )

    def stream(self, files_per_trigger: int | None = None) -> DataFrame:
        """Return a stream of all rows landed so far, plus any staged by later refreshes."""
        self.refresh()
        return stream_files(
            self.spark,
            self.folder,
            self.schema,
            files_per_trigger,
            recursiveFileLookup=True,
        )

    def feed(self, query: StreamingQuery, interval_seconds: float | None) -> None:
        """Wait for ``query`` to terminate, refreshing every ``interval_seconds`` if set."""
        while query.awaitTermination(interval_seconds) is False:
            self.refresh()
