"""Parquet tables partitioned by UTC day and laid out for efficient time range and key lookups."""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, lit, substring_index

from tickloom import files
from tickloom.functions.clock import MINUTE, to_utc_date, period_index
from tickloom.operators.extent import BatchExtent
from tickloom.operators.joins import is_broadcastable
from tickloom.operators.sizing import (
    SPAN_COLUMN,
    repartition_by_range,
    repartition_by_time_span,
)
from tickloom.sources.swaps import FileSwapLog

DAY_COLUMN = "tick_date"

# Spark cannot skip Parquet row groups on a timestamp_ntz, so the time is also stored as an integer.
MINUTE_COLUMN = "epoch_minute"

# A partition with over MAX_SMALL_FILES small files is compacted into files up to FULL_FILE_BYTES.
# Each output file is sorted by one task, which needs about ten times the file's size in memory.
MAX_SMALL_FILES = 4
SMALL_FILE_BYTES = 32 << 20
FULL_FILE_BYTES = 48 << 20
SPLIT_FILE_BYTES = 8 << 20

# Below this size, rewriting a file is cheaper than the extra compactions caused by skipping it.
SPARED_FILE_BYTES = 1 << 20


def _get_target_file_count(size: int) -> int:
    """Return the number of files to compact ``size`` bytes into.

    Uses small files while their count stays below ``MAX_SMALL_FILES``, otherwise full-size files.
    """
    num_small_files = min(math.ceil(size / SPLIT_FILE_BYTES), MAX_SMALL_FILES - 1)
    return max(num_small_files, math.ceil(size / FULL_FILE_BYTES))


def _select_files_to_compact(file_sizes: dict[str, int]) -> dict[str, int]:
    """Select which of a partition's small files to compact.

    The largest files are skipped if each is at least as large as the rest combined and the result
    stays within the file limit. This avoids rewriting the whole partition for a few late ticks.
    """
    names = sorted(file_sizes, key=file_sizes.get, reverse=True)
    for num_skipped in reversed(range(1, MAX_SMALL_FILES)):
        candidates = {name: file_sizes[name] for name in names[num_skipped:]}
        candidate_bytes = sum(candidates.values())
        is_large_enough = file_sizes[names[num_skipped - 1]] >= max(
            candidate_bytes, SPARED_FILE_BYTES
        )
        if (
            is_large_enough
            and num_skipped + _get_target_file_count(candidate_bytes) <= MAX_SMALL_FILES
        ):
            return candidates
    return file_sizes


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by the date of ``time_column``, with each file sorted by ``order``."""

    spark: SparkSession
    location: str
    schema: str
    time_column: str
    order: Sequence[str]

    @property
    def file_schema(self) -> str:
        """The table schema plus the derived minute and date columns."""
        return f"{self.schema}, {MINUTE_COLUMN} bigint, {DAY_COLUMN} date"

    @property
    def swaps(self) -> FileSwapLog:
        """The swap log used to replace this table's files safely."""
        return FileSwapLog(self.spark, self.location)

    def days(self) -> set[date]:
        """Return the dates that have a partition directory."""
        partition_specs = (
            name.partition("=") for name in files.list_names(self.spark, self.location)
        )
        return {
            date.fromisoformat(day)
            for column, _, day in partition_specs
            if column == DAY_COLUMN
        }

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        return self._scan(selected_days).drop(MINUTE_COLUMN, DAY_COLUMN)

    def file_sizes(self) -> dict[date, list[int]]:
        """Return the file sizes in bytes for each partition."""
        partition_dirs = {
            day: f"{self.location}/{DAY_COLUMN}={day}" for day in self.days()
        }
        return {
            day: [*files.list_file_sizes(self.spark, path).values()]
            for day, path in partition_dirs.items()
        }

    def read_within(self, extent: BatchExtent) -> DataFrame:
        """Read a superset of the rows in ``extent``, pruning other partitions and row groups."""
        rows = self._scan(filter(extent.reaches, self.days()))
        filtered_rows = rows.filter(extent.covers_minute(col(MINUTE_COLUMN)))
        return filtered_rows.drop(MINUTE_COLUMN, DAY_COLUMN)

    def append(
        self, rows: DataFrame, distinct: bool = False, extent: BatchExtent | None = None
    ) -> None:
        """Append ``rows``. If ``distinct`` is set, deduplicate them without an extra shuffle.

        ``extent`` must cover all of ``rows``, and is computed from them if omitted.
        """
        extent = extent or BatchExtent.of(rows, self.time_column)
        partitioned_rows = repartition_by_time_span(
            rows.drop(MINUTE_COLUMN), extent, col(self.time_column)
        )
        new_rows = partitioned_rows.distinct() if distinct else partitioned_rows
        writer = self._writer(self._dated(new_rows.drop(SPAN_COLUMN)))
        # Use a random attempt ID so the commit does not also publish files from a crashed write.
        writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        files.with_run_marker(writer).parquet(self.location, mode="append")

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``, leaving the others unchanged."""
        self.swaps.recover()
        self.swaps.swap(self._writer(self._in_key_ranges(rows)))

    def compact(self, days: Iterable[date] | None = None) -> None:
        """Compact small files in partitions that have too many, leaving other files unchanged."""
        self.swaps.recover()
        selected_days = self.days() if days is None else self.days().intersection(days)
        while files_by_day := {
            day: small_files
            for day in selected_days
            if (small_files := self._small_files(day))
        }:
            old_files = [
                file for small_files in files_by_day.values() for file in small_files
            ]
            self.swaps.swap(self._writer(self._merged(files_by_day)), old_files)
            selected_days = files_by_day

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df``, rewriting only the affected files."""
        self.swaps.recover()
        extent = BatchExtent.of(keys_df, self.time_column)
        rows = self._scan(filter(extent.reaches, self.days()))
        rows_with_file = rows.withColumn(
            "file", substring_index("_metadata.file_path", "/", -2)
        )
        # Hash join with the keys as the build side. A sort-merge join would sort the stored rows.
        hinted_keys = (
            broadcast(keys_df)
            if is_broadcastable(keys_df)
            else keys_df.hint("shuffle_hash")
        )
        affected_files = (
            rows_with_file.join(hinted_keys, keys_df.columns, "left_semi")
            .select("file")
            .distinct()
        )
        if old_files := [row["file"] for row in affected_files.collect()]:
            stored_rows = self._scan_paths(old_files)
            remaining_rows = stored_rows.join(hinted_keys, keys_df.columns, "left_anti")
            self.swaps.swap(
                self._writer(self._in_key_ranges(remaining_rows, stored_rows.count())),
                old_files,
            )

    def _small_files(self, day: date) -> dict[str, int]:
        """Return sizes by path for a partition's files to compact; empty if within the limit."""
        partition_dir = f"{DAY_COLUMN}={day}"
        sizes = files.list_file_sizes(self.spark, f"{self.location}/{partition_dir}")
        small_files = {
            f"{partition_dir}/{name}": size
            for name, size in sizes.items()
            if size < SMALL_FILE_BYTES
        }
        return (
            _select_files_to_compact(small_files)
            if len(small_files) > MAX_SMALL_FILES
            else {}
        )

    def _merged(self, files_by_day: dict[date, dict[str, int]]) -> DataFrame:
        """Read the given files and repartition them into one Spark partition per output file."""

        def read_small_files(*days: date) -> DataFrame:
            names = (name for day in days for name in files_by_day[day])
            return self._scan_paths(names).drop(MINUTE_COLUMN)

        target_counts = {
            day: _get_target_file_count(sum(sizes.values()))
            for day, sizes in files_by_day.items()
        }
        dfs = [
            read_small_files(day).repartitionByRange(n, *self.order)
            for day, n in target_counts.items()
            if n > 1
        ]
        # Single-file days share a shuffle, as Spark runs a union of single partitions in one task.
        if single_file_days := [day for day, n in target_counts.items() if n == 1]:
            dates = lit([str(day) for day in single_file_days]).cast("array<date>")
            partition_id = (array_position(dates, col(DAY_COLUMN)) - 1).cast("int")
            dfs.append(
                read_small_files(*single_file_days).repartitionById(
                    len(single_file_days), partition_id
                )
            )
        return reduce(DataFrame.union, dfs)

    def _in_key_ranges(self, rows: DataFrame, size: int | None = None) -> DataFrame:
        """Range-partition by date and key so partitions span few days and stay bounded despite skew."""
        rows_with_date = self._dated(rows.drop(MINUTE_COLUMN))
        return repartition_by_range(
            rows_with_date,
            rows.count() if size is None else size,
            DAY_COLUMN,
            *self.order,
        )

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(DAY_COLUMN, to_utc_date(col(self.time_column)))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for sorted, date-partitioned output.

        The minute column is added last to keep it out of the shuffle and the sort.
        """
        epoch_minute = period_index(col(self.time_column), MINUTE)
        sorted_rows = rows.sortWithinPartitions(DAY_COLUMN, *self.order)
        return sorted_rows.withColumn(MINUTE_COLUMN, epoch_minute).write.partitionBy(
            DAY_COLUMN
        )

    def _scan(self, days: Iterable[date]) -> DataFrame:
        partition_dirs = [f"{DAY_COLUMN}={day}" for day in sorted(days)]
        rows = self._scan_paths(partition_dirs)
        if partition_dirs and (excluded_files := self.swaps.surplus()):
            rows = rows.filter(
                ~substring_index("_metadata.file_path", "/", -2).isin(excluded_files)
            )
        return rows

    def _scan_paths(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.location}/{name}" for name in names]
        reader = self.spark.read.schema(self.file_schema)
        if paths:
            reader = reader.option("basePath", self.location)
        return reader.parquet(*paths)
