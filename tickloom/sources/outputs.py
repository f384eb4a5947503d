"""Idempotent Parquet sinks: replaying a micro-batch does not duplicate rows.

Both sinks add one labelled directory per write and never modify existing files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tickloom import files


@dataclass(frozen=True)
class AppendLog:
    """An append-only table, for example for alerts or quarantined records."""

    spark: SparkSession
    path: str
    schema: str

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless a write with this label has already completed."""
        files.write_once(df, self.path, label)

    def add_if_any(self, df: DataFrame, label: str) -> None:
        """Like :meth:`add`, but skip the write if ``df`` is empty. ``df`` is evaluated twice."""
        if not df.isEmpty():
            self.add(df, label)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return reader.parquet(*paths)


@dataclass(frozen=True)
class RollupTable:
    """A keyed merge-on-read table: updates append partial aggregates that ``combine`` merges.

    The cost of an update therefore depends on its own size, not the table's. ``combine`` must
    preserve its input columns and be associative. After ``snapshot_every`` updates, a snapshot of
    the merged table starts a new generation. A run deletes the generations it created, except for
    the latest two; generations from earlier runs are retained. Supports only one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 64

    def add(self, partials: DataFrame, label: str) -> None:
        """Append ``partials``, unless a recent update already used this label."""
        *previous_dirs, current_dir = self._generations()
        if previous_dirs and files.exists(
            self.spark, f"{previous_dirs[-1]}/update-{label}"
        ):
            return
        files.write_once(partials, current_dir, f"update-{label}")
        num_updates = sum(
            name.startswith("update-")
            for name in files.list_names(self.spark, current_dir)
        )
        if num_updates >= self.snapshot_every:
            self.snapshot()

    def partials(self) -> DataFrame:
        """Return the partial aggregates that :meth:`read` merges."""
        return AppendLog(self.spark, self._generations()[-1], self.schema).read()

    def read(self) -> DataFrame:
        """Return the current merged table. Later updates do not affect the returned DataFrame."""
        return self.combine(self.partials())

    def snapshot(self) -> None:
        """Write the merged table as a new generation, so that reads skip all earlier updates."""
        *expired_dirs, current_dir = self._generations()
        generation_name = (
            f"{files.RUN_MARK}-generation-{_parse_generation_number(current_dir) + 1}"
        )
        files.write_once(self.read(), self.path, generation_name)
        for expired_dir in expired_dirs:
            files.remove_if_own(self.spark, expired_dir)

    def _generations(self) -> list[str]:
        names = {"generation-0", *files.list_names(self.spark, self.path)}
        return [
            f"{self.path}/{name}"
            for name in sorted(names, key=_parse_generation_number)
        ]


def _parse_generation_number(folder: str) -> int:
    return int(folder.rpartition("-")[2])


def keep_max_per_key(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that keeps the row with the highest ``order_by`` per key."""

    def combine(df: DataFrame) -> DataFrame:
        values = struct(*(column for column in df.columns if column not in keys))
        max_rows = df.groupBy(*keys).agg(
            max_by(values, struct(*order_by)).alias("_values")
        )
        return max_rows.select(*keys, "_values.*").select(df.columns)

    return combine
