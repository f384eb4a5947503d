"""Input sources and output locations for a single run of a built-in job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tickloom import schemas
from tickloom.session import allow_repeated_json_keys
from tickloom.sources.backlog import SortedBacklog
from tickloom.sources.landed import read_table, table_path
from tickloom.sources.reports import ReportLogs
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topics import LandedTopic
from tickloom.workspace import generate_run_path


def get_market_topic(spark: SparkSession, data_dir: str) -> LandedTopic:
    """Allow duplicate JSON keys in the session and return the market data topic in ``data_dir``."""
    allow_repeated_json_keys(spark)
    return LandedTopic(spark, table_path(data_dir, "envelopes"))


def raw_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow duplicate JSON keys in the session and read the WebSocket frames in ``data_dir``."""
    allow_repeated_json_keys(spark)
    return read_table(spark, data_dir, "raw_frames")


@dataclass(frozen=True)
class RunWorkspace:
    """A per-run working directory for a tick table, a topic, reports and checkpoints."""

    spark: SparkSession
    folder: str

    @classmethod
    def begin(cls, spark: SparkSession, label: str) -> RunWorkspace:
        """Allow duplicate JSON keys in the session and return a workspace named after ``label``."""
        allow_repeated_json_keys(spark)
        return cls(spark, generate_run_path(spark, label))

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the run's streaming queries."""
        return f"{self.folder}/checkpoint"

    @property
    def output(self) -> str:
        """The output path for results other than the tick table."""
        return f"{self.folder}/output"

    @property
    def reports(self) -> ReportLogs:
        """The run's quarantine and notice logs."""
        return ReportLogs(self.spark, f"{self.folder}/reports")

    @property
    def table(self) -> TickTable:
        """The run's tick table, in a dedicated namespace. It may not exist yet."""
        namespace = f"run_{self.folder.rpartition('-')[2]}"
        return TickTable.named(self.spark, f"{namespace}.ticks", self.folder)

    def create_table(self, seed_df: DataFrame | None = None) -> TickTable:
        """Create the run's tick table if it does not exist and append ``seed_df`` if provided."""
        self.table.create_if_absent()
        if seed_df is not None:
            self.table.append(seed_df, distinct=True)
        return self.table

    def create_topic(self) -> LandedTopic:
        """Create an empty file-backed topic for the run to publish to."""
        return LandedTopic.create(self.spark, f"{self.folder}/topic")

    def backlog(
        self, data_dir: str, table: str, sort_cols: Sequence[str | Column]
    ) -> SortedBacklog:
        """Return a backlog that streams ``table`` from ``data_dir``, ordered by ``sort_cols``."""
        source_path = table_path(data_dir, table)
        backlog_dir = f"{self.folder}/backlog"
        return SortedBacklog(
            self.spark,
            source_path,
            schemas.TABLE_SCHEMAS[table],
            sort_cols,
            backlog_dir,
        )
