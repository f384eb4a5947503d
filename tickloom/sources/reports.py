"""Side outputs of jobs: quarantined records, notices, progress and model quality metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import create_map, explode, lit

from tickloom import schemas
from tickloom.sources.outputs import AppendLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportLogs:
    """Append-only report logs under one directory, which multiple jobs may share."""

    spark: SparkSession
    folder: str

    @property
    def malformed_frames(self) -> AppendLog:
        """The frames that a producer could not publish."""
        return self._log(
            "malformed_frames", f"{schemas.RAW_FRAMES_SCHEMA}, reason string"
        )

    @property
    def closed_notices(self) -> AppendLog:
        """A market-closed notice for each heartbeat that the stock producer filtered out."""
        return self._log(
            "closed_notices",
            "connection_id bigint, received_at timestamp_ntz, time_label string",
        )

    @property
    def sends(self) -> AppendLog:
        """Per-message delivery reports from producers that log sends, with each frame's source."""
        return self._log("sends", schemas.SEND_LOG_SCHEMA)

    @property
    def rejected_records(self) -> AppendLog:
        """Rejected records with their raw payload, and individual ticks with an invalid price."""
        return self._log(
            "rejected_records",
            f"{schemas.RECORD_KEY_SCHEMA}, msg_ts timestamp_ntz, reason string, msg_value binary, "
            "name string, price string, ts timestamp_ntz",
        )

    @property
    def unstorable_ticks(self) -> AppendLog:
        """Tick batch rows that cannot be converted to the storage schema."""
        return self._log(
            "unstorable_ticks", f"{schemas.TICK_BATCHES_SCHEMA}, reason string"
        )

    @property
    def journal(self) -> AppendLog:
        """An audit log of every record read by a journalling consumer, with trigger and ticks."""
        ticks_type = "array<struct<name:string,price:string,ts:timestamp_ntz>>"
        return self._log(
            "journal",
            f"{schemas.RECORD_KEY_SCHEMA}, trigger string, ticks {ticks_type}",
        )

    @property
    def saved_offsets(self) -> AppendLog:
        """The offsets that a resumed consumer reached."""
        return self._log("saved_offsets", schemas.SAVED_OFFSETS_SCHEMA)

    @property
    def model_quality(self) -> AppendLog:
        """Evaluation metrics for each fitted model on held-out data."""
        return self._log("model_quality", "model string, measure string, value double")

    def note_quality(
        self, model: str, metrics: Mapping[str, float | None], label: str
    ) -> None:
        """Log a model's evaluation metrics and append them to :attr:`model_quality`."""
        log.info("quality of %s: %s", model, dict(metrics))
        metrics_map = create_map(
            *(lit(item) for pair in metrics.items() for item in pair)
        )
        metric_rows = self.spark.range(1, numPartitions=1).select(
            lit(model).alias("model"),
            explode(metrics_map.cast("map<string,double>")).alias("measure", "value"),
        )
        self.model_quality.add(metric_rows, label)

    def _log(self, name: str, schema: str) -> AppendLog:
        return AppendLog(self.spark, f"{self.folder}/{name}", schema)
