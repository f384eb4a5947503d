"""Streaming view of records whose delivery was not confirmed in time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, period_index, add_micros
from tickloom.operators.extent import BatchExtent
from tickloom.operators.topic_health import filter_confirmed_reports
from tickloom.schemas import RECORD_KEY_SCHEMA, RECORD_KEY
from tickloom.sources.daily import DayPartitionedTable
from tickloom.sources.outputs import RollupTable
from tickloom.streaming.runner import start_stream
from tickloom.workspace import cached

_RECORD_COLUMNS = [*RECORD_KEY, "msg_ts"]


def _filter_unconfirmed(verdicts: DataFrame) -> DataFrame:
    record_statuses = verdicts.groupBy(_RECORD_COLUMNS).agg(
        bool_or("is_confirmed").alias("is_confirmed")
    )
    return record_statuses.filter("NOT is_confirmed")


@dataclass(frozen=True)
class UnconfirmedSends:
    """Tracks records with no confirmation reported within ``tolerance`` of their send time.

    A stream-stream join requires watermarks, which drop late rows and leave the latest records
    unevaluated. Instead, each record is checked on arrival against stored confirmations in its
    time range, and is removed from the view if a matching confirmation arrives later.
    """

    spark: SparkSession
    folder: str
    tolerance: int = MINUTE

    def start(
        self,
        envelopes: DataFrame,
        reports: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Reconcile a stream of records with the stream of producer delivery reports."""
        combined_stream = envelopes.select(_RECORD_COLUMNS).unionByName(
            filter_confirmed_reports(reports).select(*RECORD_KEY, "reported_at"),
            allowMissingColumns=True,
        )

        def reconcile_batch(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df) as cached_df:
                records = cached_df.filter("msg_ts IS NOT NULL").select(_RECORD_COLUMNS)
                spans = self._spans(cached_df.filter("reported_at IS NOT NULL"))
                self._confirmations.append(spans)
                self._verdicts.add(self._judge(records, spans), label)

        return start_stream(combined_stream, reconcile_batch, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the records that are unconfirmed as of the last completed trigger."""
        return self._verdicts.read().select(_RECORD_COLUMNS)

    def _spans(self, reports: DataFrame) -> DataFrame:
        """Return the first and last report time per record key and tolerance-sized time bucket.

        Reports between the two cannot affect whether a record matches.
        """
        time_bucket = period_index(col("reported_at"), self.tolerance).alias("period")
        return (
            reports.groupBy(*RECORD_KEY, time_bucket)
            .agg(
                F.min("reported_at").alias("first_at"),
                F.max("reported_at").alias("last_at"),
            )
            .drop("period")
        )

    def _judge(self, records: DataFrame, new_spans: DataFrame) -> DataFrame:
        margin_minutes = math.ceil(2 * self.tolerance / MINUTE)
        stored_spans = self._confirmations.read_within(
            BatchExtent.of(records, "msg_ts").widened(margin_minutes)
        )
        unconfirmed = self._join(records.distinct(), stored_spans, "left_anti")
        is_in_range = (
            BatchExtent.of(new_spans, "first_at")
            .widened(margin_minutes)
            .covers(col("msg_ts"))
        )
        pending = (
            self._verdicts.partials()
            .filter(is_in_range & ~col("is_confirmed"))
            .select(_RECORD_COLUMNS)
        )
        confirmed = self._join(pending, new_spans, "left_semi")
        return unconfirmed.withColumn("is_confirmed", lit(False)).unionByName(
            confirmed.withColumn("is_confirmed", lit(True))
        )

    def _join(self, records: DataFrame, spans: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            *(col(f"record.{key}") == col(f"span.{key}") for key in RECORD_KEY),
            col("first_at") <= add_micros(col("msg_ts"), self.tolerance),
            col("last_at") >= add_micros(col("msg_ts"), -self.tolerance),
        ]
        return records.alias("record").join(spans.alias("span"), join_conditions, how)

    @property
    def _confirmations(self) -> DayPartitionedTable:
        schema = f"{RECORD_KEY_SCHEMA}, first_at timestamp_ntz, last_at timestamp_ntz"
        return DayPartitionedTable(
            self.spark, f"{self.folder}/confirmed", schema, "first_at", RECORD_KEY
        )

    @property
    def _verdicts(self) -> RollupTable:
        schema = f"{RECORD_KEY_SCHEMA}, msg_ts timestamp_ntz, is_confirmed boolean"
        return RollupTable(
            self.spark, f"{self.folder}/verdicts", schema, _filter_unconfirmed
        )
