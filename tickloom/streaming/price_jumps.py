"""Alerts for sudden price moves."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom import files
from tickloom.functions.clock import to_micros, truncate_millis
from tickloom.operators.series import PartitionedSeries, running_max
from tickloom.operators.ticks import filter_positive_ticks, stored_forms
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_KEY
from tickloom.sources.outputs import AppendLog, RollupTable, keep_max_per_key
from tickloom.streaming.runner import parse_batch_id, start_stream
from tickloom.workspace import cached


@dataclass(frozen=True)
class PriceJumpDetector:
    """Emits one alert per relative price change above ``threshold`` between in-order ticks.

    A tick is in order if it is newer than all previously received ticks for its asset. Each one is
    compared with the previous in-order tick. The latest price per asset is stored in a table
    because a keyed stateful operator would cause skew, sending all of a micro-batch's ticks for
    the busiest asset to a single task.
    """

    spark: SparkSession
    folder: str
    threshold: float = 0.02

    @staticmethod
    def order() -> list[Column]:
        """Return the required tick order across triggers. A large source batch may span several."""
        return [col("batch_id"), truncate_millis(col("ts")), col("name")]

    @property
    def alerts(self) -> AppendLog:
        """The alert log, which other jobs can read as a file stream."""
        schema = (
            "name string, ts timestamp_ntz, price double, batch_id bigint, "
            "previous_price double, previous_ts timestamp_ntz"
        )
        return AppendLog(self.spark, f"{self.folder}/alerts", schema)

    @property
    def last_prices(self) -> RollupTable:
        """The state table holding the latest in-order tick per asset."""
        keep_latest = keep_max_per_key(["name"], ["ts"])
        return RollupTable(
            self.spark, f"{self.folder}/last_prices", STORED_TICKS_SCHEMA, keep_latest
        )

    def start(
        self, batches: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Monitor a stream of tick batches. The query fails if a trigger violates :meth:`order`."""

        # Write alerts before updating state so that a failure at any point is safe: a replayed
        # batch finds its alerts already written.
        def process_batch(batch_df: DataFrame, label: str) -> None:
            self._check_order(batch_df, label)
            with cached(self._first_arrivals(batch_df)) as deduped_ticks:
                self.alerts.add(self._jumps(deduped_ticks), label)
                new_ticks = deduped_ticks.filter(col("batch_id").isNotNull()).select(
                    TICK_KEY
                )
                self.last_prices.add(self.last_prices.combine(new_ticks), label)

        return start_stream(
            filter_positive_ticks(stored_forms(batches)),
            process_batch,
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self.alerts.read()

    def _check_order(self, ticks: DataFrame, label: str) -> None:
        """Validate that the micro-batch starts after the previous high-water mark.

        The new mark is saved for the next micro-batch to check, alternating between two files.
        """
        micro_batch_id = parse_batch_id(label)
        sort_key = struct("batch_id", to_micros(col("ts")), "name")
        min_key, max_key = ticks.agg(F.min(sort_key), F.max(sort_key)).first()
        current_path, previous_path = (
            f"{self.folder}/reached/{i % 2}"
            for i in (micro_batch_id, micro_batch_id - 1)
        )
        high_water_mark = (
            json.loads(files.read_text(self.spark, previous_path))
            if micro_batch_id
            else None
        )
        if min_key and high_water_mark and list(min_key) <= high_water_mark:
            raise ValueError(
                f"batch {min_key[0]} arrived out of order, after batch {high_water_mark[0]}"
            )
        files.write_text(
            self.spark, current_path, json.dumps(max_key or high_water_mark)
        )

    def _first_arrivals(self, ticks: DataFrame) -> DataFrame:
        """Deduplicate incoming and stored ticks by name and timestamp, keeping the first arrival.

        Ticks from the state table have a null ``batch_id``.
        """
        first_arrival = F.min(
            struct("batch_id", (-col("price")).alias("descending"), "price")
        )
        return (
            ticks.unionByName(self.last_prices.read(), allowMissingColumns=True)
            .groupBy("name", "ts")
            .agg(
                first_arrival["price"].alias("price"),
                first_arrival["batch_id"].alias("batch_id"),
            )
        )

    def _jumps(self, deduped_ticks: DataFrame) -> DataFrame:
        price = col("price")
        previous_price = col("newest.price")
        exceeds_threshold = ~price.between(
            previous_price * (1 - self.threshold), previous_price * (1 + self.threshold)
        )
        return (
            PartitionedSeries(deduped_ticks, ["name"], ["batch_id", "ts"])
            .running(newest=running_max(struct("ts", "price"), exclusive=True))
            .filter((col("ts") > col("newest.ts")) & exceeds_threshold)
            .withColumns(
                {"previous_price": previous_price, "previous_ts": col("newest.ts")}
            )
            .drop("newest")
        )
