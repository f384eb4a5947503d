"""Incremental aggregate views that count each tick exactly once, even if late or duplicated.

Spark's built-in streaming deduplication must either keep every tick in its state store or drop
late data. These views instead store processed ticks in a tick table and deduplicate each batch
against only its own time range. Each trigger aggregates the new ticks and merges the result into
the view.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import files
from tickloom.functions.clock import (
    MINUTE,
    to_utc_date,
    floor_time,
    micros_between,
    period_index,
    add_micros,
)
from tickloom.operators.bars import (
    BAR_STATE_SCHEMA,
    build_bars,
    merge_bars,
    format_bars,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.schemas import TICK_KEY
from tickloom.sources.outputs import RollupTable
from tickloom.sources.tick_table import TickTable
from tickloom.streaming.runner import start_stream
from tickloom.workspace import cached


@dataclass(frozen=True)
class TickView(ABC):
    """An aggregate view of a stream's distinct positive ticks, stored under ``folder``."""

    spark: SparkSession
    folder: str

    partial_schema: ClassVar[str]

    @abstractmethod
    def summarise(self, ticks: DataFrame) -> DataFrame:
        """Compute partial aggregates from deduplicated ticks."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from disjoint sets of ticks."""

    def present(self, summary: DataFrame) -> DataFrame:
        """Convert the merged aggregates to the output schema."""
        return summary

    def start(
        self, ticks: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the view from a stream of ticks in storage format."""
        seen_ticks = TickTable(self.spark, f"{self.folder}/ticks")

        # Write aggregates before marking ticks as seen so that a failure at any point is safe: a
        # replayed batch finds its aggregates already written.
        def update_view(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df) as batch_ticks, cached(
                seen_ticks.missing(batch_ticks)
            ) as new_ticks:
                self._rollup.add(self.summarise(new_ticks), label)
                seen_ticks.append(new_ticks)

        return start_stream(
            filter_positive_ticks(ticks).select(TICK_KEY),
            update_view,
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the view as of the last completed trigger."""
        return self.present(self._rollup.read())

    @property
    def _rollup(self) -> RollupTable:
        return RollupTable(
            self.spark, f"{self.folder}/summary", self.partial_schema, self.combine
        )


@dataclass(frozen=True)
class LiveBars(TickView):
    """Price bars that are updated when late ticks arrive."""

    period: int = MINUTE

    partial_schema = BAR_STATE_SCHEMA

    def summarise(self, ticks: DataFrame) -> DataFrame:
        return build_bars(ticks, self.period)

    def combine(self, partials: DataFrame) -> DataFrame:
        return merge_bars(partials)

    def present(self, summary: DataFrame) -> DataFrame:
        return format_bars(summary)


@dataclass(frozen=True)
class SlidingStats(TickView):
    """Mean, low and high price per asset over windows of ``steps * step``, sliding by ``step``."""

    step: int = 5 * MINUTE
    steps: int = 3

    partial_schema = (
        "name string, window_start timestamp_ntz, ticks bigint, total double, "
        "low_price double, high_price double"
    )

    def summarise(self, ticks: DataFrame) -> DataFrame:
        panes = ticks.groupBy(
            "name", floor_time(col("ts"), self.step).alias("pane")
        ).agg(
            count("*").alias("ticks"),
            F.sum("price").alias("total"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        window_starts = array(
            *(add_micros(col("pane"), -i * self.step) for i in range(self.steps))
        )
        return self.combine(panes.withColumn("window_start", explode(window_starts)))

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("name", "window_start").agg(
            F.sum("ticks").alias("ticks"),
            F.sum("total").alias("total"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )

    def present(self, summary: DataFrame) -> DataFrame:
        mean_price = (col("total") / col("ticks")).alias("mean_price")
        return summary.select(
            "name", "window_start", "ticks", mean_price, "low_price", "high_price"
        )


@dataclass(frozen=True)
class ActivitySessions(TickView):
    """Per-asset session windows of ticks at most ``gap`` apart. A late tick may merge sessions."""

    gap: int = 5 * MINUTE

    partial_schema = (
        "name string, started_at timestamp_ntz, ended_at timestamp_ntz, ticks bigint, "
        "low_price double, high_price double"
    )

    def summarise(self, ticks: DataFrame) -> DataFrame:
        # Ticks in the same gap-sized time bucket always belong to the same session, so
        # pre-aggregate to one row per asset and bucket before sorting.
        partial_sessions = ticks.groupBy("name", period_index(col("ts"), self.gap)).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("ticks"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        return self.combine(partial_sessions)

    def combine(self, partials: DataFrame) -> DataFrame:
        asset_window = Window.partitionBy("name").orderBy("started_at")
        previous_max_end = F.max("ended_at").over(
            asset_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partials.withColumn(
                "opens", micros_between(previous_max_end, col("started_at")) > self.gap
            )
            .withColumn("session", count_if("opens").over(asset_window))
            .groupBy("name", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("ticks").alias("ticks"),
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
            )
            .drop("session")
        )


@dataclass(frozen=True)
class RangeBreakouts(TickView):
    """Assets whose live ticks break out of the price range of their latest stored day."""

    ranges: DataFrame

    partial_schema = (
        "name string, direction string, limit_price double, ticks bigint, "
        "first struct<ts:timestamp_ntz,price:double>"
    )

    @classmethod
    def against(cls, history: DataFrame, folder: str) -> RangeBreakouts:
        """Create the view from stored tick ``history``. Restarts reuse the original ranges."""
        ticks_by_day = filter_positive_ticks(history).groupBy(
            "name", to_utc_date(col("ts"))
        )
        ranges = (
            ticks_by_day.agg(
                F.max("ts").alias("stored_until"),
                F.min("price").alias("low"),
                F.max("price").alias("high"),
            )
            .groupBy("name")
            .agg(F.max(struct("stored_until", "low", "high")).alias("last_day"))
            .select("name", "last_day.*")
        )
        files.write_once(ranges, folder, "ranges")
        spark = history.sparkSession
        return cls(
            spark, folder, spark.read.schema(ranges.schema).parquet(f"{folder}/ranges")
        )

    def summarise(self, ticks: DataFrame) -> DataFrame:
        is_above_high = col("price") > col("high")
        breakouts = (
            lookup_join(ticks, self.ranges, ["name"], is_written=True)
            .filter("ts > stored_until AND price NOT BETWEEN low AND high")
            .select(
                "name",
                when(is_above_high, "up").otherwise("down").alias("direction"),
                when(is_above_high, col("high"))
                .otherwise(col("low"))
                .alias("limit_price"),
                lit(1).alias("ticks"),
                struct("ts", "price").alias("first"),
            )
        )
        return self.combine(breakouts)

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("name", "direction", "limit_price").agg(
            F.sum("ticks").alias("ticks"), F.min("first").alias("first")
        )

    def present(self, summary: DataFrame) -> DataFrame:
        first_tick_columns = {
            "first_ts": col("first.ts"),
            "first_price": col("first.price"),
        }
        return summary.withColumns(first_tick_columns).drop("first")
