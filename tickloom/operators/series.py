"""Window computations over ordered series that are too large for a single task.

A :class:`PartitionedSeries` evaluates windows within evenly sized slices (see :mod:`.slicing`) and
uses a few rows per slice to propagate results across slice boundaries. Results are exact and do
not depend on where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tickloom.operators.sizing import repartition_by_keys
from tickloom.operators.slicing import CUT_COUNT, SLICE, slice_series


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate computed from the start of a series or, if ``reverse``, from its end.

    ``within`` computes it within a slice and ``summary`` aggregates a slice to one value. ``fold``
    aggregates the preceding slices' summaries, and ``merge`` combines that with the local value.
    """

    within: Callable[[PartitionedSeries], Column]
    summary: Callable[[PartitionedSeries], Column]
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reverse: bool
    same_for_ties: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _cumulative_aggregate(
    fold, merge, value: Column, reverse: bool, exclusive: bool
) -> RunningAggregate:
    def within(series: PartitionedSeries) -> Column:
        window = series.window(reverse)
        if exclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return fold(value).over(window)

    return RunningAggregate(
        within, lambda _: fold(value), fold, merge, reverse, not exclusive
    )


def _adjacent_value(
    within: Callable[[PartitionedSeries], Column], value: Column, reverse: bool
) -> RunningAggregate:
    def summarize_slice(series: PartitionedSeries) -> Column:
        agg_fn = min_by if reverse else max_by
        return agg_fn(value, when(value.isNotNull(), struct(*series.order)))

    return RunningAggregate(within, summarize_slice, _last_non_null, coalesce, reverse)


def running_sum(
    value: Column, *, reverse: bool = False, exclusive: bool = False
) -> RunningAggregate:
    """Sum through the current row and its ties or, if ``exclusive``, through the previous row."""
    return _cumulative_aggregate(F.sum, _null_safe_add, value, reverse, exclusive)


def running_min(
    value: Column, *, reverse: bool = False, exclusive: bool = False
) -> RunningAggregate:
    """Compute the minimum over the same window frame as :func:`running_sum`."""
    return _cumulative_aggregate(F.min, least, value, reverse, exclusive)


def running_max(
    value: Column, *, reverse: bool = False, exclusive: bool = False
) -> RunningAggregate:
    """Compute the maximum over the same window frame as :func:`running_sum`."""
    return _cumulative_aggregate(F.max, greatest, value, reverse, exclusive)


def position(*, reverse: bool = False) -> RunningAggregate:
    """Number the rows of each series consecutively, starting at 1."""

    def within(series: PartitionedSeries) -> Column:
        return row_number().over(series.window(reverse)).cast("bigint")

    return RunningAggregate(
        within, lambda _: count("*"), F.sum, _null_safe_add, reverse
    )


def last_known(value: Column) -> RunningAggregate:
    """Forward-fill with the nearest non-null value at or before the current row."""
    return _adjacent_value(
        lambda series: _last_non_null(value).over(series.window()), value, False
    )


def next_known(value: Column) -> RunningAggregate:
    """Backward-fill with the nearest non-null value at or after the current row."""
    return _adjacent_value(
        lambda series: _last_non_null(value).over(series.window(True)), value, True
    )


def lag_value(value: Column) -> RunningAggregate:
    """Get the previous row's ``value``, which must never be null."""
    return _adjacent_value(
        lambda series: lag(value).over(series.window()), value, False
    )


def lead_value(value: Column) -> RunningAggregate:
    """Get the next row's ``value``, which must never be null."""
    return _adjacent_value(
        lambda series: lead(value).over(series.window()), value, True
    )


class PartitionedSeries:
    """``rows`` partitioned by ``keys`` into series, each sorted ascending by ``order``.

    The constructor scans the key and order columns to choose slice boundaries, so materialize
    expensive inputs first. Rows that tie on ``order`` go to the same task. If there may be many,
    pre-aggregate them or pass ``spread_ties``, which supports only inclusive sum, min and max.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        spread_ties: bool = False,
    ):
        self.columns = rows.columns
        self.order = list(order)
        self.keys = list(keys) or ["_series"]
        if not keys:
            # Always 0. A literal would be constant-folded, turning hash joins into nested loops.
            rows = rows.withColumn("_series", F.hash(self.order[0]).bitwiseAND(0))

        self._size = rows.count()
        self.rows, self.is_cut = slice_series(
            rows, self._size, self.keys, self.order, spread_ties
        )

        # A slice containing only ties gets its result from the summaries, so it can be salted.
        self._is_tied = col(SLICE) % 2 == 1 if spread_ties else lit(False)
        self._scatter = (
            [when(self._is_tied, F.hash(*self.columns))] if spread_ties else []
        )

    def window(self, reverse: bool = False) -> WindowSpec:
        """Return a per-slice window in series order, or descending if ``reverse``."""
        order = [desc(column) if reverse else asc(column) for column in self.order]
        return Window.partitionBy(*self.keys, SLICE, *self._scatter).orderBy(*order)

    def running(self, **values: RunningAggregate) -> DataFrame:
        """Return the rows with a column added for each running aggregate."""
        if not all(agg.same_for_ties for agg in values.values()):
            self._require_whole_slices()
        local_cols = {name: agg.within(self) for name, agg in values.items()}
        local = self._in_tasks().withColumns(local_cols)
        if not self.is_cut:
            return local.select(*self.columns, *values)
        merged = [
            agg.merge(when(~self._is_tied, col(name)), col(f"_carried_{name}")).alias(
                name
            )
            for name, agg in values.items()
        ]
        carry_in = broadcast(self._carried(values))
        return local.join(carry_in, [*self.keys, SLICE], "left").select(
            *self.columns, *merged
        )

    def _in_tasks(self) -> DataFrame:
        """Repartition for :meth:`window`, choosing the partition count from the row count."""
        # If no series is split, the slice is a constant that Spark drops from the window's keys.
        slice_keys = [SLICE, *self._scatter] if self.is_cut else []
        return repartition_by_keys(self.rows, self._size, *self.keys, *slice_keys)

    def _require_whole_slices(self) -> None:
        if self._scatter:
            raise ValueError(
                "spread_ties supports only inclusive sums, minima and maxima"
            )

    def _carried(self, values: dict[str, RunningAggregate]) -> DataFrame:
        """Compute carry-in values per slice of a split series: at most three rows per boundary."""

        def build_carry_in(name: str, value: RunningAggregate) -> Column:
            preceding = (
                Window.partitionBy(*self.keys)
                .orderBy(desc(SLICE) if value.reverse else asc(SLICE))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            tie_summary = when(self._is_tied, col(name))
            return value.merge(
                tie_summary, value.fold(col(name)).over(preceding)
            ).alias(f"_carried_{name}")

        return (
            self.rows.filter(col(CUT_COUNT) > 0)
            .groupBy(*self.keys, SLICE)
            .agg(*(agg.summary(self).alias(name) for name, agg in values.items()))
            .select(
                *self.keys, SLICE, *(build_carry_in(*item) for item in values.items())
            )
        )

    def shifted(self, column: str, **offsets: int) -> DataFrame:
        """Add a lead of ``column`` for each offset, or a lag if the offset is negative.

        Rows near a slice boundary are recomputed in a window that contains only boundary rows.
        """

        def build_lead_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lead(column, offset).over(window)
                for name, offset in offsets.items()
            }

        def is_near_boundary(distance: int) -> Column:
            before = lag(SLICE, distance)
            after = lead(SLICE, distance)
            return (
                before.over(self.window()).isNull() | after.over(self.window()).isNull()
            )

        self._require_whole_slices()
        output_cols = [*self.columns, *offsets]
        if not self.is_cut:
            return (
                self._in_tasks()
                .withColumns(build_lead_cols(self.window()))
                .select(output_cols)
            )
        max_offset = max(abs(offset) for offset in offsets.values())
        helper_cols = {
            "_row": row_number().over(self.window()),
            "_incomplete": is_near_boundary(max_offset),
            "_context": is_near_boundary(2 * max_offset),
        }
        local = self._in_tasks().withColumns(
            {**build_lead_cols(self.window()), **helper_cols}
        )
        boundary_rows = (
            local.filter("_context")
            .withColumns(
                build_lead_cols(Window.partitionBy(*self.keys).orderBy(SLICE, "_row"))
            )
            .filter("_incomplete")
        )
        return (
            local.filter("NOT _incomplete")
            .select(output_cols)
            .unionByName(boundary_rows.select(output_cols))
        )

    def runs(self, column: str, keep: Column) -> DataFrame:
        """Find maximal runs of rows with the same non-null ``column`` value, filtered by ``keep``.

        Each run has the keys, ``column``, a ``length`` and three values of the first order column:
        ``started_at``, ``ended_at``, and ``next_at`` (from the row following the run).
        """
        self._require_whole_slices()
        value = col(column)
        at_boundary = col("_opens_slice") | col("next_at").isNull()
        partial_runs = (
            self._runs_within_slices(column)
            .filter(keep | at_boundary)
            .withColumn("_lane", when(at_boundary, -1).otherwise(col(SLICE)))
        )
        window = Window.partitionBy(*self.keys, "_lane").orderBy(SLICE, "_row")
        is_continuation = col("_opens_slice") & value.eqNullSafe(
            lag(value).over(window)
        )
        return (
            partial_runs.withColumns(
                {
                    "_run": count_if(~is_continuation).over(window),
                    "next_at": coalesce("next_at", lead("started_at").over(window)),
                }
            )
            .groupBy(*self.keys, "_lane", "_run", column)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("length").alias("length"),
                max_by("next_at", SLICE).alias("next_at"),
            )
            .filter(keep)
            .drop("_lane", "_run", "_series")
        )

    def _runs_within_slices(self, column: str) -> DataFrame:
        window = self.window()
        value = col(column)
        order_col = col(self.order[0])
        flagged = self._in_tasks().withColumns(
            {
                "_row": row_number().over(window),
                "_opens": ~value.eqNullSafe(lag(value).over(window)),
                "_closes": ~value.eqNullSafe(lead(value).over(window)),
                "next_at": lead(order_col).over(window),
            }
        )
        run_start = when(col("_opens"), struct("_row", order_col.alias("at")))
        return (
            flagged.withColumn("_opening", _last_non_null(run_start).over(window))
            .filter("_closes")
            .select(
                *self.keys,
                SLICE,
                "_row",
                column,
                (col("_opening._row") == 1).alias("_opens_slice"),
                col("_opening.at").alias("started_at"),
                order_col.alias("ended_at"),
                (col("_row") - col("_opening._row") + 1).alias("length"),
                "next_at",
            )
        )
