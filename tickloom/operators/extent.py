"""Time bounds of a batch, used to limit how much of a table is scanned when comparing the two."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickloom.functions.clock import DAY, HOUR, MINUTE, from_micros, period_index

# Batches with more days than this are filtered by a single time range instead of one per day.
MAX_RANGES = 32

_MINUTES_PER_DAY = DAY // MINUTE
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class BatchExtent:
    """A batch's row count and its first and last epoch minute on each day with data.

    ``hours`` holds sorted ``(epoch hour, row count)`` pairs for the non-empty hours.
    """

    rows: int
    minutes: tuple[tuple[int, int], ...]
    hours: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_column: str = "ts") -> BatchExtent:
        """Compute the extent of ``df`` in a single pass, collecting one row per calendar hour."""
        hourly_stats = sorted(
            df.groupBy(period_index(col(time_column), HOUR).alias("number"))
            .agg(
                count("*").alias("rows"),
                period_index(F.min(time_column), MINUTE).alias("first"),
                period_index(F.max(time_column), MINUTE).alias("last"),
            )
            .collect()
        )
        days = (
            list(day)
            for _, day in groupby(
                hourly_stats, lambda hour: hour["first"] // _MINUTES_PER_DAY
            )
        )
        return cls(
            rows=sum(hour["rows"] for hour in hourly_stats),
            minutes=tuple((day[0]["first"], day[-1]["last"]) for day in days),
            hours=tuple((hour["number"], hour["rows"]) for hour in hourly_stats),
        )

    def reaches(self, day: date) -> bool:
        """Return whether the extent overlaps the given UTC date."""
        epoch_day = day.toordinal() - _EPOCH_ORDINAL
        return any(
            first // _MINUTES_PER_DAY <= epoch_day <= last // _MINUTES_PER_DAY
            for first, last in self.minutes
        )

    def widened(self, minutes: int) -> BatchExtent:
        """Return a copy with each range padded by ``minutes`` on both ends."""
        ranges = ((first - minutes, last + minutes) for first, last in self.minutes)
        return replace(self, minutes=tuple(ranges))

    def whole_days(self) -> BatchExtent:
        """Return a copy with each range replaced by the full day on which it starts."""
        day_starts = (first - first % _MINUTES_PER_DAY for first, _ in self.minutes)
        ranges = (
            (day_start, day_start + _MINUTES_PER_DAY - 1) for day_start in day_starts
        )
        return replace(self, minutes=tuple(ranges))

    def covers_minute(self, minute: Column) -> Column:
        """Build a predicate matching every epoch minute in the batch, and possibly others."""
        return _any_of(minute.between(first, last) for first, last in self._ranges())

    def covers(self, ts: Column) -> Column:
        """Build a predicate matching every timestamp in the batch, and possibly others."""
        return _any_of(
            ts.between(
                from_micros(first * MINUTE), from_micros((last + 1) * MINUTE - 1)
            )
            for first, last in self._ranges()
        )

    def _ranges(self) -> tuple[tuple[int, int], ...]:
        if len(self.minutes) > MAX_RANGES:
            return ((self.minutes[0][0], self.minutes[-1][1]),)
        return self.minutes


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
