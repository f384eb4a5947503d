"""UTC time arithmetic on ``timestamp_ntz`` columns.

These functions do not depend on the session time zone, so results are the same on every cluster.
Durations are integer microseconds.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the supported range (years 1 to 9999), in epoch microseconds.
FIRST_MICROS = -62_135_596_800 * SECOND
LAST_MICROS = 253_402_300_800 * SECOND - 1

# Decimal type that preserves microsecond precision for each epoch unit.
_EPOCH_DECIMALS = {SECOND: "decimal(18,6)", MILLISECOND: "decimal(18,3)"}


def _epoch_literal() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(end - start, _microsecond_interval())


def add_micros(ts: Column, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return ts + _microsecond_interval() * micros


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(_epoch_literal(), ts)


def from_micros(micros: Column | int) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return add_micros(_epoch_literal(), micros)


def to_instant(ts: Column) -> Column:
    """Convert ``ts`` to ``timestamp_ltz``, which watermarks and connectors require."""
    return timestamp_micros(to_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` column to ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(instant))


def datetime_to_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        microseconds=1
    )


def timestamp_literal(dt: datetime) -> Column:
    """Build a UTC timestamp literal. ``lit`` would interpret ``dt`` in the system time zone."""
    return from_micros(datetime_to_micros(dt))


def micros_into_period(ts: Column, period: int) -> Column:
    """Return the offset of ``ts`` within its epoch-aligned period, in microseconds."""
    return pmod(to_micros(ts), lit(period))


def floor_time(ts: Column, period: int) -> Column:
    """Round ``ts`` down to the start of its period."""
    return add_micros(ts, -micros_into_period(ts, period))


def ceil_time(ts: Column, period: int) -> Column:
    """Round ``ts`` up to the first period boundary at or after it."""
    return floor_time(add_micros(ts, period - 1), period)


def period_index(ts: Column, period: int) -> Column:
    """Return the number of periods since the epoch, rounding down even before 1970."""
    return integer_divide(to_micros(ts) - micros_into_period(ts, period), period)


def truncate_millis(ts: Column) -> Column:
    """Truncate ``ts`` to milliseconds, the precision of the tick table."""
    return floor_time(ts, MILLISECOND)


def to_utc_date(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return ts.cast("date")


def epoch_to_timestamp(epoch: Column, unit: int) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null outside the years 1 to 9999.

    The value is rounded to microseconds as a decimal, because a double can be off by one.
    """
    micros = (epoch.try_cast(_EPOCH_DECIMALS[unit]) * unit).cast("bigint")
    return when(micros.between(FIRST_MICROS, LAST_MICROS), from_micros(micros))


def timestamp_to_epoch(ts: Column, unit: int) -> Column:
    """Convert a timestamp to epoch seconds or milliseconds as an exact decimal."""
    return (to_micros(ts).cast("decimal(18,0)") / unit).cast(_EPOCH_DECIMALS[unit])


def format_timestamp(ts: Column, pattern: str) -> Column:
    """Format ``ts``. Unlike ``date_format``, this preserves times in the session's DST gaps."""
    formatted = to_csv(struct(ts), {"timestampNTZFormat": pattern, "sep": "\t"})
    return when(ts.isNotNull(), formatted)
