"""Column expressions for price parsing, validation and arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, log, shiftright, sort_array, when

# An ASCII decimal number. Spark's cast alone would also accept "NaN", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return (number > -math.inf) & (number < math.inf)


def is_positive(price: Column) -> Column:
    """Check that ``price`` is valid for analysis: finite and greater than zero."""
    return (price > 0) & (price < math.inf)


def coerce_price(text: Column) -> Column:
    """Parse a price string as a finite double, returning null if it is invalid."""
    number = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0, so both map to the same key in the tick table.
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number + 0.0)


def log_ratio(price: Column, base: Column) -> Column:
    """Return ``ln(price / base)`` for positive prices, avoiding overflow and underflow."""
    ratio = price / base
    return when(is_positive(ratio), log(ratio)).otherwise(log(price) - log(base))


def row_median(*values: Column) -> Column:
    """Return the row-wise median of non-null ``values``. An even count averages the middle two."""
    non_null_count = sum(value.isNotNull().cast("int") for value in values)
    sorted_desc = sort_array(array(*values), asc=False)
    upper = get(sorted_desc, shiftright(non_null_count - 1, 1))
    lower = get(sorted_desc, shiftright(non_null_count, 1))
    return upper / 2 + lower / 2
