"""Batch evaluation of end-user read requests against the tick table.

Requests are as skewed as ticks, so a join on name would pair a third of the requests with a third
of the ticks. Instead, requests and ticks are unioned, sorted and evaluated with running aggregates.
If the requests are small enough to broadcast, the ticks between adjacent requests are first
pre-aggregated map-side to one row, so the table is scanned once and not shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnan,
    least,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from tickloom.functions.clock import micros_between
from tickloom.operators.joins import as_of_join, is_broadcastable
from tickloom.operators.series import (
    PartitionedSeries,
    last_known,
    next_known,
    position,
    running_sum,
)
from tickloom.operators.sizing import repartition_by_keys
from tickloom.operators.slicing import SLICE, slice_at_boundaries, slice_series
from tickloom.operators.ticks import filter_finite_ticks, filter_positive_ticks
from tickloom.schemas import TICK_KEY
from tickloom.workspace import materialize

# Sort order for events with the same price, which makes both range bounds inclusive.
_LOWER_BOUND, _TICK, _UPPER_BOUND = range(3)

# Price bands form a hierarchy: each band spans 2 ** _BAND_BITS bands of the level below.
_BAND_BITS = 5


def read_ticks(
    ticks: DataFrame,
    name: str | None,
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Return one asset's ticks, optionally within a price range, numbered by price, then time."""
    filtered = ticks.filter(col("name") == lit(name))
    if low is not None:
        filtered = filtered.filter(col("price").between(low, math.inf))
    if high is not None:
        filtered = filtered.filter(col("price") <= high)
    numbered = PartitionedSeries(filtered, ["name"], ["price", "ts"]).running(
        row_no=position()
    )
    return numbered.select("row_no", *TICK_KEY)


def _range_bounds(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Emit lower and upper bound events for each request with a name and a valid price range."""
    low = coalesce("min_price", lit(-math.inf))
    high = coalesce("max_price", lit(math.inf))
    bounds = array(
        struct(low.alias("price"), lit(_LOWER_BOUND).alias("event")),
        struct(high.alias("price"), lit(_UPPER_BOUND).alias("event")),
    )
    valid_requests = requests.filter(
        col("name").isNotNull() & (low <= high) & ~isnan(high)
    )
    return valid_requests.select("request_id", "name", *columns, inline(bounds))


def _left_join_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    return requests.select("request_id").join(answers, "request_id", "left")


def _aggregate_price_levels(ticks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return a price, count, and first and last tick per group of ticks not split by a bound."""
    boundaries = bounds.select("name", "price")
    tick_count = count("*").alias("ticks")
    if is_broadcastable(boundaries):
        tick = struct("price", "ts")
        return (
            slice_at_boundaries(ticks, boundaries, ["name"], "price")
            .groupBy("name", SLICE)
            .agg(tick_count, F.min(tick).alias("first"), F.max(tick).alias("last"))
            .select("name", "first.price", "ticks", "first", "last")
        )
    first, last = (
        struct("price", agg_fn("ts").alias("ts")) for agg_fn in (F.min, F.max)
    )
    return ticks.groupBy("name", "price").agg(
        tick_count, first.alias("first"), last.alias("last")
    )


def answer_range_reads(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the tick count and first and last tick for each request's asset and price range."""
    bounds = _range_bounds(requests)
    events = (
        materialize(
            _aggregate_price_levels(filter_finite_ticks(ticks), bounds), "price-levels"
        )
        .withColumn("event", lit(_TICK))
        .unionByName(bounds, allowMissingColumns=True)
    )
    is_lower = col("event") == _LOWER_BOUND
    cumulative = PartitionedSeries(
        events, ["name"], ["price", "event", "request_id"]
    ).running(
        passed=running_sum(coalesce("ticks", lit(0))),
        below=last_known(col("last")),
        above=next_known(col("first")),
    )
    matches = (
        cumulative.filter(col("event") != _TICK)
        .groupBy("request_id")
        .agg(
            F.sum(when(is_lower, -col("passed")).otherwise(col("passed"))).alias(
                "ticks"
            ),
            F.max(when(is_lower, col("above.price"))).alias("first_price"),
            F.max(when(is_lower, col("above.ts"))).alias("first_ts"),
            F.max(when(~is_lower, col("below.price"))).alias("last_price"),
            F.max(when(~is_lower, col("below.ts"))).alias("last_ts"),
        )
        .filter("ticks > 0")
    )
    return _left_join_answers(requests, matches).fillna({"ticks": 0})


def _find_asof_candidates(ticks: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the latest tick between adjacent probes, or all ticks if probes cannot be broadcast."""
    boundaries = probes.select("name", col("as_of").alias("ts"))
    if not is_broadcastable(boundaries):
        return ticks.select("name", "ts", "price")
    by_slice = slice_at_boundaries(ticks, boundaries, ["name"], "ts").groupBy(
        "name", SLICE
    )
    latest = by_slice.agg(F.max(struct("ts", "price")).alias("tick"))
    return materialize(latest.select("name", "tick.*"), "latest-ticks")


def answer_as_of(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the latest positive price at ``as_of``, and its age, for each request's asset."""
    probes = requests.select("request_id", "name", "as_of")
    is_valid = col("name").isNotNull() & col("as_of").isNotNull()
    prices = _find_asof_candidates(
        filter_positive_ticks(ticks), probes.filter(is_valid)
    )
    age = micros_between(col("ts"), col("as_of"))
    return (
        as_of_join(probes.filter(is_valid), prices, ["name"], "as_of", "ts")
        .unionByName(probes.filter(~is_valid), allowMissingColumns=True)
        .select("request_id", "price", "ts", age.alias("age_micros"))
    )


def answer_alerts(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the first positive tick after ``as_of`` within each request's price range.

    An asset's request bounds split its price axis into cells, which are grouped into a hierarchy
    of bands, as in a segment tree. A tick belongs to one band per level and a range decomposes
    into a few whole bands, so the hit is the earliest next tick across those bands. The cost grows
    logarithmically with the number of requests, however long an alert takes to trigger.
    """
    bounds = _range_bounds(
        requests.filter("as_of IS NOT NULL"), col("as_of").alias("ts")
    )
    cells = _assign_price_cells(filter_positive_ticks(ticks), bounds).filter("cell > 0")
    cells = materialize(cells, "price-cells")
    is_bound = col("event") != _TICK
    max_cell = coalesce(F.max("cell"), lit(0))
    stats = cells.agg(count("*"), count_if(is_bound), size(_level_bits(max_cell)))
    row_count, bound_count, level_count = stats.first()

    # On each level, a bound expands to about half the bands that make up a parent band.
    band_count = bound_count * level_count * 2 ** (_BAND_BITS - 1)
    ranges = (
        repartition_by_keys(cells.filter(is_bound), band_count, "request_id")
        .groupBy("request_id", "name", col("ts").alias("as_of"))
        .agg(F.min("cell").alias("start"), F.max("cell").alias("end"))
    )
    next_ticks = as_of_join(
        _decompose_ranges(ranges),
        materialize(
            _find_candidate_hits(cells, row_count, level_count), "possible-hits"
        ),
        ["name", "bits", "band"],
        "as_of",
        "ts",
        pick=next_known,
        inclusive=False,
    )
    hits = (
        next_ticks.filter("ts IS NOT NULL")
        .groupBy("request_id")
        .agg(F.min(struct("ts", "price")).alias("hit"))
        .selectExpr("request_id", "hit.price AS hit_price", "hit.ts AS hit_ts")
    )
    return _left_join_answers(requests, hits)


def _assign_price_cells(ticks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Union ticks and bounds and add a ``cell`` index. A range covers cells ``[lower, upper)``."""
    events = ticks.withColumn("event", lit(_TICK)).unionByName(
        bounds, allowMissingColumns=True
    )
    boundaries = bounds.select("name", "price")
    event = col("event")
    if is_broadcastable(boundaries):
        cell = col(SLICE) + (event == _UPPER_BOUND).cast("long")
        return (
            slice_at_boundaries(events, boundaries, ["name"], "price")
            .withColumn("cell", cell)
            .drop(SLICE)
        )
    by_price = PartitionedSeries(
        events, ["name"], ["price", "event", "ts", "request_id"]
    )
    return by_price.running(cell=running_sum((event != _TICK).cast("int")))


def _find_candidate_hits(
    cells: DataFrame, row_count: int, level_count: int
) -> DataFrame:
    """Return each band's first tick after each request for its asset. No other tick can match.

    The rows are split into time slices, each of which also keeps its own first tick per band.
    Partitions are sized for ``row_count * level_count`` rows, in case no tick can be dropped.
    """
    # Ticks have a null request_id, so they sort before requests with the same timestamp.
    order = ["ts", "request_id", "price"]
    sliced, is_split = slice_series(cells, row_count, ["name"], order)
    keys = ["name", SLICE] if is_split else ["name"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index_cols = {
        "gap": count("request_id").over(window),
        "row": row_number().over(window),
    }
    return (
        repartition_by_keys(sliced, row_count * level_count, *keys)
        .withColumns(index_cols)
        .filter(col("event") == _TICK)
        .withColumn("bits", explode(_level_bits(col("cell"))))
        .groupBy(*keys, "gap", "bits", expr("shiftright(cell, bits)").alias("band"))
        .agg(F.min("ts").alias("ts"), min_by("price", "row").alias("price"))
        .select("name", "bits", "band", "ts", "price")
    )


def _level_bits(cell: Column) -> Column:
    """Return the bit shift of each level where ``cell`` is outside band 0 (never in a range)."""
    return sequence(lit(0), length(F.bin(cell)) - 1, lit(_BAND_BITS))


def _decompose_ranges(ranges: DataFrame) -> DataFrame:
    """Decompose each cell range ``[start, end)`` into a minimal set of bands."""
    fan_out = 1 << _BAND_BITS
    start = expr("shiftright(start - 1, bits) + 1")
    end = expr("shiftright(`end`, bits)")
    aligned_start = least(start + pmod(-start, fan_out), end)
    aligned_end = greatest(end - pmod(end, fan_out), aligned_start)

    def band_range(lower: Column, upper: Column) -> Column:
        return when(lower < upper, sequence(lower, upper - 1)).otherwise(array())

    edge_bands = concat(band_range(start, aligned_start), band_range(aligned_end, end))
    return ranges.withColumn("bits", explode(_level_bits(col("end")))).select(
        "request_id", "name", "as_of", "bits", explode(edge_bands).alias("band")
    )
