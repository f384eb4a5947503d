"""Deadband compression: keep only ticks that move a relative threshold from the last kept tick.

Whether a tick is kept depends on the previously kept tick, which would normally force a whole
series through one task. However, for any starting anchor price, the first tick a slice keeps is one
of its *entry points*: the few new highs and lows at its start. The outcome of every entry point is
therefore computed per slice in parallel, a lightweight sequential pass per asset resolves each
slice's actual entry point, and the slices are then filtered in parallel. The result is identical to
that of the sequential filter.

Spark sorts the slices and streams them through both passes in Arrow batches. NumPy scans ahead from
one kept tick to the next, so a task's memory usage does not depend on the length of a slice.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tickloom.operators.series import PartitionedSeries
from tickloom.operators.slicing import CUT_COUNT, SLICE
from tickloom.operators.ticks import filter_positive_ticks

_OUTCOME_SCHEMA = (
    "name string, number bigint, ticks bigint, entry_prices array<double>, "
    "exit_prices array<double>, moves array<bigint>, trailing array<bigint>"
)
_INHERITED_STATE_SCHEMA = (
    f"name string, {SLICE} int, anchor double, moves bigint, skipped bigint"
)
_MOVE_SCHEMA = (
    "name string, move_no bigint, price double, ts timestamp_ntz, skipped bigint"
)

# No price falls inside the band around a NaN anchor, so the first tick of a series is always kept.
_INITIAL_STATE = {"anchor": math.nan, "moves": 0, "skipped": 0}
_INITIAL_STRIDE = 128


def _find_next_out_of_range(
    prices: np.ndarray, start: int, stop: int, low: float, high: float
) -> int:
    """Return the first index from ``start`` with a price outside ``(low, high)``, or ``stop``."""
    stride = _INITIAL_STRIDE
    while start < stop:
        lookahead = prices[start : min(start + stride, stop)]
        in_range = (lookahead > low) & (lookahead < high)
        if not in_range[offset := int(in_range.argmin())]:
            return start + offset
        start, stride = start + stride, 2 * stride
    return stop


def _group_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Split sorted batches at slice boundaries and group the chunks by asset and slice number."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["name"], batch[SLICE]
            run_ends = np.union1d(
                *(pc.run_end_encode(key).run_ends for key in keys)
            ).tolist()
            for start, end in zip([0, *run_ends], run_ends):
                yield tuple(key[start].as_py() for key in keys), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


@dataclass
class _Path:
    """Entry points that converged on the same kept tick, each with its offset from ``moves``."""

    price: float = math.nan
    position: int = 0
    moves: int = 0
    entries: dict[int, int] = field(default_factory=dict)


@dataclass
class _PathTracker:
    """Tracks all entry points of a slice at once, merging paths that keep the same tick."""

    up: float
    down: float
    ticks: int = 0
    high: float = -math.inf
    low: float = math.inf
    prices: list[float] = field(default_factory=list)
    paths: deque[_Path] = field(default_factory=deque)

    def feed(self, prices: np.ndarray) -> None:
        """Process the slice's next chunk of prices."""
        position = 0
        for entry in [*self._find(prices), len(prices)]:
            while self.paths:
                band = self.paths[-1].price * self.down, self.paths[0].price * self.up
                if (
                    position := _find_next_out_of_range(prices, position, entry, *band)
                ) == entry:
                    break
                self._keep(float(prices[position]), position, [])
                position += 1
            if entry < len(prices):
                self._keep(
                    float(prices[entry]), entry, [_Path(entries={len(self.prices): 0})]
                )
                self.prices.append(float(prices[entry]))
                position = entry + 1
        self.ticks += len(prices)

    def outcome(self) -> dict:
        """Return each entry point's last kept price, move count and trailing skipped tick count."""
        entry_paths = sorted(
            ((e, path) for path in self.paths for e in path.entries), key=itemgetter(0)
        )
        return {
            "ticks": self.ticks,
            "entry_prices": self.prices,
            "exit_prices": [path.price for _, path in entry_paths],
            "moves": [path.moves + path.entries[entry] for entry, path in entry_paths],
            "trailing": [self.ticks - 1 - path.position for _, path in entry_paths],
        }

    def _find(self, prices: np.ndarray) -> list[int]:
        """Find entry points: new highs and lows whose preceding prices all fit in a single band."""
        highs = np.maximum.accumulate(np.append(self.high, prices))
        lows = np.minimum.accumulate(np.append(self.low, prices))
        self.high, self.low = highs[-1], lows[-1]
        is_new_extreme = (prices > highs[:-1]) | (prices < lows[:-1])
        prefix_fits_band = highs[:-1] / self.up <= lows[:-1] / self.down * (1 + 1e-9)
        return np.flatnonzero(is_new_extreme & prefix_fits_band).tolist()

    def _keep(self, price: float, position: int, paths_to_merge: list[_Path]) -> None:
        while self.paths and price >= self.paths[0].price * self.up:
            paths_to_merge.append(self.paths.popleft())
        while self.paths and price <= self.paths[-1].price * self.down:
            paths_to_merge.append(self.paths.pop())
        *others, path = sorted(paths_to_merge, key=lambda path: len(path.entries))
        for other in others:
            move_offset = other.moves - path.moves
            path.entries |= {
                entry: moves + move_offset for entry, moves in other.entries.items()
            }
        path.price, path.position, path.moves = (
            price,
            self.ticks + position,
            path.moves + 1,
        )
        insort(self.paths, path, key=attrgetter("price"))


@dataclass(frozen=True)
class _ThresholdBand:
    """Upper and lower thresholds, as multipliers of the *anchor* (the last kept price)."""

    up: float
    down: float

    def outcomes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per slice with the outcome of each of its entry points."""
        for (name, slice_number), chunks in _group_by_slice(batches):
            tracker = _PathTracker(self.up, self.down)
            for chunk in chunks:
                tracker.feed(chunk["price"].to_numpy())
            outcome = {"name": name, "number": slice_number, **tracker.outcome()}
            yield pa.RecordBatch.from_pylist([outcome])

    def inherit(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scan each asset's slice outcomes in order, yielding the next slice's initial state."""
        name = None
        for batch in batches:
            states = []
            for outcome in batch.itertuples():
                if outcome.name != name:
                    name = outcome.name
                    anchor = math.nan
                    moves = 0
                    skipped = 0
                prices = outcome.entry_prices
                in_band = (prices < anchor * self.up) & (prices > anchor * self.down)
                if in_band.all():
                    skipped += outcome.ticks
                else:
                    entry = in_band.argmin()
                    anchor = outcome.exit_prices[entry]
                    skipped = outcome.trailing[entry]
                    moves += outcome.moves[entry]
                states.append((name, outcome.number + 1, anchor, moves, skipped))
            yield pd.DataFrame(states)

    def keep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each slice, starting from the state carried over from the previous slice."""
        for _, chunks in _group_by_slice(batches):
            for chunk_index, chunk in enumerate(chunks):
                if chunk_index == 0:
                    anchor, moves, skipped = (
                        chunk[key][0].as_py() for key in _INITIAL_STATE
                    )
                prices = chunk["price"].to_numpy()
                move_indices = []
                pos = 0
                while True:
                    pos = _find_next_out_of_range(
                        prices, pos, len(chunk), anchor * self.down, anchor * self.up
                    )
                    if pos == len(chunk):
                        break
                    move_indices.append(pos)
                    anchor, pos = float(prices[pos]), pos + 1
                *gaps, skipped = np.diff([-1 - skipped, *move_indices, len(chunk)]) - 1
                ticks = chunk.take(np.array(move_indices, np.int64))
                yield pa.record_batch(
                    {
                        "name": ticks["name"],
                        "move_no": np.arange(len(move_indices)) + moves + 1,
                        "price": ticks["price"],
                        "ts": ticks["ts"],
                        "skipped": np.array(gaps, np.int64),
                    }
                )
                moves += len(move_indices)


def _partition_and_sort_slices(df: DataFrame) -> DataFrame:
    return df.repartition("name", SLICE).sortWithinPartitions(
        "name", SLICE, "ts", "price"
    )


def find_significant_moves(ticks: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keep each asset's first positive tick, then those at least ``threshold`` from the last kept."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must be a share between 0 and 1")
    band = _ThresholdBand(1 + threshold, 1 - threshold)
    series = PartitionedSeries(filter_positive_ticks(ticks), ["name"], ["ts", "price"])
    if series.is_cut:
        inherited_states = (
            _partition_and_sort_slices(series.rows.where(col(SLICE) < col(CUT_COUNT)))
            .mapInArrow(band.outcomes, _OUTCOME_SCHEMA)
            .repartition("name")
            .sortWithinPartitions("name", "number")
            .mapInPandas(band.inherit, _INHERITED_STATE_SCHEMA)
        )
        # Safe to broadcast: there is one state per slice boundary, and their number is capped.
        slices = series.rows.join(broadcast(inherited_states), ["name", SLICE], "left")
        slices = slices.fillna(_INITIAL_STATE)
    else:
        slices = series.rows.withColumns(
            {key: lit(value) for key, value in _INITIAL_STATE.items()}
        )
    return _partition_and_sort_slices(slices).mapInArrow(band.keep, _MOVE_SCHEMA)
