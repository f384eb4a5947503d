"""NumPy helpers for ranges, runs and hashes, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def uint64_windows(data: bytes, order: str = "<") -> np.ndarray:
    """At each position, and at the end, the next eight bytes as one number, padded with zeros."""
    return np.ndarray(len(data) + 1, f"{order}u8", data + bytes(8), strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_group_ids(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The group in which each position lies."""
    return np.searchsorted(bounds, positions, side="right") - 1


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The positions of all the ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group of consecutive values, zero for an empty one."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal rows."""
    starts = np.flatnonzero(is_group_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into ranges whose sizes add up to about ``limit``. No item is split."""
    starts, counts = runs(sizes_to_offsets(sizes)[:-1] // limit)
    return zip(starts.tolist(), (starts + counts).tolist())


def split_ranges(
    starts: np.ndarray, sizes: np.ndarray, limits: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges into pieces no longer than their limits: each piece's range, start and size."""
    counts = -(-sizes // limits)
    whole = sizes_to_group_ids(counts)
    limit = np.broadcast_to(limits, sizes.shape)[whole]
    skipped = ranges(0, counts) * limit
    return whole, starts[whole] + skipped, np.minimum(sizes[whole] - skipped, limit)
