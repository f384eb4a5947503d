"""Compute word shingle sets and MinHash signatures for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    chunk_ranges,
    mix64,
    ranges,
    window_hashes,
)
from tickloom.llm.texts import TextBuffer

MINHASH_BYTES = 2

_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Shingler:
    """Hashes ``width``-word shingles to 64 bits and computes ``minima`` MinHash values per text."""

    width: int
    minima: int

    def sets(self, texts: pa.Array) -> list:
        """Return the distinct shingle hashes of each text."""
        shingles, bounds = self._sets(texts)
        return [pa.LargeListArray.from_arrays(bounds, shingles.view(np.int64))]

    def sketches(self, texts: pa.Array) -> list:
        """Return each shingle set's size, 128-bit digest and MinHash signature (zeros if empty)."""
        shingles, bounds = self._sets(texts)
        sizes = np.diff(bounds)
        non_empty = np.flatnonzero(sizes)
        digests = np.zeros((len(sizes), 2), np.uint64)
        digests[non_empty, 0] = np.add.reduceat(shingles, bounds[non_empty])
        digests[non_empty, 1] = np.add.reduceat(mix64(shingles), bounds[non_empty])
        signatures = np.zeros((len(sizes), self.minima), f"u{MINHASH_BYTES}")
        for batch_start, batch_end in chunk_ranges(sizes[non_empty], _HASH_BATCH_SIZE):
            starts = bounds[non_empty[batch_start:batch_end]]
            end = bounds[non_empty[batch_end - 1] + 1]
            minhashes = self._minima(shingles[starts[0] : end], starts - starts[0])
            signatures[non_empty[batch_start:batch_end]] = minhashes.T
        return [
            sizes,
            [row.tobytes() for row in digests],
            [row.tobytes() for row in signatures],
        ]

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values using strongly universal multiply-add-shift hashing."""
        seeds = mix64(np.arange(1, 2 * self.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        keys = shingles >> 32
        hashed = np.empty_like(shingles)
        minhashes = np.empty((self.minima, len(starts)), np.uint64)
        for row, (multiplier, addend) in zip(minhashes, seeds.reshape(-1, 2)):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        return minhashes >> 32

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TextBuffer.of(texts).lower().words()
        # Pad texts with too few words to a single shingle, which cannot occur in any longer text.
        lengths = np.where(words.counts > 0, np.maximum(words.counts, self.width), 0)
        starts = sizes_to_offsets(lengths)[:-1]
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[ranges(starts, words.counts)] = words.hashes()
        shingles = window_hashes(padded, self.width)
        ends = np.maximum(starts + lengths - self.width + 1, starts)
        is_first = np.zeros(len(padded) + 1, bool)
        for start, end in zip(starts.tolist(), ends.tolist()):
            shingles[start:end].sort()
        is_first[1 : len(shingles)] = shingles[1:] != shingles[:-1]
        is_first[starts] = True
        positions = ranges(starts, ends - starts)
        positions = positions[is_first[positions]]
        return shingles[positions], np.searchsorted(
            positions, sizes_to_offsets(lengths)
        )


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimate Jaccard similarity as the fraction of equal MinHash values per signature pair."""
    a, b = (
        np.frombuffer(TextBuffer.of(side).data, f"u{MINHASH_BYTES}")
        for side in (left, right)
    )
    return pa.array((a == b).reshape(len(left), -1).mean(axis=1))
