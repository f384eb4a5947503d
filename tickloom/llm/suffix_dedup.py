"""Byte-level exact substring deduplication across documents using suffix arrays.

The corpus suffix array is partitioned by minimizer: the substring with the smallest hash within a
suffix's first ``min_bytes``. Suffixes that share those bytes therefore land in the same partition,
and a suffix whose minimizer appears in no other document is never shuffled. Each partition is
sorted by bucket-pointer refinement (Schürmann and Stoye, 2007), and duplicates are found by
comparing adjacent entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    chunk_ranges,
    uint64_windows,
    mix64,
    ranges,
    runs,
    split_ranges,
    window_minima,
)
from tickloom.llm.repeats import (
    HOT_ANCHOR_COUNT,
    SPANS_TYPE,
    DuplicateSpans,
    TextUnits,
    remove_duplicate_spans,
)
from tickloom.llm.shards import Shard, ShardedCorpus
from tickloom.llm.texts import TextBuffer

GRAM_BYTES = 8

_REFINE_BATCH_SIZE = 1 << 15
_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    hot_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every ``min_bytes``-byte sequence that also occurs in a document with a smaller id.

    Every row is returned, with its text replaced by ``n_bytes``, the removed ``spans`` (byte
    offsets, end exclusive) and ``kept_bytes``, which is binary because a span may split a
    character. Matches are exact, never cross document boundaries and use the original input.

    A null text is treated as empty. Rows with the same id are not matched against each other, and
    rows with a null id are excluded from matching. Task memory scales with the shard size or the
    longest text. ``hot_count`` only controls skew handling: it is the occurrence count at which a
    minimizer's suffixes are distributed across tasks.
    """
    return remove_duplicate_spans(
        ShardedCorpus(docs, id_column, text_column),
        _SuffixArrays(min_bytes),
        _remove_spans,
        f"n_bytes long, spans {SPANS_TYPE}, kept_bytes binary",
        hot_count,
    )


def _remove_spans(shard: Shard, spans: DuplicateSpans) -> list:
    deduped = shard.texts.without(spans.starts, spans.ends)
    return [np.diff(shard.texts.bounds), spans.to_arrow(), deduped.to_arrow()]


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are bucketed by their first q-gram, and each points to the end of its bucket. A bucket
    whose suffixes share ``offset`` bytes is sorted and split by the pointers at that offset, and
    the process repeats on the sub-buckets. Pointers are updated in place, so later buckets reuse
    earlier refinements and are often resolved in one step.
    """
    qgrams = uint64_windows(data, ">")[:-1].astype(np.uint64)
    suffixes = np.argsort(qgrams)
    starts, sizes = runs(qgrams[suffixes])
    # Pad with decreasing negative pointers so a suffix sorts before any suffix it is a prefix of.
    pointers = np.concatenate([np.empty(len(data), np.int64), -1 - np.arange(depth)])
    pointers[suffixes] = np.repeat(starts + sizes - 1, sizes)

    def refine_buckets(slots: np.ndarray, offset: int) -> np.ndarray:
        members = suffixes[slots]
        keys = (pointers[members] << 32) + pointers[members + offset]
        order = np.argsort(keys)
        run_starts, run_sizes = runs(keys[order])
        suffixes[slots] = members = members[order]
        pointers[members] = np.repeat(slots[run_starts + run_sizes - 1], run_sizes)
        return slots[np.repeat(run_sizes > 1, run_sizes)]

    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for lo, hi in chunk_ranges(sizes, _REFINE_BATCH_SIZE):
        tied_slots, offset = ranges(starts[lo:hi], sizes[lo:hi]), GRAM_BYTES
        while len(tied_slots) and offset < depth:
            tied_slots, offset = refine_buckets(tied_slots, offset), offset + GRAM_BYTES
    return suffixes


def _encode_qgrams(data: bytes, size: int) -> tuple[np.ndarray, list[int]]:
    """Return each position's q-gram (up to 8 bytes) as uint64, and offsets covering ``size`` bytes."""
    qgrams = uint64_windows(data).copy()
    if size < 8:
        return qgrams << (64 - 8 * size), [0]
    return qgrams, [*range(0, size - 8, 8), size - 8]


@dataclass(frozen=True)
class _SuffixArrays:
    window: int
    within_document: bool = False

    def units(self, texts: TextBuffer) -> TextUnits:
        return TextUnits(texts.data, texts.bounds)

    def anchors(
        self, units: TextUnits, window_fits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return one anchor for each run of suffixes with the same minimizer."""
        minimizers = np.zeros(len(window_fits), np.uint64)
        for start in range(0, len(window_fits) - self.window + 1, _HASH_BATCH_SIZE):
            batch = self._minimizers(
                units.data[start : start + _HASH_BATCH_SIZE + self.window - 1]
            )
            minimizers[start : start + len(batch)] = batch
        starts, sizes = runs(minimizers, window_fits)
        _, starts, _ = split_ranges(
            starts[window_fits[starts]], sizes[window_fits[starts]], self.window
        )
        return starts, mix64(minimizers[starts]), np.ones(len(starts), bool)

    def reach(
        self,
        positions: np.ndarray,
        keys: np.ndarray,
        is_hit: np.ndarray,
        window_fits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each hit's run of windows, up to the next anchor or the document's last window."""
        hits = np.flatnonzero(is_hit)
        starts = positions[hits]
        run_bounds = sizes_to_offsets(runs(window_fits)[1])
        ends = run_bounds[np.searchsorted(run_bounds, starts, side="right")]
        return (
            hits,
            starts,
            np.minimum(np.append(positions, len(window_fits))[hits + 1], ends) - starts,
        )

    def window_classes(
        self,
        snippets: TextBuffer,
        window_counts: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> np.ndarray:
        """Assign equivalence classes by comparing the windows of adjacent suffix array entries."""
        starts = ranges(snippets.bounds[:-1], window_counts)
        window_ids = np.full(len(snippets.data), -1)
        window_ids[starts] = np.arange(len(starts))
        sorted_ids = window_ids[build_suffix_array(snippets.data, self.window)]
        sorted_ids = sorted_ids[sorted_ids >= 0]

        suffixes = starts[sorted_ids]
        matches = np.arange(1, len(starts))
        qgrams, offsets = _encode_qgrams(snippets.data, self.window)
        for offset in offsets:
            matches = matches[
                qgrams[suffixes[matches] + offset]
                == qgrams[suffixes[matches - 1] + offset]
            ]
        is_new_class = np.ones(len(starts), bool)
        is_new_class[matches] = False
        class_ids = np.empty(len(starts), np.int64)
        class_ids[sorted_ids] = np.cumsum(is_new_class)
        return class_ids

    def _minimizers(self, data: bytes) -> np.ndarray:
        """Return the minimum hash over the half-length substrings of each window of ``data``."""
        size = self.window // 2
        qgrams, offsets = _encode_qgrams(data, size)
        hashes = np.zeros(len(data) - size + 1, np.uint64)
        for offset in offsets:
            hashes ^= hashes >> 29
            hashes += qgrams[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        return window_minima(hashes, self.window - size + 1)
