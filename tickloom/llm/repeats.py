"""Distributed duplicate span detection, shared by the passage deduplication operators.

A window is a fixed number of consecutive units (bytes or words) in one document. A strategy assigns
each window an anchor: a short substring that is the same for identical windows. Then:

1. Shards emit their distinct anchor fingerprints and receive those that also occur elsewhere.
2. Shards send the distinct text snippets around those anchors to each anchor's bucket, where the
   strategy finds identical windows and reports all but the first occurrence.
3. Shards merge their duplicate windows into spans.

Equality is checked on the text itself, so fingerprint collisions affect runtime but not results.
Windows of a hot anchor are partitioned by their own hash to avoid bucket skew.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    sizes_to_offsets,
    chunk_ranges,
    mix64,
    find_group_ids,
    sizes_to_group_ids,
    ranges,
    runs,
    split_ranges,
)
from tickloom.llm.packets import answer
from tickloom.llm.scratch import keep
from tickloom.llm.shards import Shard, ShardedCorpus
from tickloom.llm.texts import TextBuffer

SPANS_TYPE = "array<struct<start: long, end: long>>"

# This many snippets total about one shard, which a bucket can handle on top of its normal load.
HOT_ANCHOR_COUNT = 50_000

_MOST_TIMES = np.iinfo(np.uint16).max
_LONGEST_WINDOW = np.iinfo(np.int16).max
_COMPARED_BYTES = 1 << 18


@dataclass(frozen=True)
class TextUnits:
    """A shard's text, split into units. Document ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray | None = None

    def offset(self, units: np.ndarray) -> np.ndarray:
        """Return the units' byte offsets in ``data``. Without ``offsets``, each unit is a byte."""
        return units if self.offsets is None else self.offsets[units]


@dataclass(frozen=True)
class DuplicateSpans:
    """Maximal runs of units covered by duplicate windows, as shard-relative positions."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.ListArray:
        """Return each document's spans, with document-relative positions."""
        doc_starts = self.bounds[find_group_ids(self.bounds, self.starts)]
        spans = pa.StructArray.from_arrays(
            [self.starts - doc_starts, self.ends - doc_starts], ["start", "end"]
        )
        list_offsets = np.searchsorted(self.starts, self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, spans)


class DedupStrategy(Protocol):
    """Defines how a deduplication operator selects anchors and identifies identical windows."""

    window: int
    within_document: bool

    def units(self, texts: TextBuffer) -> TextUnits:
        """Convert the texts to the units used for comparison."""

    def anchors(
        self, units: TextUnits, is_window_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return anchor positions (ascending), their fingerprints, and whether each is indexed.

        ``is_window_start`` marks the units where a window starts. Only indexed anchors can be hit.
        """

    def reach(
        self,
        positions: np.ndarray,
        keys: np.ndarray,
        is_hit: np.ndarray,
        is_window_start: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the anchors, starts and sizes of disjoint, ascending runs of candidate windows."""

    def window_classes(
        self, snippets: TextBuffer, windows: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a class id for each window of each snippet, equal iff the windows are identical.

        ``anchor_offsets`` gives each anchor's position in units from the start of its snippet.
        """


def remove_duplicate_spans(
    shards: ShardedCorpus,
    strategy: DedupStrategy,
    build_columns: Callable[[Shard, DuplicateSpans], Sequence],
    added_schema: str,
    hot_count: int,
) -> DataFrame:
    """Return the documents with the columns ``build_columns`` derives from their duplicate spans."""
    if not 2 <= strategy.window <= _LONGEST_WINDOW:
        raise ValueError(
            f"a repeat's least length must be between 2 and {_LONGEST_WINDOW}"
        )
    search = _DuplicateSearch(shards, strategy, min(hot_count, _MOST_TIMES))
    occurrences = search.sightings.post(
        shards.scan(search.report_anchors, search.sightings.schema)
    )
    shared_anchors = answer(occurrences, search.find_shared, search.shared.schema)
    shared_anchors = keep(search.shared.post(shared_anchors), "shared-anchors")
    snippets = shards.receive(
        shared_anchors, search.send_snippets, search.snippets.schema
    )
    duplicates = answer(
        search.snippets.post(snippets), search.compare, search.repeats.schema
    )
    duplicates = keep(search.repeats.post(duplicates), "repeats")
    return shards.finish(
        shared_anchors.unionByName(duplicates, allowMissingColumns=True),
        lambda shard, packets: build_columns(shard, search.spans(shard, packets)),
        added_schema,
    )


class _DuplicateSearch:
    """Executor-side search steps. An anchor's key is its bucket id followed by a 32-bit tag."""

    def __init__(self, shards: ShardedCorpus, strategy: DedupStrategy, hot_count: int):
        self.method = strategy
        self.buckets = shards.count
        self.hot_count = hot_count
        run_fields = {"start": np.uint32, "windows": np.int16}
        self.sightings = shards.packets(
            tag=np.uint32, times=np.uint16, indexed=bool, twice=bool
        )
        self.shared = shards.packets(tag=np.uint32, hot=bool)
        self.snippets = shards.packets(
            text=bytes, doc=np.int64, lead=np.int16, lane=np.uint8, **run_fields
        )
        self.repeats = shards.packets(**run_fields)

    def report_anchors(self, shard: Shard) -> pa.Table:
        units, _, positions, keys, is_indexed = self._anchored(shard)
        order = np.argsort(keys)
        run_starts, counts = runs(keys[order])
        if self.method.within_document:
            is_repeated = counts > 1
        else:
            doc_ids = shard.ids[find_group_ids(units.bounds, positions)][order]
            is_repeated = np.minimum.reduceat(
                doc_ids, run_starts
            ) != np.maximum.reduceat(doc_ids, run_starts)
        distinct_keys = keys[order[run_starts]]
        return self.sightings.pack(
            shard.number,
            distinct_keys >> 32,
            tag=distinct_keys,
            times=np.minimum(counts, _MOST_TIMES),
            indexed=np.logical_or.reduceat(is_indexed[order], run_starts),
            twice=is_repeated,
        )

    def find_shared(self, bucket: int, packets: pa.Table) -> pa.Table:
        occurrences = self.sightings.unpack(packets)
        anchor_ids, _ = pd.factorize(occurrences.tag)
        is_repeated = np.bincount(anchor_ids, 1 + occurrences.twice) > 1
        is_indexed = np.bincount(anchor_ids, occurrences.indexed) > 0
        is_hot = np.bincount(anchor_ids, occurrences.times) >= self.hot_count
        hits = np.flatnonzero((is_repeated & is_indexed)[anchor_ids])
        is_hot_hit = is_hot[anchor_ids[hits]]
        return self.shared.pack(
            bucket, occurrences.sender[hits], tag=occurrences.tag[hits], hot=is_hot_hit
        )

    def send_snippets(self, shard: Shard, packets: pa.Table) -> pa.Table:
        snippets = self._cut(shard, packets)
        distinct_idx = np.flatnonzero(
            snippets.original == np.arange(len(snippets.original))
        )
        keys = snippets.key[distinct_idx]
        hot_idx = np.flatnonzero(snippets.hot[distinct_idx])
        salts = np.fromiter(
            (zlib.crc32(snippets.texts[i]) for i in hot_idx), np.uint64, len(hot_idx)
        )
        keys[hot_idx] = self._key(mix64(salts ^ mix64(keys[hot_idx])))
        return self.snippets.pack(
            shard.number,
            keys >> 32,
            text=pa.array(snippets.texts, pa.large_binary()),
            doc=snippets.doc[distinct_idx],
            start=snippets.start[distinct_idx],
            windows=snippets.windows[distinct_idx],
            lead=snippets.lead[distinct_idx],
            lane=keys,
        )

    def compare(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Find a bucket's duplicate windows in batches of lanes. Identical windows share a lane."""
        snippets = self.snippets.unpack(packets)
        order = np.lexsort((snippets.start, snippets.doc, snippets.lane))
        lane_bounds = sizes_to_offsets(np.bincount(snippets.lane))
        lane_bytes = np.bincount(
            snippets.lane, pc.binary_length(snippets.text).to_numpy()
        ).astype(np.int64)
        batches = (
            order[lane_bounds[a] : lane_bounds[b]]
            for a, b in chunk_ranges(lane_bytes, _COMPARED_BYTES)
        )
        duplicates = [
            self._later_windows(snippets, batch) for batch in batches if len(batch)
        ]
        snippet_idx, offsets, windows = map(np.concatenate, zip(*duplicates))
        starts = snippets.start[snippet_idx] + offsets
        return self.repeats.pack(
            bucket, snippets.sender[snippet_idx], start=starts, windows=windows
        )

    def spans(self, shard: Shard, packets: pa.Table) -> DuplicateSpans:
        snippets = self._cut(shard, packets)
        duplicates = self.repeats.unpack(packets)
        is_duplicate = np.zeros(snippets.bounds[-1], bool)
        is_duplicate[ranges(duplicates.start, duplicates.windows)] = True

        # Locally deduplicated snippets were not sent. Each either counts as a duplicate of its
        # first occurrence or inherits that occurrence's result.
        copy_idx = np.flatnonzero(
            snippets.original != np.arange(len(snippets.original))
        )
        original_idx = snippets.original[copy_idx]
        windows = snippets.windows[copy_idx]
        is_later = (
            snippets.doc[copy_idx] != snippets.doc[original_idx]
        ) | self.method.within_document
        inherited = is_duplicate[ranges(snippets.start[original_idx], windows)]
        is_duplicate[ranges(snippets.start[copy_idx], windows)] = inherited | np.repeat(
            is_later, windows
        )

        starts, sizes = runs(is_duplicate)
        ends = (starts + sizes + self.method.window - 1)[is_duplicate[starts]]
        starts = starts[is_duplicate[starts]]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(find_group_ids(snippets.bounds, starts)) > 0
        )
        return DuplicateSpans(
            starts[is_boundary[:-1]], ends[is_boundary[1:]], snippets.bounds
        )

    def _key(self, fingerprints: np.ndarray) -> np.ndarray:
        bucket = ((fingerprints >> 32) * np.uint64(self.buckets)) >> 32
        return (bucket << 32) | (fingerprints & 0xFFFFFFFF)

    def _anchored(self, shard: Shard) -> tuple:
        units = self.method.units(shard.texts)
        lengths = np.diff(units.bounds)
        windows = np.maximum(lengths - self.method.window + 1, 0)
        windows[len(shard.ids) :] = 0
        run_lengths = np.column_stack([windows, lengths - windows]).ravel()
        is_window_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        positions, fingerprints, is_indexed = self.method.anchors(
            units, is_window_start
        )
        return units, is_window_start, positions, self._key(fingerprints), is_indexed

    def _cut(self, shard: Shard, packets: pa.Table) -> SimpleNamespace:
        """Extract snippets around shared anchors. ``original`` indexes their first occurrences."""
        units, is_window_start, positions, keys, _ = self._anchored(shard)
        shared = self.shared.unpack(packets)
        shared_idx = pd.Index(
            (shared.sender.astype(np.uint64) << 32) | shared.tag
        ).get_indexer(keys)
        anchor_idx, starts, windows = self.method.reach(
            positions, keys, shared_idx >= 0, is_window_start
        )
        is_hot = shared.hot[shared_idx[anchor_idx]]
        run_idx, starts, windows = split_ranges(
            starts, windows, np.where(is_hot, 1, windows)
        )

        byte_starts = units.offset(starts)
        byte_ends = units.offset(starts + windows + self.method.window - 1)
        texts = (
            units.data[a:b]
            for a, b in zip(memoryview(byte_starts), memoryview(byte_ends))
        )
        first_seen: dict[bytes, int] = {}
        original_idx = np.fromiter(
            map(first_seen.setdefault, texts, range(len(starts))), np.int64
        )
        return SimpleNamespace(
            bounds=units.bounds,
            doc=shard.ids[find_group_ids(units.bounds, starts)],
            start=starts,
            windows=windows,
            lead=np.maximum(positions[anchor_idx][run_idx] - starts, 0),
            key=keys[anchor_idx][run_idx],
            hot=is_hot[run_idx],
            original=original_idx,
            texts=list(first_seen),
        )

    def _later_windows(
        self, snippets: SimpleNamespace, batch: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return snippet indices, offsets and sizes of window runs that duplicate earlier ones."""
        encoded = snippets.text.take(batch).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_idx = batch[np.unique(codes, return_index=True)[1]]
        sizes = snippets.windows[distinct_idx].astype(np.int64)
        anchor_offsets = snippets.lead[distinct_idx].astype(np.int64)
        classes = self.method.window_classes(
            TextBuffer.of(encoded.dictionary), sizes, anchor_offsets
        )

        classes = classes[ranges(sizes_to_offsets(sizes)[codes], sizes[codes])]
        snippet_idx = batch[sizes_to_group_ids(sizes[codes])]
        ranks = (
            np.arange(len(classes))
            if self.method.within_document
            else snippets.doc[snippet_idx]
        )
        min_ranks = np.full(classes.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, classes, ranks)
        is_duplicate = min_ranks[classes] < ranks

        starts, counts = runs(snippet_idx, is_duplicate)
        starts, counts = starts[is_duplicate[starts]], counts[is_duplicate[starts]]
        return snippet_idx[starts], ranges(0, sizes[codes])[starts], counts
