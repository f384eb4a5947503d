"""Word-level exact substring deduplication using fixed-block anchors.

Documents are split into non-overlapping blocks of half the minimum passage length, so every passage
contains a full block. The blocks are indexed, and every rolling window of that length probes the
index. All hits on a block are then extended together, word by word in both directions, and split
into groups where their words differ. Hits that match for the minimum passage length are exact
duplicates, and overlapping ones are merged into maximal spans. Hits are never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    find_group_ids,
    sizes_to_group_ids,
    ranges,
    runs,
    window_hashes,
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
from tickloom.llm.texts import TextBuffer, WordOffsets

_NO_HIT = np.iinfo(np.uint64).max


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    hot_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or at a lower offset in
    the same document. Words are split on ASCII whitespace and matched exactly against the original
    input. Every row is returned, with its text replaced by ``n_words``, the removed ``spans`` (word
    offsets, end exclusive) and ``kept_text``. Whitespace following a removed word is also removed;
    all other whitespace is preserved.

    A null text has no words and stays null. Rows with the same id are ordered by text, so passages
    in a duplicate row are removed. Rows with a null id are excluded from matching. Task memory
    scales with the shard size or the longest text. ``hot_count`` only controls skew handling: it is
    the hit count at which a block's extensions are distributed across tasks.
    """
    corpus = ShardedCorpus(docs, id_column, text_column)
    added_ddl = f"n_words long, spans {SPANS_TYPE}, kept_text string"
    return remove_duplicate_spans(
        corpus, _BlockAnchors(min_words), _remove_spans, added_ddl, hot_count
    )


def _remove_spans(shard: Shard, spans: DuplicateSpans) -> list:
    texts, words = shard.texts, shard.texts.words()
    next_word_starts = np.append(words.starts, len(texts.data))[spans.ends]
    text_ends = texts.bounds[find_group_ids(words.bounds, spans.starts) + 1]
    deduped = texts.without(
        words.starts[spans.starts], np.minimum(next_word_starts, text_ends)
    )
    has_text = shard.rows["text"].combine_chunks().is_valid()
    return [
        words.counts,
        spans.to_arrow(),
        pc.if_else(has_text, deduped.to_arrow(), None),
    ]


def _refine_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Split each group by ``keys`` and return the new group ids."""
    return pd.factorize((group_ids << 32) | keys)[0]


@dataclass(frozen=True)
class _BlockAnchors:
    window: int
    within_document: bool = True

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def units(self, texts: TextBuffer) -> TextUnits:
        words = texts.words()
        normalized = words.spaced()
        return TextUnits(normalized.data, words.bounds, normalized.bounds)

    def anchors(
        self, units: TextUnits, window_fits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return rolling blocks starting in a window's first half. Aligned blocks are indexed."""
        words = WordOffsets(
            units.data, b" ", units.offsets[:-1], units.offsets[1:] - 1, units.bounds
        )
        padded = np.concatenate([np.ones(self.block - 1, bool), ~window_fits])
        positions = np.flatnonzero(~window_minima(padded, self.block))
        is_aligned = ranges(0, words.counts)[positions] % self.block == 0
        return (
            positions,
            window_hashes(words.hashes(), self.block)[positions],
            is_aligned,
        )

    def reach(
        self,
        positions: np.ndarray,
        keys: np.ndarray,
        is_hit: np.ndarray,
        window_fits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Assign each window to the hit with the smallest key among those that can extend to it."""
        ranks = np.full(len(window_fits) + self.block - 1, _NO_HIT, np.uint64)
        hits = np.flatnonzero(is_hit)
        ranks[positions[hits]] = (keys[hits] << 32) | hits.astype(np.uint64)
        min_ranks = np.where(window_fits, window_minima(ranks, self.block), _NO_HIT)
        starts, sizes = runs(min_ranks)
        has_hit = min_ranks[starts] != _NO_HIT
        anchors = (min_ranks[starts[has_hit]] & 0xFFFFFFFF).astype(np.int64)
        return anchors, starts[has_hit], sizes[has_hit]

    def window_classes(
        self,
        snippets: TextBuffer,
        window_counts: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> np.ndarray:
        """Assign equivalence classes: windows match if their hits share a group at both ends."""
        words = snippets.words()
        word_ids = words.spellings().to_arrow().dictionary_encode().indices.to_numpy()
        hit_positions = words.bounds[:-1] + anchor_offsets

        def extend_matches(group_ids: np.ndarray, offsets: range) -> np.ndarray:
            # Reading past a snippet's boundary is safe: none of its windows uses that group.
            steps = [group_ids]
            for offset in offsets:
                steps.append(
                    _refine_groups(
                        steps[-1], word_ids.take(hit_positions + offset, mode="clip")
                    )
                )
            return np.stack(steps)

        block_groups = extend_matches(
            np.zeros(len(hit_positions), np.int64), range(self.block)
        )[-1]
        left = extend_matches(block_groups, range(-1, -self.block, -1))
        right = extend_matches(block_groups, range(self.block, self.window))

        hit_ids = sizes_to_group_ids(window_counts)
        n_before = anchor_offsets[hit_ids] - ranges(0, window_counts)
        n_after = self.window - self.block - n_before
        return _refine_groups(
            left[n_before, hit_ids] * self.block + n_before, right[n_after, hit_ids]
        )
