"""Pre-filter a table to the rows that a batch might duplicate, without shuffling the table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tickloom.functions.clock import MINUTE, period_index
from tickloom.operators.joins import HASH_ENTRY_BYTES, get_broadcast_limit

# Blocked Bloom filter: each key sets four bits in one word, giving about 1% false positives.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5
_WORDS_PER_ROW = 64
_MIN_WORDS = 1 << 10
_MAX_BUSY_MINUTES = 20_000


def find_duplicate_candidates(
    stored: DataFrame, batch: DataFrame, batch_size: int, keys: Sequence[str]
) -> DataFrame:
    """Return all ``stored`` rows whose ``keys`` appear in ``batch``, plus a few false positives.

    ``batch_size`` is the batch's row count. For a small batch, the key hashes are broadcast. A
    large batch is mostly on-time data, in minutes with few stored rows, so all stored rows in its
    busiest minutes are returned. The remaining, late-arriving rows go into a Bloom filter that is
    capped at the broadcast limit.
    """
    broadcast_limit = get_broadcast_limit(batch.sparkSession)
    key_hash = xxhash64(*keys)
    if batch_size * HASH_ENTRY_BYTES <= broadcast_limit:
        batch_hashes = broadcast(batch.select(key_hash.alias("arrived")))
        return stored.join(batch_hashes, key_hash == col("arrived"), "left_semi")

    num_words = max(
        _MIN_WORDS, min(broadcast_limit // 8, math.ceil(batch_size / _KEYS_PER_WORD))
    )
    minute = period_index(col("ts"), MINUTE)
    is_busy = minute.isin(
        _find_busiest_minutes(batch, minute, batch_size - num_words * _KEYS_PER_WORD)
    )

    word_index = pmod(shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    bit = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", bit, pos.cast("int")) for pos in bit_positions)
    mask = reduce(Column.bitwiseOR, bits)
    row_index = floor(word_index / _WORDS_PER_ROW).alias("_row")
    slot = (word_index % _WORDS_PER_ROW).cast("int")

    slots = sequence(lit(0), lit(_WORDS_PER_ROW - 1))
    bloom_filter = (
        batch.filter(~is_busy)
        .groupBy(row_index, slot.alias("slot"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy("_row")
        .agg(map_from_entries(collect_list(struct("slot", "bits"))).alias("filled"))
        .select("_row", transform(slots, lambda i: col("filled")[i]).alias("_words"))
    )
    might_contain = get("_words", slot).bitwiseAND(mask) == mask
    probed = stored.select("*", row_index).join(broadcast(bloom_filter), "_row", "left")
    return probed.filter(is_busy | might_contain).select(stored.columns)


def _find_busiest_minutes(
    batch: DataFrame, minute: Column, rows_to_cover: int
) -> list[int]:
    """Return the fewest minutes that together contain at least ``rows_to_cover`` rows.

    The result is capped at ``_MAX_BUSY_MINUTES``. Any rows left uncovered go into the Bloom
    filter, raising its false positive rate.
    """
    if rows_to_cover <= 0:
        return []
    busiest_minutes = []
    minute_counts = batch.groupBy(minute).count().orderBy(desc("count"))
    for minute_index, row_count in minute_counts.take(_MAX_BUSY_MINUTES):
        if rows_to_cover > 0:
            busiest_minutes.append(minute_index)
            rows_to_cover -= row_count
    return busiest_minutes
