"""Detect and remove benchmark contamination in training text using only built-in Spark functions.

Text is tokenized with :func:`tickloom.llm.columns.lowercase_words`. Each benchmark item is split
into word n-grams (windows); a non-empty item shorter than the window size forms a single n-gram.
The n-grams are broadcast and joined by hash against every document position, and each match is
verified on the actual words. Only matches are shuffled.

Null documents and items have no words. Duplicate items count once. Items with a null ID still
match but are omitted from ``item_ids``. Each document row is evaluated on its own text, regardless
of its ID.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.columns import (
    PassthroughColumns,
    quoted_col,
    lowercase_words,
    row_key,
)
from tickloom.llm.scratch import keep
from tickloom.operators.joins import get_broadcast_limit, lookup_join
from tickloom.operators.projection import compute_once

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_OPENING_WORDS = 3
_ENTRY_BYTES = 128
_LEAST_PART_BYTES = 1 << 16
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_AND_GAP = f"[^{_SEPARATORS}]+[{_SEPARATORS}]*|[{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the ``(item_id, text)`` rows of ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``spans`` (matched word
    offsets, end exclusive), the sorted ``item_ids`` of matching items, and ``contaminated``: true
    if there is a match and at least ``percent`` percent of the words are covered.
    """
    matches_df = _find_benchmark_matches(
        docs, benchmark, ngram_size, id_column, text_column
    )
    passthrough = PassthroughColumns(
        docs, replaced=["n_words", "n_hit", "spans", "item_ids", "contaminated"]
    )
    keyed_df = docs.select(
        *passthrough.hidden(),
        row_key(id_column, text_column).alias("row"),
        size(lowercase_words(quoted_col(text_column))).cast("long").alias("length"),
    )
    return lookup_join(
        keyed_df, matches_df.drop("length"), ["row"], "left", is_written=True
    ).select(
        *passthrough.restored(),
        col("length").alias("n_words"),
        coalesce("hit", lit(0)).alias("n_hit"),
        coalesce("runs", array()).alias("spans"),
        coalesce("items", array()).alias("item_ids"),
        _is_contaminated(percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    matches_df = _find_benchmark_matches(
        docs, benchmark, ngram_size, id_column, text_column
    )
    contaminated_df = matches_df.filter(_is_contaminated(percent)).select("row", "hit")
    passthrough = PassthroughColumns(docs)
    keyed_df = docs.select(
        *passthrough.hidden(), row_key(id_column, text_column).alias("row")
    )
    joined_df = lookup_join(keyed_df, contaminated_df, ["row"], "left", is_written=True)
    return joined_df.filter(col("hit").isNull()).select(passthrough.restored())


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing punctuation and whitespace, keeping all rows."""
    matches_df = _find_benchmark_matches(
        docs, benchmark, ngram_size, id_column, text_column
    ).select("row", "runs")
    passthrough = PassthroughColumns(docs)
    keyed_df = docs.select(
        *passthrough.hidden(), row_key(id_column, text_column).alias("row")
    )
    text_alias = passthrough.alias(text_column)

    # Prepend a space so that token 1 precedes all words and token k + 2 starts with word k.
    tokens = regexp_extract_all(concat(lit(" "), text_alias), lit(_WORD_AND_GAP), 0)
    clean_starts = concat(
        array(lit(1)), transform("runs", lambda span: span["end"] + 2)
    )
    clean_ends = array_append(
        transform("runs", lambda span: span["start"] + 1), size("pieces")
    )
    clean_slices = zip_with(
        clean_starts, clean_ends, lambda a, b: F.slice("pieces", a, b - a + 1)
    )
    clean_text = substr(array_join(flatten(clean_slices), ""), lit(2))
    has_match = col("runs").isNotNull()
    joined_df = lookup_join(keyed_df, matches_df, ["row"], "left", is_written=True)
    return (
        compute_once(joined_df, "pieces", when(has_match, tokens))
        .withColumn(text_alias, when(has_match, clean_text).otherwise(col(text_alias)))
        .select(passthrough.restored())
    )


def _is_contaminated(percent: int) -> Column:
    return col("hit").isNotNull() & (100 * col("hit") >= percent * col("length"))


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per document that matches the benchmark.

    If the n-grams exceed the broadcast limit, they are hashed into buckets, with one scan each.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    windows = keep(_build_benchmark_ngrams(benchmark, ngram_size), "benchmark-windows")
    entry_bytes = (
        octet_length(to_json(struct("*"))) + 16 * size("window") + _ENTRY_BYTES
    )
    total_bytes, min_length = windows.agg(
        F.sum(entry_bytes), F.min(size("window"))
    ).first()
    num_buckets = math.ceil(
        (total_bytes or 1)
        / max(get_broadcast_limit(docs.sparkSession), _LEAST_PART_BYTES)
    )
    prefix_length = min(min_length or 1, _OPENING_WORDS)

    texts = docs.select(
        row_key(id_column, text_column).alias("row"),
        explode(array(lowercase_words(quoted_col(text_column)))).alias("words"),
    )
    bucket_id = pmod(xxhash64("window"), lit(num_buckets))
    match_dfs = [
        _scan(texts, windows.filter(bucket_id == i), prefix_length)
        for i in range(num_buckets)
    ]
    if num_buckets > 1:
        match_dfs = [keep(df, "benchmark-hits") for df in match_dfs]
    return keep(
        _aggregate_matches(reduce(DataFrame.unionByName, match_dfs)), "contamination"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram (``window``) with the IDs of the ``items`` that contain it."""
    items_df = compute_once(
        benchmark.select("item_id", "text"), "words", lowercase_words(col("text"))
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        items_df.filter(size("words") > 0)
        .select("item_id", "words", explode(starts).alias("start"))
        .groupBy(F.slice("words", col("start"), ngram_size).alias("window"))
        .agg(collect_set("item_id").alias("items"))
    )


def _scan(texts: DataFrame, windows: DataFrame, prefix_length: int) -> DataFrame:
    """Find exact n-gram matches, using a prefix join to limit which lengths are hashed."""

    def hash_prefix(words_column: str, start: Column) -> Column:
        return xxhash64(
            *(get(words_column, start + offset) for offset in range(prefix_length))
        )

    prefixes_df = windows.select(
        hash_prefix("window", lit(0)).alias("opening"), size("window").alias("width")
    ).distinct()
    hashed_df = windows.withColumn("hash", xxhash64("window"))
    candidate_ngram = F.slice("words", col("start") + 1, col("width"))
    return (
        texts.filter(size("words") >= prefix_length)
        .withColumn("start", explode(sequence(lit(0), size("words") - prefix_length)))
        .withColumn("opening", hash_prefix("words", col("start")))
        .join(broadcast(prefixes_df), "opening")
        .withColumn("hash", xxhash64(candidate_ngram))
        .join(broadcast(hashed_df), "hash")
        .filter(candidate_ngram == col("window"))
        .select(
            "row",
            size("words").cast("long").alias("length"),
            struct("start", (col("start") + size("window")).alias("end")).alias("span"),
            "items",
        )
    )


def _aggregate_matches(matches_df: DataFrame) -> DataFrame:
    """Merge each document's matched spans into ``runs`` and count the covered words as ``hit``."""
    aggregated_df = matches_df.groupBy("row", "length").agg(
        array_sort(collect_set("span")["start"]).alias("starts"),
        array_sort(collect_set("span")["end"]).alias("ends"),
        array_sort(array_distinct(flatten(collect_set("items")))).alias("items"),
    )
    # With starts and ends sorted independently, a start past the previous end begins a new span.
    starts = F.filter(
        "starts", lambda pos, i: coalesce(pos > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda pos, i: coalesce(get("starts", i + 1) > pos, lit(True))
    )
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    num_matched = aggregate(
        "runs", lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return aggregated_df.select(
        "row", "length", "items", spans.alias("runs")
    ).withColumn("hit", num_matched)
