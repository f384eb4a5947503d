"""Tests for byte-level and word-level substring deduplication against a brute-force reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    positions_to_spans,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from tickloom.llm import repeats, shards
from tickloom.llm.shards import SHARD_BYTES_SETTING
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array

OPERATORS = [remove_repeated_bytes, remove_repeated_passages]


def brute_force_remove_repeats(rows, tokenize, window, within_document):
    """Yield the document ID, token count, removed spans and remaining tokens for each row."""
    first_seen = {}
    for row_index, (doc_id, text) in enumerate(
        sorted(rows, key=lambda r: (r[0] or 0, r[1] or ""))
    ):
        tokens, duplicate_positions = tokenize(text), set()
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            occurrence = (row_index, start) if within_document else doc_id
            if (
                first_seen.setdefault(tuple(tokens[start : start + window]), occurrence)
                != occurrence
            ):
                duplicate_positions.update(range(start, start + window))
        remaining_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in duplicate_positions
        ]
        yield doc_id, len(tokens), positions_to_spans(
            duplicate_positions
        ), remaining_tokens


def assert_bytes_removed(spark, rows, window, **options):
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows), window, **options
    ).collect()
    assert_same_rows(
        [
            (doc_id, n, list(map(tuple, spans)), list(kept_bytes))
            for doc_id, n, spans, kept_bytes in actual
        ],
        brute_force_remove_repeats(
            rows, lambda text: (text or "").encode(), window, within_document=False
        ),
    )


def assert_passages_removed(spark, rows, window, **options):
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window, **options
    ).collect()
    assert_same_rows(
        [
            (doc_id, n, list(map(tuple, spans)), words_of(kept_text))
            for doc_id, n, spans, kept_text in actual
        ],
        brute_force_remove_repeats(rows, words_of, window, within_document=True),
    )


def generate_overlapping_corpus(seed):
    """Generate documents sharing passage fragments at arbitrary offsets, plus periodic texts and edge cases."""
    rng = random.Random(seed)
    passages = [random_text(rng, 70).replace("7", "é").split() for _ in range(4)]
    rows = []
    for doc_id in rng.sample(range(-50, 1 << 40), 150):
        parts = [random_text(rng, rng.randrange(25), vocabulary=rng.choice([2, 1_000]))]
        for passage in rng.choices(passages, k=rng.randrange(3)):
            start = rng.randrange(50)
            parts += [
                " ".join(passage[start : start + rng.randrange(45)]),
                random_text(rng, doc_id % 2),
            ]
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(parts)))
    edge_cases = [
        None,
        "",
        " \n ",
        "a" * 300,
        "a" * 200,
        "x y " * 90,
        "y x " * 40,
        "\0" * 99,
        "\0" * 60,
    ]
    rows += [(-100 - i, text) for i, text in enumerate(edge_cases)]
    return rows + [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (None, None)]


@pytest.mark.parametrize("window, hot_count", [(50, 2_000), (50, 3), (7, 40)])
def test_removes_repeated_bytes_across_shards(spark, configure, window, hot_count):
    configure(SHARD_BYTES_SETTING, 1_500)
    assert_bytes_removed(
        spark, generate_overlapping_corpus(hot_count), window, hot_count=hot_count
    )


@pytest.mark.parametrize("window, hot_count", [(20, 2_000), (20, 3), (7, 20), (2, 20)])
def test_removes_repeated_passages_across_shards(spark, configure, window, hot_count):
    configure(SHARD_BYTES_SETTING, 1_500)
    assert_passages_removed(
        spark, generate_overlapping_corpus(hot_count), window, hot_count=hot_count
    )


def test_removes_repeated_passages_with_relay_routing(spark, configure, monkeypatch):
    configure(SHARD_BYTES_SETTING, 1_500)
    monkeypatch.setattr(shards, "MOST_DIRECT_SHARDS", 1)
    assert_passages_removed(spark, generate_overlapping_corpus(1), 20)


def test_deduplicates_very_long_texts(spark):
    long_text = random_text(random.Random(1), 30_000)
    rows = [(2, long_text[100_000:] + " z" * 20_000), (1, long_text), (3, "q" * 70_000)]
    assert_bytes_removed(spark, rows, 50)
    assert_passages_removed(spark, rows, 20)


def test_kept_text_preserves_whitespace_and_nulls(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc \n y\n"), (3, None), (4, "x\na b c")]
    deduped_df = remove_repeated_passages(create_documents_df(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(deduped_df, [(1, "a b c"), (2, " x\n\ny\n"), (3, None), (4, "")])


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_extra_columns_and_handles_empty_input(spark, operator):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a")])
    ).withColumn("SPANS", lit(1))
    [row] = operator(docs_df).collect()
    assert_conflicting_columns_preserved([row])
    assert row["spans"] == []
    assert operator(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("operator", OPERATORS)
def test_passage_shared_by_all_documents_does_not_skew_buckets(
    spark, configure, monkeypatch, operator
):
    configure(SHARD_BYTES_SETTING, 16_000)
    rng = random.Random(2)
    bucket_sizes = []
    original_answer = repeats.answer
    passage = random_text(rng, 10)
    rows = [
        (doc_id, f"{random_text(rng, 10)} {passage} {random_text(rng, 12)}")
        for doc_id in range(2_000)
    ]

    def record_bucket_sizes(packets, work, schema):
        if "text" in packets.columns:
            sizes_df = packets.groupBy("target").agg(F.sum(length("text")))
            bucket_sizes.extend(size for _, size in sizes_df.collect())
        return original_answer(packets, work, schema)

    monkeypatch.setattr(repeats, "answer", record_bucket_sizes)
    operator(create_documents_df(spark, rows), hot_count=100)
    assert len(bucket_sizes) > 30 and max(bucket_sizes) < 2 * sum(bucket_sizes) / len(
        bucket_sizes
    )


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"ab" * 9, b"\0", b"\xff" * 20]), min_size=1).map(
        b"".join
    )
)
def test_suffix_array_matches_naive_sort(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(data, len(data) + 9).tolist() == expected
    prefixes = [data[start : start + 20] for start in build_suffix_array(data, 20)]
    assert prefixes == sorted(prefixes)
