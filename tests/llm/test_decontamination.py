"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    positions_to_spans,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_lowercase(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tokenize_lowercase(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        matched_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if words[start:end] in ngram_index:
                    matched_positions.update(range(start, end))
                    matched_ids |= ngram_index[words[start:end]] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), positions_to_spans(
            matched_positions
        ), sorted(matched_ids), is_contaminated


@pytest.mark.parametrize("is_large", [False, True])
def test_contamination_matches_brute_force_search(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(7)
    items = [
        (item_id, random_text(rng, rng.choice([2, 5, 13, 14, 60])))
        for item_id in range(30)
    ]
    items += [
        items[0],
        (77, items[1][1]),
        (None, "nameless"),
        (78, None),
        (79, "?!"),
        (80, "É é"),
    ]
    texts = [
        None,
        "",
        "...",
        "é é",
        "É,é",
        "NAMELESS" + " x" * 19,
        "nameless" + " x" * 20,
    ]
    for _ in range(60):
        excerpts = (
            rng.choice(items[:30])[1].split()[rng.randrange(2) :] for _ in range(3)
        )
        leaked_passages = (
            rng.choice([" ", ",\n", "_"]).join(excerpt).upper() for excerpt in excerpts
        )
        fillers = (random_text(rng, rng.choice([0, 3, 300])) for _ in range(3))
        texts.append(
            " ".join(
                f"{filler} {passage}"
                for filler, passage in zip(fillers, leaked_passages)
            )
        )
    rows = [*enumerate(texts), (9, texts[9]), (9, texts[10]), (None, texts[11])]
    rows.append((999, f"{random_text(rng, 30_000)} {texts[12]}"))

    result_df = find_contamination(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    ).drop("text")
    actual = [
        (*row[:3], list(map(tuple, row[3])), *row[4:]) for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_removes_documents_or_spans_and_preserves_other_columns(spark):
    filler = "and so on " * 40
    rows = [
        (1, "Red, green."),
        (2, f"({filler}RED-green! 𝄞\nred green"),
        (3, None),
        (4, " red "),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "red green")])
    filtered_rows = drop_contaminated(docs_df, benchmark_df).collect()
    cleaned_rows = remove_contaminated_spans(docs_df, benchmark_df).collect()
    assert_same_rows([row[:2] for row in filtered_rows], rows[1:])
    assert_same_rows(
        [row[:2] for row in cleaned_rows], [(1, ""), (2, f"({filler}𝄞\n"), *rows[2:]]
    )
    assert_conflicting_columns_preserved(
        filtered_rows
        + cleaned_rows
        + find_contamination(docs_df, benchmark_df).collect()
    )


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    result_df = find_contamination(docs_df, benchmark_df.limit(0))
    assert_same_rows(result_df, [(1, "a b", 2, 0, [], [], False)])
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_scan_uses_broadcast_join_without_python_udfs(spark, monkeypatch, capsys):
    original_keep = decontamination.keep

    def explain_and_materialize(df, label):
        df.explain()
        return original_keep(df, label)

    monkeypatch.setattr(decontamination, "keep", explain_and_materialize)
    find_contamination(
        create_documents_df(spark, [(1, "a")]),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "a")]),
    ).explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and not re.search(
        "Python|Arrow|Pandas|NestedLoop", plans
    )
