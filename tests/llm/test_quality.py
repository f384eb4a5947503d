"""Tests for text statistics against a Python reference, and for learned rules on held-out rows."""

import random
from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, expr, lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df
from tickloom.llm.decision_list import learn_decision_list
from tickloom.llm.jobs import read_table
from tickloom.llm.quality import QualityRules, add_text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_FRAGMENTS = [
    "a",
    "A",
    "é𝄞",
    "#",
    "<&",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\xa0",
    "\x1c",
    "a b ",
    "z" * 40,
]


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=30
    )
)
def test_text_statistics_match_python_reference(spark, texts):
    rows = list(enumerate([*texts, None, "", "a b c", "a b c", "x y\n" * 300_000]))
    actual_df = add_text_statistics(create_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual_df, [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    )


def test_decision_list_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    noisy_data = features.assign(
        bad=(true_labels ^ (rng.random(len(features)) < 0.03)).astype(float)
    )
    model = learn_decision_list(noisy_data[:4_000], list("abcd"), ["bad"])
    assert 2 <= len(model.rules) <= 5

    held_out_df = spark.createDataFrame(features[4_000:].assign(truth=true_labels))
    predictions = held_out_df.select(
        "truth", model.verdict(), expr(str(model))
    ).collect()
    assert all(
        prediction == sql_prediction for _, prediction, sql_prediction in predictions
    )
    assert (
        np.mean(
            [is_bad == (prediction == "bad") for is_bad, prediction, _ in predictions]
        )
        > 0.98
    )


def test_learns_no_rules_from_single_class_or_constant_features():
    for labels in ([1.0] * 9, [0.0] * 9, [0.0, 1.0, 1.0] * 3, [np.nan] * 9):
        assert not learn_decision_list(
            pd.DataFrame({"a": 1, "bad": labels}), ["a"], ["bad"]
        ).rules


def test_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = QualityRules.learn(docs_df, labels_df.where("doc_id % 4 != 0"))
    held_out_df = rules.judge(docs_df).join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    label_groups = held_out_df.where("NOT base_failed").groupBy("quality", "toxic")
    keep_rates = {
        row[:2]: row[2]
        for row in label_groups.agg(avg(col("kept").cast("int"))).collect()
    }
    assert keep_rates[1, 0] > 0.97 and keep_rates[0, 0] < 0.1 and keep_rates[1, 1] < 0.5


def test_rules_handle_edge_case_labels_and_documents(spark):
    rng = random.Random(8)
    rows = [
        (n, random_text(rng, 60).replace(" ", "### " if n % 2 else " "))
        for n in range(40)
    ]
    labels = [(doc_id, 1 - doc_id % 2, None) for doc_id in range(30)]
    labels += [(1, 1, 0), (2, None, None), (None, 0, 1), (12_345, 0, 0)]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, "a b c " * 40),
        (None, rows[0][1]),
        rows[0],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + edge_cases)
    ).withColumn("kept", lit("mine"))

    filtered_rows = (
        QualityRules.learn(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        .filter(docs_df)
        .collect()
    )
    assert_same_rows([row[:2] for row in filtered_rows], rows[::2] + edge_cases[3:])
    assert_conflicting_columns_preserved(filtered_rows)
    assert {row["kept"] for row in filtered_rows} == {"mine"}

    base_rules = QualityRules.learn(
        docs_df.limit(0), create_df(spark, LABELS_SCHEMA, [])
    )
    reasons_df = base_rules.judge(
        create_documents_df(spark, [rows[1], *edge_cases[:3]])
    ).select("doc_id", "reason")
    assert_same_rows(
        reasons_df,
        [(1, None), (50, "too_short"), (51, "too_short"), (52, "repetitive")],
    )
    assert base_rules.filter(docs_df.limit(0)).count() == 0
