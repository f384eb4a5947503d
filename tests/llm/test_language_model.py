"""Tests for the HMM against sums over all state paths, and for scores against unigram counts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from tickloom.llm import shards
from tickloom.llm.hmm import HiddenMarkovModel
from tickloom.llm.jobs import document_likelihoods
from tickloom.llm.language_model import score_documents
from tickloom.llm.shards import SHARD_BYTES_SETTING

SEQUENCES = [[0, 3, 1], [], [2], [1, 1, 0, 3, 2]]


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    log_likelihoods = []
    counts = np.zeros((4 + 3 + 1, 3))
    for sequence in SEQUENCES:
        sequence_prob = 0.0
        weighted_counts = np.zeros_like(counts)
        for path in itertools.product(range(3), repeat=len(sequence)):
            transitions = list(zip(path, path[1:]))
            path_prob = math.prod(model.start[list(path[:1])]) * math.prod(
                [
                    *model.emission[sequence, list(path)],
                    *(model.transition[transition] for transition in transitions),
                ]
            )
            sequence_prob += path_prob
            for index in [
                *zip(sequence, path),
                *((4 + a, b) for a, b in transitions),
                *zip([7], path),
            ]:
                weighted_counts[index] += path_prob
        log_likelihoods.append(math.log10(sequence_prob))
        counts += weighted_counts / sequence_prob

    symbols = np.array(sum(SEQUENCES, []))
    offsets = np.cumsum([0, *map(len, SEQUENCES)])
    assert model.log10_likelihoods(symbols, offsets) == pytest.approx(log_likelihoods)
    assert model.expected_counts(
        symbols, offsets[:-1], np.diff(offsets)
    ) == pytest.approx(counts)


@pytest.mark.parametrize("most_direct", [1, 1_000])
def test_counts_and_base_scores_over_many_shards(
    spark, configure, monkeypatch, most_direct
):
    monkeypatch.setattr(shards, "MOST_DIRECT_SHARDS", most_direct)
    configure(SHARD_BYTES_SETTING, 20_000)
    rng = random.Random(9)
    texts = [random_text(rng, rng.randrange(60), 900).upper() for _ in range(200)]
    texts += [None, "", "É é\tÉ", random_text(rng, 50_000, 900)]
    rows = [*enumerate(texts), (1, texts[1]), (None, "x")]

    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(
        token for doc_id, text in rows if (doc_id or 0) % 10 for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            not (doc_id or 0) % 10,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = score_documents(docs_df, col("doc_id") % 10 == 0, iterations=1).collect()
    assert_same_rows([(row["doc_id"], *row[-6:-1]) for row in actual], expected)
    assert all(-math.inf < row["score"] < 0 for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_hmm_outperforms_unigram_model_on_held_out_text(spark, sample_dir):
    held_out_df = document_likelihoods(spark, sample_dir).filter("held_out")
    gain_per_token = held_out_df.agg(
        F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain_per_token > 0.2


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(True), iterations=1
    ).collect()
    assert (
        row[1:6] == (True, 3, 0, 0, pytest.approx(0)) and -math.inf < row["score"] < 0
    )
    assert (
        score_documents(
            create_documents_df(spark, []), lit(False), iterations=1
        ).count()
        == 0
    )
