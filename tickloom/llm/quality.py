"""Quality rules: text statistics, two fixed rules, and a decision list learned from labels."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from tickloom.llm.arrays import (
    group_sums,
    mix64,
    sizes_to_group_ids,
    ranges,
    window_hashes,
)
from tickloom.llm.columns import PassthroughColumns, quoted_col
from tickloom.llm.decision_list import DecisionList, learn_decision_list
from tickloom.llm.lexicon import count_terms, learn_terms
from tickloom.llm.scratch import keep
from tickloom.llm.texts import WHITE_SPACE, TextBuffer, WordOffsets, add_columns
from tickloom.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Byte values included in each character count. A code point is counted by its leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes(range(256)).translate(None, WHITE_SPACE + _CONTINUATION_BYTES),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_flagged",
)
# Each ratio's numerator and denominator.
RATIO_COLUMNS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "flagged_share": ("n_flagged", "n_words"),
}

_FEATURE_COLUMNS = ("n_words", "n_flagged", *RATIO_COLUMNS)
_REPEAT_NGRAM_SIZE = 3


def add_text_statistics(
    docs: DataFrame, flagged_words: Sequence[str] = (), text_column: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` over the full text, all zero if null or empty.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, ``n_repeat_words`` counts words covered by a trigram that occurs
    more than once in the text, and ``n_flagged`` counts matches of ``flagged_words``, ignoring ASCII
    case and punctuation. Flagged words must be lowercase; a trailing ``+`` matches all longer words
    with that prefix.
    """
    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = add_columns(
        docs,
        text_column,
        lambda texts: _compute_counts(texts, flagged_words),
        counts_schema,
    )
    return counts_df.withColumns(
        {
            name: col(numer) / greatest(denom, lit(1))
            for name, (numer, denom) in RATIO_COLUMNS.items()
        }
    )


@dataclass(frozen=True)
class QualityRules:
    """Learned rules and the terms counted by ``n_flagged``. Print ``learned`` to view the rules."""

    learned: DecisionList
    flagged_words: tuple[str, ...] = ()

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityRules:
        """Learn rules that reject documents labelled ``quality`` 0 or ``toxic`` 1.

        Up to ``max_examples`` labelled documents are sampled by id hash. Null labels are treated as
        unknown, conflicting labels resolve to the worse one, and duplicate ids resolve to the
        lexicographically smallest text. With no labels, only the fixed rules apply.
        """
        texts = docs.select(
            quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
        )
        sampled_labels = (
            labels.groupBy(quoted_col(id_column).alias("id"))
            .agg(
                F.max(col("quality") == 0).cast("double").alias("low_quality"),
                F.max(col("toxic") == 1).cast("double").alias("toxic"),
            )
            .join(texts.select("id"), "id", "left_semi")
            .orderBy(xxhash64("id"), "id")
            .limit(max_examples)
        )
        examples = lookup_join(texts, sampled_labels, ["id"]).groupBy(
            sampled_labels.columns
        )
        examples = keep(examples.agg(F.min("text").alias("text")), "labelled")
        flagged_words = learn_terms(
            examples.select("text", (col("toxic") == 1).alias("wanted"))
        )
        features_df = add_text_statistics(examples, flagged_words).select(
            *sampled_labels.columns, *_FEATURE_COLUMNS
        )
        features_pdf = features_df.toArrow().sort_by("id").to_pandas()
        return cls(
            learn_decision_list(
                features_pdf, _FEATURE_COLUMNS, ["low_quality", "toxic"]
            ),
            flagged_words,
        )

    def judge(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add text statistics, ``base_failed``, the rejection ``reason`` and ``kept`` to each row.

        The fixed rules take precedence: they reject text with fewer than 50 words (including null
        or empty text) or with more than half of its words repeated. Rows are evaluated
        independently.
        """
        too_short = col("n_words") < MIN_WORDS
        repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
        base_reason = when(too_short, "too_short").when(repetitive, "repetitive")
        return (
            add_text_statistics(docs, self.flagged_words, text_column)
            .withColumn("base_failed", too_short | repetitive)
            .withColumn("reason", base_reason.otherwise(self.learned.verdict()))
            .withColumn("kept", col("reason").isNull())
        )

    def filter(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that pass :meth:`judge`, with their original columns unchanged."""
        passthrough = PassthroughColumns(docs)
        text_alias = passthrough.alias(text_column)
        evaluated_df = self.judge(docs.select(passthrough.hidden()), text_alias)
        return evaluated_df.where("kept").select(passthrough.restored())


def _compute_counts(values: pa.Array, flagged_words: Sequence[str]) -> list[np.ndarray]:
    texts = TextBuffer.of(values)
    words = texts.words()
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in texts]
    )
    char_counts = [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _COUNTED_BYTES.values()
    ]

    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = np.array([len(doc_lines) for doc_lines in lines])
    n_dup_lines = n_lines - [len(set(doc_lines)) for doc_lines in lines]

    n_flagged = count_terms(texts, flagged_words)
    return [
        words.counts,
        *char_counts,
        n_lines,
        n_dup_lines,
        _count_repeated_words(words),
        n_flagged,
    ]


def _count_repeated_words(words: WordOffsets) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - _REPEAT_NGRAM_SIZE + 1, 0)
    starts = ranges(words.bounds[:-1], ngram_counts)
    doc_salts = mix64(sizes_to_group_ids(ngram_counts).astype(np.uint64))
    ngram_ids, _ = pd.factorize(
        window_hashes(words.hashes(), _REPEAT_NGRAM_SIZE)[starts] ^ doc_salts
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_covered[repeat_starts + offset] = True
    return group_sums(is_covered, words.bounds)
