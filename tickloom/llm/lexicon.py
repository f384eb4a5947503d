"""Learn words and stems that predict a text class from labelled data, using sequential covering.

A term is either a word from :func:`tickloom.llm.columns.lowercase_words` or a stem followed by
``+``, which matches any longer word with that prefix. A stem pools the counts of inflections that
may be too rare to learn individually, and also matches inflections not seen in training.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode

from tickloom.llm.arrays import group_sums
from tickloom.llm.columns import NON_ALPHANUMERIC_BYTES
from tickloom.llm.scratch import keep
from tickloom.llm.texts import TextBuffer, add_columns

STEM_WILDCARD = "+"
STEM_LENGTHS = range(3, 11)
MAX_TERMS = 2_000
MIN_PRECISION = 0.7
# Long texts contain almost every stem, so require at least one occurrence per this many words.
WORDS_PER_MENTION = 500

_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NON_ALPHANUMERIC_BYTES, b" " * len(NON_ALPHANUMERIC_BYTES)
)


def count_terms(texts: TextBuffer, terms: Sequence[str]) -> np.ndarray:
    """Count the words in each text that match any of the terms."""
    if not terms:
        return np.zeros(len(texts), np.int64)
    words = texts.lower().words(NON_ALPHANUMERIC_BYTES)
    patterns = (
        re.escape(_strip_wildcard(term)) + ("." if _is_stem(term) else "$")
        for term in terms
    )
    matches = pc.match_substring_regex(
        words.spellings().to_arrow(), f"^(?:{'|'.join(patterns)})"
    )
    return group_sums(matches.to_numpy(zero_copy_only=False), words.bounds)


def learn_terms(examples: DataFrame, max_terms: int = MAX_TERMS) -> tuple[str, ...]:
    """Learn terms that predict ``wanted`` from a bounded sample of ``(text, wanted)`` rows.

    Spark counts every term, and the top ``max_terms`` become candidates. A candidate is selected
    if its information gain exceeds the cost of encoding it among all terms (minimum description
    length), so the threshold rises with the risk of a spurious match. Texts covered by selected
    terms are then removed, which lets terms from a rarer language be found in the remainder.

    Duplicate examples count once, null text has no terms, and rows with a null label are ignored.
    No terms are learned unless there are both positive and negative examples.
    """
    examples = keep(
        examples.filter(col("wanted").isNotNull()).distinct(), "term-examples"
    )
    term_counts = (
        _with_terms(examples)
        .select("wanted", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_if("wanted").alias("right"), F.count("*").alias("texts"))
    )
    term_counts = keep(term_counts.filter(col("texts") > 1), "term-counts")
    high_precision_terms = term_counts.filter(
        col("right") >= MIN_PRECISION * col("texts")
    )
    candidates = high_precision_terms.orderBy(desc("right"), "texts", "term").take(
        max_terms
    )
    # Sort the most specific terms first so that they win ties.
    terms = sorted(
        (row["term"] for row in candidates), key=lambda t: (-len(_strip_wildcard(t)), t)
    )
    if not terms:
        return ()

    table = _with_terms(examples, frozenset(terms)).toArrow()
    doc_terms = table["terms"].combine_chunks()
    term_doc_matrix = np.zeros((len(terms), len(table)), bool)
    term_doc_matrix[
        pc.index_in(doc_terms.flatten(), pa.array(terms)),
        doc_terms.value_parent_indices(),
    ] = True
    return tuple(
        _select_covering_terms(
            terms,
            term_doc_matrix,
            table["wanted"].to_numpy(),
            math.log(term_counts.count()),
        )
    )


def _is_stem(term: str) -> bool:
    return term.endswith(STEM_WILDCARD)


def _strip_wildcard(term: str) -> str:
    return term.removesuffix(STEM_WILDCARD)


def _subsumes(general_term: str, term: str) -> bool:
    return (
        _is_stem(general_term)
        and term.startswith(_strip_wildcard(general_term))
        and term != _strip_wildcard(general_term)
    )


def _extract_terms(text: bytes) -> set[str]:
    """Return the words and stems that meet the minimum term frequency in a text."""
    words = (
        text.lower()
        .translate(_NON_ALPHANUMERIC_TO_SPACE)
        .decode(errors="replace")
        .split(" ")
    )
    term_counts = Counter(filter(None, words))
    min_count = term_counts.total() / WORDS_PER_MENTION
    for stem_length in STEM_LENGTHS:
        words = [word for word in words if len(word) > stem_length]
        term_counts.update([word[:stem_length] + STEM_WILDCARD for word in words])
    return {term for term, count in term_counts.items() if count >= min_count}


def _with_terms(
    examples: DataFrame, vocabulary: frozenset[str] | None = None
) -> DataFrame:
    """Replace each text with its distinct ``terms``, restricted to ``vocabulary`` if given."""

    def extract_batch(texts: pa.Array) -> list[list]:
        term_sets = map(_extract_terms, TextBuffer.of(texts))
        return [
            [
                list(terms if vocabulary is None else terms & vocabulary)
                for terms in term_sets
            ]
        ]

    return add_columns(
        examples, "text", extract_batch, "terms array<string>", keep_source=False
    )


def _select_covering_terms(
    terms: list[str], term_doc_matrix: np.ndarray, labels: np.ndarray, min_gain: float
) -> Iterator[str]:
    """Select terms in passes, evaluating each pass on the texts not covered by earlier passes."""
    while True:
        gains = _information_gain(
            term_doc_matrix[:, labels].sum(axis=1), term_doc_matrix.sum(axis=1), labels
        )
        selected, is_uncovered = [], np.ones(len(labels), bool)
        for term_index in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains > min_gain)
        ]:
            term, newly_covered_labels = (
                terms[term_index],
                labels[term_doc_matrix[term_index] & is_uncovered],
            )
            overlaps_selected = any(
                _subsumes(term, other) or _subsumes(other, term) for other in selected
            )
            if (
                not overlaps_selected
                and newly_covered_labels.sum()
                >= MIN_PRECISION * len(newly_covered_labels)
            ):
                selected.append(term)
                is_uncovered &= ~term_doc_matrix[term_index]
        if not selected:
            return
        yield from selected
        term_doc_matrix = term_doc_matrix[:, is_uncovered]
        labels = labels[is_uncovered]


def _information_gain(
    n_positive: np.ndarray, n_texts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each term's total information gain in nats, or 0 unless it favours positive labels."""
    total_positive = labels.sum()
    total_texts = len(labels)
    split_entropy = _label_entropy(n_positive, n_texts) + _label_entropy(
        total_positive - n_positive, total_texts - n_texts
    )
    exceeds_base_rate = n_positive * total_texts > total_positive * n_texts
    return np.where(
        exceeds_base_rate,
        _label_entropy(total_positive, total_texts) - split_entropy,
        0,
    )


def _label_entropy(n_positive: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """Return the total entropy of ``n_texts`` binary labels, of which ``n_positive`` are true."""
    total_term, positive_term, negative_term = (
        n * np.log(np.maximum(n, 1))
        for n in (n_texts, n_positive, n_texts - n_positive)
    )
    return total_term - positive_term - negative_term
