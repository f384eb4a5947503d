"""Tests for lexicon learning and term counting. All texts and toxic terms are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, random_text
from tests.support import create_df
from tickloom.llm.lexicon import count_terms, learn_terms
from tickloom.llm.texts import TextBuffer

EXAMPLES_SCHEMA = "text string, wanted boolean"


def get_term_counts(texts, terms):
    return count_terms(TextBuffer.of(pa.array(texts, pa.string())), terms).tolist()


def generate_negative_examples(rng, count):
    return [(random_text(rng, 40, 3_000), False) for _ in range(count)]


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("abAé𝄞 +\n", max_size=20), min_size=1, max_size=5))
def test_term_counts_match_reference_implementation(texts):
    def reference_count(text):
        words = re.findall(r"[abé𝄞]+", ascii_lower(text))
        return sum(
            word == "ab" or (word.startswith("é") and word != "é") for word in words
        )

    assert get_term_counts(texts, ["ab", "é+"]) == [
        reference_count(text) for text in texts
    ]
    assert get_term_counts(texts, []) == [0] * len(texts)


def test_learns_stem_from_inflections_that_each_occur_once(spark):
    rng = random.Random(1)
    positives = [
        (f"{random_text(rng, 40, 3_000)} Grötz{suffix}!", True) for suffix in "abcdefgh"
    ]
    # A single occurrence in each long negative example must not disqualify the stem.
    long_negatives = [
        (f"{random_text(rng, 2_000, 3_000)} grötzing", False) for _ in range(8)
    ]
    terms = learn_terms(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            generate_negative_examples(rng, 200) + positives + long_negatives,
        )
    )
    assert terms == ("grötz+",)
    assert get_term_counts(["so grötzlich, Grötzen", "grötz ungrötzlich"], terms) == [
        2,
        0,
    ]


def test_learns_rare_term_after_common_term(spark):
    rng = random.Random(2)
    positives = [
        (f"{random_text(rng, 40, 3_000)} {word}", True)
        for word in ["blarg"] * 150 + ["zonk"] * 4
    ]
    assert learn_terms(
        create_df(
            spark, EXAMPLES_SCHEMA, generate_negative_examples(rng, 200) + positives
        )
    ) == ("blarg", "zonk")


def test_learns_no_terms_from_random_labels_duplicates_or_edge_cases(spark):
    rng = random.Random(3)
    randomly_labeled = [
        (text, rng.random() < 0.2) for text, _ in generate_negative_examples(rng, 400)
    ]
    edge_cases = [("blarg zonk", True)] * 50 + [
        (None, True),
        ("", False),
        ("blarg", None),
    ]
    single_class = [(f"blarg {i}", True) for i in range(20)]
    for rows in (randomly_labeled + edge_cases, single_class, []):
        assert learn_terms(create_df(spark, EXAMPLES_SCHEMA, rows)) == ()
