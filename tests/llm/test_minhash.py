"""Tests for near-duplicate detection and connected components against brute-force references."""

import itertools
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df
from tickloom.llm.components import connected_components
from tickloom.llm.minhash import drop_near_duplicates, find_near_duplicates
from tickloom.llm.open_buckets import TILE_SHINGLES_SETTING
from tickloom.llm.shingles import Shingler, agreement


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [(key, len(shingles[key]), roots[key], roots[key] == key) for key, _ in rows]


def test_matches_brute_force_on_clusters_chains_and_shared_passages(spark, configure):
    configure(TILE_SHINGLES_SETTING, 20_000)
    rng = random.Random(3)
    base, chain, passage = (random_text(rng, count).split() for count in (120, 400, 60))
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a b c d",
        "a b c d a b c d",
    ]
    for _ in range(150):
        edit_positions = rng.sample(range(120), rng.randrange(7))
        texts.append(
            " ".join(
                random_text(rng, 1) if i in edit_positions else w
                for i, w in enumerate(base)
            )
        )
    texts += [
        " ".join(chain[start : start + 93]) for start in [*range(0, 200, 10), 201]
    ]
    texts += [
        " ".join([*passage, random_text(rng, rng.randrange(4, 40))]) for _ in range(120)
    ]
    texts += [random_text(rng, 40_000)] * 2
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += rows[10:14]
    result_df = find_near_duplicates(create_documents_df(spark, rows), 4)
    assert_same_rows(result_df.drop("text"), brute_force_near_duplicates(rows, 4))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(4)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (7, other_text),
        (None, text),
        (9, None),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(5, text), (7, other_text), (None, text), (9, None)],
    )
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_signatures_estimate_similarity_without_bias():
    rng = random.Random(5)
    word_lists = [random_text(rng, 100).split() for _ in range(200)]
    left_signatures, right_signatures = (
        pa.array(
            Shingler(1, 128).sketches(
                pa.array([" ".join(words[word_slice]) for words in word_lists])
            )[2]
        )
        for word_slice in (slice(0, 90), slice(10, 100))
    )
    estimates = agreement(left_signatures, right_signatures).to_numpy()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_connected_components_handles_shuffled_path_star_and_degenerate_edges(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7, 7),
        (300, 300),
    ]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, *edges, (1, None)])
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
