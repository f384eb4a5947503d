"""Test peers, spanning trees, connected components and similar days against brute-force results."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    create_df,
    to_hourly_matrix,
    create_returns_df,
    load_returns_matrix,
    collect_rows,
)
from tickloom.operators import correlation, similar_days
from tickloom.operators.graphs import (
    TASK_EDGES_SETTING,
    connected_components,
    maximum_spanning_forest,
    boruvka_forest,
)
from tickloom.plans.markets import (
    correlated_peers,
    correlation_tree,
    similar_price_days,
)

EDGES_SCHEMA = "weight double, name_a string, name_b string"


def compute_pairwise_correlations(matrix):
    pairs = {}
    for name_a, name_b in itertools.combinations(sorted(matrix.columns), 2):
        pair_returns = np.array([matrix[name_a], matrix[name_b]])
        pair_returns = pair_returns[:, np.isfinite(pair_returns).all(axis=0)]
        if pair_returns.shape[1] >= 24 and np.ptp(pair_returns, axis=1).all():
            pairs[name_a, name_b] = (
                np.corrcoef(pair_returns)[0, 1],
                pair_returns.shape[1],
            )
    return pairs


def kruskal(edges):
    """Return a maximum spanning forest of (weight, name_a, name_b) edges and each node's component."""
    components = {name: frozenset([name]) for edge in edges for name in edge[1:]}
    forest = []
    for edge in sorted(edges, reverse=True):
        if components[edge[1]] != components[edge[2]]:
            forest.append(edge)
            merged = components[edge[1]] | components[edge[2]]
            components.update(dict.fromkeys(merged, merged))
    return forest, components


def assert_maximum_spanning_forest(actual, edges):
    expected, _ = kruskal(edges)
    assert len(kruskal(actual)[0]) == len(actual) == len(expected)
    assert sum(edge[0] for edge in actual) == pytest.approx(
        sum(edge[0] for edge in expected)
    )


def assert_best_peers(result, matrix):
    pairs = compute_pairwise_correlations(matrix)
    actual = sorted(collect_rows(result))
    assert pairs and len({(row[0], row[2]) for row in actual}) == len(actual)
    for name in matrix.columns:
        top_correlations = sorted(
            (pairs[pair][0] for pair in pairs if name in pair), reverse=True
        )[:5]
        asset_rows = [row for row in actual if row[0] == name]
        assert [row[1] for row in asset_rows] == list(
            range(1, len(top_correlations) + 1)
        )
        assert [row[3] for row in asset_rows] == pytest.approx(
            top_correlations, abs=1e-9
        )
    for name, _, peer, *metrics in actual:
        assert metrics == pytest.approx(
            pairs[min(name, peer), max(name, peer)], abs=1e-9
        )


def test_top_peers_match_brute_force(spark, data_dir):
    assert_best_peers(correlated_peers(spark, data_dir), load_returns_matrix(data_dir))


def test_peers_with_gaps_and_nearly_constant_returns(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_ASSETS", 2)
    rng = np.random.default_rng(1)
    values = rng.normal(0, 0.01, (60, 9))
    values[:, 0] = 0.1
    values[:30, 1] = 0.1
    values[30:, 2] = np.nan
    values[23:, 3] = np.nan
    values[24:, 4] = np.nan
    values[:, 5] = 0.5 + values[:, 6] * 1e-4
    values[:, 7] = 0
    matrix = to_hourly_matrix(values)
    assert_best_peers(
        correlation.find_top_peers(create_returns_df(spark, matrix)), matrix
    )


def test_blocks_with_disjoint_time_ranges_are_not_paired(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_ASSETS", 3)
    values = np.random.default_rng(6).normal(size=(120, 30))
    for asset in range(24):
        values[np.arange(120) // 30 != asset % 4, asset] = np.nan
    values[:, 24:] = 0
    returns = create_returns_df(spark, to_hourly_matrix(values))
    overlapping_blocks = correlation.find_overlapping_blocks(
        correlation.pack_blocks(returns)
    )
    assert overlapping_blocks == [
        [block // 2 * 2, block // 2 * 2 + 1] for block in range(8)
    ]
    assert_best_peers(correlation.find_top_peers(returns), to_hourly_matrix(values))


@pytest.mark.parametrize("outsiders, most_tiles", [(0, 57), (6, 96), (60, 267)])
def test_skips_tiles_within_same_cluster(spark, monkeypatch, outsiders, most_tiles):
    tiles = []
    original_tile_forests = correlation._tile_forests

    def tile_forests_spy(blocks, paired_blocks, min_correlation):
        tiles.extend(
            (a, b)
            for a, block_ids in enumerate(paired_blocks)
            for b in block_ids
            if a <= b
        )
        return original_tile_forests(blocks, paired_blocks, min_correlation)

    monkeypatch.setattr(correlation, "_tile_forests", tile_forests_spy)
    # 20 blocks produce 210 tiles (block pairs), 57 of them on or near the diagonal.
    monkeypatch.setattr(correlation, "BLOCK_ASSETS", 3)
    rng = np.random.default_rng(8)
    matrix = to_hourly_matrix(
        rng.normal(size=(96, 1)) + 0.3 * rng.normal(size=(96, 60))
    )
    names = sorted(matrix.columns)
    if outsiders:
        outlier_names = [
            names[index] for index in np.linspace(0, 59, outsiders, dtype=int)
        ]
        matrix[outlier_names] = rng.normal(size=(96, outsiders))
        matrix[outlier_names[-1]] = 2 * matrix[outlier_names[0]]

    edges = [
        (weight, *pair)
        for pair, (weight, _) in compute_pairwise_correlations(matrix).items()
    ]
    clusters = {name: [name] for name in names} | kruskal(
        [e for e in edges if e[0] >= 0.5]
    )[1]
    returns = create_returns_df(spark, matrix)
    actual = correlation.cluster_by_correlation(
        returns.select("name").distinct(), returns
    )
    assert_same_rows(
        actual,
        [(name, min(cluster), len(cluster)) for name, cluster in clusters.items()],
    )
    assert len(tiles) <= most_tiles


def test_peers_and_forest_with_only_two_assets(spark):
    matrix = to_hourly_matrix(np.random.default_rng(5).normal(size=(30, 2)))
    assert_best_peers(
        correlation.find_top_peers(create_returns_df(spark, matrix)), matrix
    )
    assert (
        correlation.build_correlation_forest(create_returns_df(spark, matrix)).count()
        == 1
    )


def test_correlation_tree_is_maximum_spanning_forest(spark, data_dir, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_ASSETS", 6)
    pairs = compute_pairwise_correlations(load_returns_matrix(data_dir))
    tree = [
        (weight, *names)
        for *names, weight in collect_rows(correlation_tree(spark, data_dir))
    ]
    assert [edge[0] for edge in tree] == pytest.approx(
        [pairs[edge[1:]][0] for edge in tree]
    )
    assert_maximum_spanning_forest(tree, [(pairs[pair][0], *pair) for pair in pairs])


@pytest.mark.parametrize("task_edges", [25, 10_000])
def test_graph_operators_handle_chains_stars_and_tied_weights(
    spark, configure, task_edges
):
    configure(TASK_EDGES_SETTING, task_edges)
    rng = random.Random(4)
    edges = [(float(i), f"chain{i}", f"chain{i + 1}") for i in range(40)]
    edges += [(1.0, "hub", f"spoke{i}") for i in range(30)]
    clique_pairs = itertools.combinations([f"knot{i}" for i in range(9)], 2)
    edges += [(rng.choice([-0.5, 0.5]), *pair) for pair in clique_pairs]
    graph = create_df(spark, EDGES_SCHEMA, edges)

    forest = collect_rows(maximum_spanning_forest(graph))
    assert set(forest) <= set(edges)
    assert_maximum_spanning_forest(forest, edges)

    expected_components = {**kruskal(edges)[1], "alone": frozenset(["alone"])}
    names = create_df(spark, "name string", [(name,) for name in expected_components])
    labels = collect_rows(connected_components(names, graph))
    assert_same_rows([row[:1] for row in labels], names)
    assert all(component in expected_components[name] for name, component in labels)
    assert len({component for _, component in labels}) == 4


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(0, 11), st.integers(0, 11)),
        max_size=30,
    )
)
def test_boruvka_forest_matches_kruskal(edges):
    weights, src, dst = np.array(edges, dtype=int).reshape(-1, 3).T
    edge_indices, roots = boruvka_forest(src, dst, weights.astype(float), 12)
    assert_maximum_spanning_forest([edges[index] for index in edge_indices], edges)
    assert (roots[src] == roots[dst]).all() and len(set(roots)) == 12 - len(
        edge_indices
    )


def validate_and_compute_recall(result, matrix):
    """Validate each row's cosine similarity and rank, and return recall against the exact top five."""
    unit_vectors = {}
    for day, returns in matrix.groupby(matrix.index.date):
        full_day = returns.set_axis(returns.index.hour).reindex(range(24)).fillna(0)
        for name in matrix.columns[(returns.count() >= 6) & full_day.any()]:
            unit_vectors[name, day] = full_day[name].to_numpy() / np.linalg.norm(
                full_day[name]
            )
    index = {key: position for position, key in enumerate(unit_vectors)}
    vectors = np.array(list(unit_vectors.values()))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    k = min(5, len(unit_vectors) - 1)
    kth_similarity = np.sort(cosines, axis=1)[:, -k]

    actual = sorted(collect_rows(result))
    expected_ranks = [
        (*key, rank + 1) for key in sorted(unit_vectors) for rank in range(k)
    ]
    assert [row[:3] for row in actual] == expected_ranks
    assert len({row[:2] + row[3:5] for row in actual}) == len(actual)
    similarities = np.array([row[5] for row in actual])
    assert (np.diff(similarities.reshape(-1, k)) <= 0).all()
    assert np.allclose(
        similarities, [cosines[index[row[:2]], index[row[3:5]]] for row in actual]
    )
    return np.mean([row[5] >= kth_similarity[index[row[:2]]] - 1e-6 for row in actual])


def test_similar_days_meet_recall_threshold(spark, data_dir):
    assert (
        validate_and_compute_recall(
            similar_price_days(spark, data_dir), load_returns_matrix(data_dir)
        )
        >= 0.95
    )


def test_similar_days_recall_with_noise_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(similar_days, "SEARCHES_PER_TASK", 500)
    values = np.random.default_rng(2).normal(size=(24, 3_000))
    values[:, :1_000] = values[:, :1]
    matrix = to_hourly_matrix(values)
    assert (
        validate_and_compute_recall(
            similar_days.find_similar_days(create_returns_df(spark, matrix)), matrix
        )
        >= 0.95
    )


def test_skewed_cell_is_split_into_bounded_groups(spark, monkeypatch):
    group_sizes = []
    original_assign_tasks = similar_days._deal_into_tasks

    def assign_tasks_spy(*args):
        assignments = original_assign_tasks(*args)
        groups = assignments.groupBy("cell", "search_lane", "member_lane").count()
        group_sizes.extend(group["count"] for group in groups.collect())
        return assignments

    monkeypatch.setattr(similar_days, "_deal_into_tasks", assign_tasks_spy)
    monkeypatch.setattr(similar_days, "SEARCHES_PER_TASK", 300)
    monkeypatch.setattr(similar_days, "MEMBERS_PER_TASK", 150)
    values = np.random.default_rng(7).normal(size=(24, 2_400))
    values[:, :800] = values[:, :1] + 1e-6 * values[:, :800]
    matrix = to_hourly_matrix(values)
    assert (
        validate_and_compute_recall(
            similar_days.find_similar_days(create_returns_df(spark, matrix)), matrix
        )
        >= 0.95
    )
    assert max(group_sizes) < 550


def test_similar_days_returns_all_other_days_for_small_input(spark):
    matrix = to_hourly_matrix(np.random.default_rng(3).normal(size=(24, 3)))
    assert (
        validate_and_compute_recall(
            similar_days.find_similar_days(create_returns_df(spark, matrix)), matrix
        )
        == 1
    )
    assert (
        similar_days.find_similar_days(create_returns_df(spark, matrix[["n0"]])).count()
        == 0
    )
