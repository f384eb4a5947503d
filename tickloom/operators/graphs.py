"""Spanning forests and connected components over ``(name_a, name_b, weight)`` edge lists.

While the edge count exceeds the per-task limit, Spark shrinks the graph by star contraction: each
component is labelled *head* or *tail* by a coin flip, and a tail whose maximum-weight edge leads to
a head merges into it. On average, each step removes a quarter of the components, regardless of
graph diameter. Once the remaining edges are within the limit, they are solved in a single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tickloom.operators.joins import lookup_join
from tickloom.workspace import materialize

TASK_EDGES_SETTING = "spark.tickloom.taskEdges"
DEFAULT_TASK_EDGES = 500_000

_EDGE_COLUMNS = ["weight", "name_a", "name_b"]


def _max_weight_edges(
    endpoints: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return each node's max-weight edge index, or -1. Ties go to the last edge to avoid cycles."""
    max_weights = np.full(num_nodes, -np.inf)
    best_edges = np.full(num_nodes, -1)
    for node_ids in endpoints:
        np.maximum.at(max_weights, node_ids, weights)
    for node_ids in endpoints:
        candidate_edges = np.flatnonzero(weights == max_weights[node_ids])
        np.maximum.at(best_edges, node_ids[candidate_edges], candidate_edges)
    return best_edges


def boruvka_forest(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Boruvka's algorithm and return the forest's edge indices and each node's root."""
    root = np.arange(num_nodes)
    in_forest = np.zeros(len(weights), dtype=bool)
    endpoints = np.array([sources, targets])
    edge_ids = np.arange(len(weights))
    while (is_crossing := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints.compress(is_crossing, axis=1)
        edge_ids = edge_ids[is_crossing]
        best_edges = _max_weight_edges(endpoints, weights[edge_ids], num_nodes)
        linked = np.flatnonzero(best_edges >= 0)
        in_forest[edge_ids[best_edges[linked]]] = True

        parent = np.arange(num_nodes)
        parent[linked] = endpoints[:, best_edges[linked]].sum(axis=0) - linked
        new_roots = linked[
            (parent[parent[linked]] == linked) & (linked < parent[linked])
        ]
        parent[new_roots] = new_roots
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root, endpoints = parent[root], parent[endpoints]
    return np.flatnonzero(in_forest), root


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    targets = merges.select(col("source").alias(column), "target")
    joined = lookup_join(df, targets, [column], "left", is_written=True)
    return joined.withColumn(column, coalesce("target", column)).select(df.columns)


def _star_merges(edges: DataFrame, step: int) -> DataFrame:
    def is_head(component: str) -> Column:
        return xxhash64(component, lit(step)) < 0

    def orient_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("source"), col(target).alias("target"))

    return (
        edges.select(
            *_EDGE_COLUMNS, inline(array(orient_edge("a", "b"), orient_edge("b", "a")))
        )
        .where(~is_head("source"))
        .groupBy("source")
        .agg(F.max(struct(*_EDGE_COLUMNS, "target")).alias("strongest"))
        .select("source", "strongest.*")
        .where(is_head("target"))
    )


def _contract_graph(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return each step's merges and the remaining edges between components ``a`` and ``b``."""
    max_edges = int(
        edges.sparkSession.conf.get(TASK_EDGES_SETTING, str(DEFAULT_TASK_EDGES))
    )
    edges = materialize(
        edges.selectExpr(*_EDGE_COLUMNS, "name_a AS a", "name_b AS b"), "edges"
    )
    merge_steps = []
    while edges.count() > max_edges:
        merges = materialize(_star_merges(edges, len(merge_steps)), "merges")
        merge_steps.append(merges)
        crossing_edges = (
            _relabel(_relabel(edges, "a", merges), "b", merges)
            .where("a != b")
            .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .agg(F.max(struct(*_EDGE_COLUMNS)).alias("strongest"))
        )
        edges = materialize(crossing_edges.select("strongest.*", "a", "b"), "edges")
    return merge_steps, edges


def _solve_locally(edges: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the spanning forest of the remaining edges and the resulting component merges."""
    components, node_ids = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    weights = edges["weight"].to_numpy()
    forest_indices, root = boruvka_forest(
        *np.split(node_ids, 2), weights, len(components)
    )
    merges = pd.DataFrame({"source": components, "target": components[root]})
    return edges.iloc[forest_indices][_EDGE_COLUMNS], merges


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of a spanning forest with maximum total weight."""
    merge_steps, remaining = _contract_graph(edges)
    schema = remaining.select(_EDGE_COLUMNS).schema
    forest = remaining.groupBy().applyInPandas(
        lambda pdf: _solve_locally(pdf)[0], schema
    )
    for merges in merge_steps:
        forest = forest.unionByName(merges.select(_EDGE_COLUMNS))
    return forest


def connected_components(names: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each of the distinct ``names`` with its ``component``, an arbitrary member's name."""
    merge_steps, remaining = _contract_graph(edges)
    final_merges = remaining.groupBy().applyInPandas(
        lambda pdf: _solve_locally(pdf)[1], "source string, target string"
    )
    roots = materialize(final_merges, "roots")
    for merges in reversed(merge_steps):
        resolved = _relabel(
            merges.selectExpr("source", "target AS root"), "root", roots
        )
        roots = materialize(roots.union(resolved), "roots")
    return _relabel(names.selectExpr("name", "name AS component"), "component", roots)
