"""Connected components using alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.llm.columns import aggregate_for_join
from tickloom.llm.scratch import keep


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges ``(a, b)`` are undirected and may include duplicates and self-loops. Edges with a null
    endpoint are ignored. Adjacency lists are never collected: each step computes a minimum with
    map-side aggregation and joins it back, letting Spark split the skewed join for high-degree
    nodes. Each iteration is materialized in the shared scratch directory.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = keep(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = keep(_small_star(_large_star(edges)).distinct(), "edges")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_join(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(source.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("hangs"), count("*").alias("n")
    )
    return degrees.filter((col("hangs") == 1) & (col("n") > 1)).isEmpty()
