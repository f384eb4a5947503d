"""Exact fallback for MinHash buckets whose members are not all connected through their leaders.

Most such buckets contain unrelated documents that share a passage. A node can only match another
component if enough of its shingles occur outside its own component, which is checked in linear
time. The remaining candidates are compared in bounded-size tiles, each emitting a spanning forest
instead of every edge. The comparison cost is quadratic in the number of nodes outside the largest
component of a neighbourhood (a group of components connected by shared buckets).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import aggregate_for_join
from tickloom.llm.components import connected_components
from tickloom.llm.scratch import keep
from tickloom.operators.joins import lookup_join

TILE_SHINGLES_SETTING = "spark.tickloom.tileShingles"
DEFAULT_TILE_SHINGLES = 1 << 20

# Minimum weight of a set, in shingles. This bounds the number of nodes on each side of a tile.
_MIN_WEIGHT = 512
_MATMUL_BLOCK_SIZE = 2048


def find_remaining_edges(
    buckets: DataFrame, shingle_sets: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return edges ``(a, b)`` between roots of ``components`` whose similar nodes share a bucket."""
    members = buckets.join(components, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("component")
    )
    unresolved_members = keep(
        members.join(_find_cross_component_keys(members, "bucket"), "bucket"),
        "open-buckets",
    )
    candidates = lookup_join(
        shingle_sets,
        unresolved_members.select("node", "component").distinct(),
        ["node"],
    )
    candidates = keep(_filter_overlapping_sets(candidates, percent), "open-sets")

    remaining_members = unresolved_members.drop("least").join(
        candidates, "node", "left_semi"
    )
    candidate_edges = remaining_members.join(
        _find_cross_component_keys(remaining_members, "bucket"), "bucket"
    ).select("component", "least")
    roots = connected_components(candidate_edges.toDF("a", "b")).toDF(
        "component", "root"
    )
    assigned_nodes = lookup_join(
        candidates, roots, ["component"], "left", is_written=True
    )
    assigned_nodes = assigned_nodes.withColumn(
        "neighbourhood", coalesce("root", "component")
    )
    tiles = _assign_tiles(assigned_nodes).groupBy("tile")
    return tiles.applyInArrow(lambda tile: _tile_edges(tile, percent), "a long, b long")


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` found in multiple components, with the minimum component as ``least``."""
    min_component = F.min("component").alias("least")
    max_component = F.max("component").alias("greatest")
    return (
        aggregate_for_join(df, key, min_component, max_component)
        .filter("least < greatest")
        .drop("greatest")
    )


def _filter_overlapping_sets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the shared shingles of sets that overlap other components by at least ``percent``."""
    set_size = size("shingles").cast("long").alias("size")
    exploded = shingle_sets.select(
        "node", "component", set_size, explode("shingles").alias("shingle")
    )
    shared_shingles = keep(
        _find_cross_component_keys(exploded, "shingle").select("shingle"),
        "open-shingles",
    )
    return (
        exploded.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", "component", "size")
        .agg(collect_list("shingle").alias("shared"))
        .filter(100 * size("shared").cast("long") >= percent * col("size"))
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Partition neighbourhoods into blocks and pair them, except within the largest component."""
    tile_shingles = nodes.sparkSession.conf.get(
        TILE_SHINGLES_SETTING, str(DEFAULT_TILE_SHINGLES)
    )
    weights = nodes.groupBy("neighbourhood", "component").agg(
        F.sum(greatest("size", lit(_MIN_WEIGHT))).alias("weight")
    )
    layouts = aggregate_for_join(
        weights,
        "neighbourhood",
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / int(tile_shingles)).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / int(tile_shingles)).alias(
            "rim_blocks"
        ),
    )
    in_largest_component = col("component") == col("core")
    node_hash = xxhash64("node")
    n_other_blocks = col("rim_blocks")
    n_core_blocks = col("core_blocks")
    block = when(
        in_largest_component, n_other_blocks + pmod(node_hash, n_core_blocks)
    ).otherwise(pmod(node_hash, n_other_blocks))
    partner_blocks = sequence(
        lit(0),
        when(in_largest_component, n_other_blocks).otherwise(
            n_other_blocks + n_core_blocks
        )
        - 1,
    )
    min_block = least("block", "partner")
    max_block = greatest("block", "partner")
    tile_key = concat_ws("/", "neighbourhood", min_block, max_block)
    return (
        nodes.join(layouts.filter(n_other_blocks > 0), "neighbourhood")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .select(
            tile_key.alias("tile"), "block", "partner", "component", "size", "shared"
        )
    )


def _tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    block = pc.field("block")
    partner = pc.field("partner")
    left = tile.filter(block <= partner)
    right = tile.filter(block >= partner)
    intersection_sizes = _intersection_sizes(
        left["shared"].combine_chunks(), right["shared"].combine_chunks()
    )
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    is_match = (100 + percent) * intersection_sizes >= percent * size_sums

    components = np.unique(tile["component"].to_numpy())
    left_indices, right_indices = (
        np.searchsorted(components, side["component"]) for side in (left, right)
    )
    roots = components.copy()
    for row in np.flatnonzero(is_match.any(axis=1)):
        matched_roots = np.unique(
            roots[np.append(right_indices[is_match[row]], left_indices[row])]
        )
        roots[np.isin(roots, matched_roots[1:])] = matched_roots[0]
    is_merged = roots != components
    return pa.table({"a": components[is_merged], "b": roots[is_merged]})


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of left and right sets by block matrix multiplication."""
    vocabulary = pc.unique(left.flatten())
    vocabulary = vocabulary.filter(pc.is_in(vocabulary, right.flatten()))

    def iter_incidence_blocks(shingle_sets: pa.ListArray):
        columns = (
            pc.index_in(shingle_sets.flatten(), vocabulary).fill_null(-1).to_numpy()
        )
        order = np.argsort(columns)
        rows = shingle_sets.value_parent_indices().to_numpy()[order]
        columns = columns[order]
        for start in range(0, len(vocabulary), _MATMUL_BLOCK_SIZE):
            width = min(_MATMUL_BLOCK_SIZE, len(vocabulary) - start)
            block_slice = slice(*np.searchsorted(columns, [start, start + width]))
            matrix = np.zeros((len(shingle_sets), width), np.float32)
            matrix[rows[block_slice], columns[block_slice] - start] = 1
            yield matrix

    sizes = np.zeros((len(left), len(right)))
    for left_block, right_block in zip(
        iter_incidence_blocks(left), iter_incidence_blocks(right)
    ):
        sizes += left_block @ right_block.T
    return sizes
