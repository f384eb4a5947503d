"""Exact all-pairs correlation analysis without materialising every asset pair.

Assets with non-constant returns are packed into bounded-size blocks by active time range. A *tile*,
the correlation matrix of two blocks, is computed with a few matrix products and reduced in the same
task to each asset's top peers or to a spanning forest. Both reductions keep the global result exact
and emit only a few rows per asset. Block pairs with too few overlapping hours are pruned.
Clustering also prunes block pairs known to lie within one connected component.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    least,
    row_number,
)

from tickloom.operators.bars import build_return_histories
from tickloom.operators.graphs import (
    connected_components,
    maximum_spanning_forest,
    boruvka_forest,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.series import PartitionedSeries, position
from tickloom.workspace import materialize

MIN_COMMON_HOURS = 24

# Approximate maximum number of assets per block. Blocks hold fewer when histories are long.
BLOCK_ASSETS = 1_500
BLOCK_RETURNS = 4_000_000
MIN_BLOCKS = 3
TILES_PER_TASK = 50
# Maximum distance between the indices of blocks compared in the first clustering pass.
NEARBY_BLOCKS = 2

_BLOCKS = "block bigint, names array<string>, hours array<bigint>, cells binary"

# A variance below this fraction of the mean square is unreliable due to catastrophic cancellation.
_CANCELLATION = 1e-4

# Symmetric adjacency list: for each block, the blocks to compare it with.
BlockAdjacency = list[list[int]]


class CorrelationTile(NamedTuple):
    """Correlations between the assets of two blocks, with ``-inf`` for non-comparable pairs."""

    row_names: np.ndarray
    column_names: np.ndarray
    correlation: np.ndarray
    common_hours: np.ndarray
    is_diagonal: bool


def _pack_block(assets: pa.Table) -> pa.Table:
    """Pack a block into one row holding an assets-by-hours matrix, with NaN for missing returns."""
    assets = assets.sort_by("name")
    asset_hours, returns = (
        assets[name].combine_chunks() for name in ("hours", "returns")
    )
    hours, columns = np.unique(asset_hours.flatten(), return_inverse=True)
    cells = np.full((len(assets), len(hours)), np.nan)
    cells[asset_hours.value_parent_indices(), columns] = returns.flatten()
    row = {"block": assets["block"][0].as_py(), "names": assets["name"].to_pylist()}
    return pa.Table.from_pylist(
        [{**row, "hours": hours.tolist(), "cells": cells.tobytes()}]
    )


def _centred_correlation(target: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate one asset with several using the slower, numerically stable formula.

    Returns NaN where either series is constant.
    """
    is_missing = np.isnan(target) | np.isnan(peers)
    x = np.where(is_missing, np.nan, target)
    y = np.where(is_missing, np.nan, peers)
    for series in (x, y):
        series -= np.nanmin(series, axis=1, keepdims=True)
        series -= np.nanmean(series, axis=1, keepdims=True)
    return np.nansum(x * y, axis=1) / np.sqrt(
        np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1)
    )


def correlate(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete Pearson correlations between rows, and their observation counts."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    counts = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x = counts * ((x * x) @ has_y.T)
    square_y = counts * (has_x @ (y * y).T)
    scaled_var_x = square_x - sum_x**2
    scaled_var_y = square_y - sum_y**2
    comparable = (counts >= MIN_COMMON_HOURS) & (square_x > 0) & (square_y > 0)
    unstable = comparable & (
        (scaled_var_x < _CANCELLATION * square_x)
        | (scaled_var_y < _CANCELLATION * square_y)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (counts * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
        for row in np.flatnonzero(unstable.any(axis=1)):
            correlation[row, unstable[row]] = _centred_correlation(
                left[row], right[unstable[row]]
            )
    comparable &= ~np.isnan(correlation)
    return np.where(comparable, correlation.clip(-1, 1), -np.inf), counts.astype(
        np.int64
    )


def _prepare_histories(returns: DataFrame) -> tuple[DataFrame, int]:
    """Return the histories eligible for correlation and the number of assets per block."""
    has_variance = array_min("returns") < array_max("returns")
    histories = build_return_histories(returns, MIN_COMMON_HOURS).where(has_variance)
    midpoint_key = array_min("hours") + array_max("hours")
    histories = materialize(histories.withColumn("middle", midpoint_key), "histories")
    num_assets, max_length = histories.agg(F.count("*"), F.max(F.size("hours"))).first()
    size = min(
        BLOCK_ASSETS,
        BLOCK_RETURNS // (max_length or 1),
        math.ceil(num_assets / MIN_BLOCKS),
    )
    return histories, max(size, 1)


def _pack_in_order(histories: DataFrame, size: int, *sort_cols: str) -> DataFrame:
    ranked = PartitionedSeries(histories, [], [*sort_cols, "middle", "name"]).running(
        place=position()
    )
    block = F.floor((col("place") - 1) / size)
    packed = (
        ranked.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(_pack_block, _BLOCKS)
    )
    return materialize(packed, "blocks")


def pack_blocks(returns: DataFrame) -> DataFrame:
    """Pack the assets eligible for correlation into blocks with similar active time ranges."""
    return _pack_in_order(*_prepare_histories(returns))


def find_overlapping_blocks(blocks: DataFrame) -> BlockAdjacency:
    """Return the adjacency list of blocks with enough overlapping hours.

    Only block IDs and hours are collected to the driver.
    """
    block_hours = (
        blocks.select("block", "hours")
        .toArrow()
        .sort_by("block")["hours"]
        .combine_chunks()
    )
    hours, columns = np.unique(block_hours.flatten(), return_inverse=True)
    is_active = np.zeros((len(block_hours), len(hours)), np.float32)
    is_active[block_hours.value_parent_indices(), columns] = 1
    return [
        np.flatnonzero(is_active @ mask >= MIN_COMMON_HOURS).tolist()
        for mask in is_active
    ]


def _reduce_tiles(
    blocks: DataFrame,
    partners: BlockAdjacency,
    reducer: Callable[[CorrelationTile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``reducer`` once to the tile of each block pair in ``partners``."""
    spark = blocks.sparkSession

    def process_tile(pair: pd.DataFrame) -> pd.DataFrame:
        left, right = pair.sort_values("block").iloc[[0, -1]].itertuples()
        _, *common_indices = np.intersect1d(
            left.hours, right.hours, return_indices=True
        )
        matrices = (
            np.frombuffer(side.cells).reshape(len(side.names), -1)[:, columns]
            for side, columns in zip((left, right), common_indices)
        )
        return reducer(
            CorrelationTile(
                left.names, right.names, *correlate(*matrices), len(pair) == 1
            )
        )

    # Tiles are small but CPU-intensive, so partition by tile count rather than data size.
    num_tiles = (sum(map(len, partners)) + len(partners)) // 2
    num_partitions = min(
        num_tiles,
        max(spark.sparkContext.defaultParallelism, num_tiles // TILES_PER_TASK),
    )
    partner_array = pa.array(partners, pa.list_(pa.int64()))
    adjacency_table = pa.table(
        {"block": np.arange(len(partners)), "partners": partner_array}
    )
    return (
        blocks.join(spark.createDataFrame(adjacency_table), "block")
        .select(*blocks.columns, explode("partners").alias("other"))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .repartition(max(num_partitions, 1), "left", "right")
        .groupBy("left", "right")
        .applyInPandas(process_tile, schema)
    )


def _top_peers_in_tile(tile: CorrelationTile, count: int) -> pd.DataFrame:
    kth = min(count, len(tile.column_names)) - 1
    top_indices = np.argpartition(-tile.correlation, kth, axis=1)[:, :count]
    rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
    columns = top_indices.ravel()
    peers = pd.DataFrame(
        {
            "name": tile.row_names[rows],
            "peer": tile.column_names[columns],
            "correlation": tile.correlation[rows, columns],
            "common_hours": tile.common_hours[rows, columns],
        }
    )
    return peers[np.isfinite(peers["correlation"])]


def find_top_peers(returns: DataFrame, count: int = 5) -> DataFrame:
    """Return each asset's top ``count`` peers by correlation of hourly returns."""

    def select_top_peers(tile: CorrelationTile) -> pd.DataFrame:
        if tile.is_diagonal:
            np.fill_diagonal(tile.correlation, -np.inf)
            return _top_peers_in_tile(tile, count)
        transposed = CorrelationTile(
            tile.column_names,
            tile.row_names,
            tile.correlation.T,
            tile.common_hours.T,
            False,
        )
        return pd.concat(
            [_top_peers_in_tile(tile, count), _top_peers_in_tile(transposed, count)]
        )

    schema = "name string, peer string, correlation double, common_hours bigint"
    rank_window = Window.partitionBy("name").orderBy(desc("correlation"), "peer")
    blocks = pack_blocks(returns)
    return (
        _reduce_tiles(blocks, find_overlapping_blocks(blocks), select_top_peers, schema)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= count)
        .select(
            "name", col("place").cast("bigint"), "peer", "correlation", "common_hours"
        )
    )


def _tile_forests(
    blocks: DataFrame, partners: BlockAdjacency, floor: float
) -> DataFrame:
    """Compute each tile's maximum spanning forest over correlations of at least ``floor``.

    Each dropped edge has the minimum weight in some cycle, so it is not needed for the global
    forest or for connectivity.
    """

    def build_forest(tile: CorrelationTile) -> pd.DataFrame:
        is_edge = tile.correlation >= floor
        src, dst = np.nonzero(np.triu(is_edge, 1) if tile.is_diagonal else is_edge)
        weights = tile.correlation[src, dst]
        names = tile.row_names
        if not tile.is_diagonal:
            dst = dst + len(names)
            names = np.concatenate([names, tile.column_names])
        selected, _ = boruvka_forest(src, dst, weights, len(names))
        endpoints = np.sort([names[src[selected]], names[dst[selected]]], axis=0)
        return pd.DataFrame(
            {
                "name_a": endpoints[0],
                "name_b": endpoints[1],
                "weight": weights[selected],
            }
        )

    return _reduce_tiles(
        blocks, partners, build_forest, "name_a string, name_b string, weight double"
    )


def build_correlation_forest(returns: DataFrame) -> DataFrame:
    """Build the maximum spanning forest of all comparable assets, weighted by correlation."""
    blocks = pack_blocks(returns)
    forest = maximum_spanning_forest(
        _tile_forests(blocks, find_overlapping_blocks(blocks), floor=-1)
    )
    return forest.select("name_a", "name_b", col("weight").alias("correlation"))


def _find_connecting_edges(returns: DataFrame, threshold: float) -> DataFrame:
    """Return a subset of edges that preserves the correlation graph's connected components.

    The first pass compares nearby blocks, which takes a linear number of tiles and connects most of
    each large component. Assets are then repacked by large component, and tiles within a single
    component are skipped. A highly correlated market is therefore cheap to process: only assets
    outside its component are compared with every block.
    """
    histories, size = _prepare_histories(returns)
    blocks = _pack_in_order(histories, size)
    partners = find_overlapping_blocks(blocks)
    nearby = _filter_block_pairs(partners, lambda a, b: abs(a - b) <= NEARBY_BLOCKS)
    edges = _tile_forests(blocks, nearby, threshold)
    if nearby == partners:
        return edges

    edges = materialize(edges, "nearby-links")
    members = materialize(
        connected_components(histories.select("name"), edges), "known-groups"
    )
    large_components = members.groupBy("component").count().where(col("count") >= size)
    large_component_members = lookup_join(
        members, large_components, ["component"], "left_semi"
    )
    labelled_histories = histories.join(large_component_members, "name", "left").fillna(
        {"component": ""}
    )
    blocks = _pack_in_order(
        materialize(labelled_histories, "histories"), size, "component"
    )
    components = _find_single_component_blocks(blocks, members)
    remaining = _filter_block_pairs(
        find_overlapping_blocks(blocks),
        lambda a, b: a not in components or components[a] != components.get(b),
    )
    return edges.unionByName(_tile_forests(blocks, remaining, threshold))


def _filter_block_pairs(
    partners: BlockAdjacency, predicate: Callable[[int, int], bool]
) -> BlockAdjacency:
    return [
        [other for other in adjacent if predicate(block, other)]
        for block, adjacent in enumerate(partners)
    ]


def _find_single_component_blocks(
    blocks: DataFrame, members: DataFrame
) -> dict[int, str]:
    """Map each block whose assets all belong to one component to that component."""
    component_bounds = (
        blocks.select("block", explode("names").alias("name"))
        .join(members, "name")
        .groupBy("block")
        .agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    )
    return dict(
        component_bounds.where("least = greatest").select("block", "least").collect()
    )


def cluster_by_correlation(
    names: DataFrame, returns: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Cluster distinct ``names`` by single linkage on correlations of at least ``threshold``."""
    edges = _find_connecting_edges(returns, threshold)
    members = materialize(connected_components(names, edges), "members")
    clusters = members.groupBy("component").agg(
        F.min("name").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
