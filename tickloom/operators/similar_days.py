"""Approximate nearest-neighbour search over daily return vectors with an inverted file (IVF) index.

Centroids are trained on a bounded sample, and each vector is assigned to its nearest centroid's
cell. A query is compared only with the members of its nearest cells. The number of cells to probe
depends on the data, so it is calibrated: an exact search is run for a fixed number of trial
queries, and enough cells are probed to reach the target recall on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    pandas_udf,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.functions.clock import to_utc_date
from tickloom.workspace import materialize

MIN_RETURNS = 6

# These three limits bound all data collected or broadcast by this module.
MAX_CELLS = 16_384
TRAINING_SHAPES = 100_000
TRIAL_SHAPES = 500

SEARCHES_PER_TASK = 50_000
MEMBERS_PER_TASK = 50_000
_TRAINING_STEPS = 8
_SCORES_AT_ONCE = 4_000_000

_MATCHES = (
    "name string, tick_date date, match_name string, match_date date, similarity double"
)


def day_shapes(returns: DataFrame) -> DataFrame:
    """Build a unit vector (``shape``) of 24 hourly returns per asset and day, with 0 for gaps."""
    log_return = col("log_return")
    by_hour = map_from_entries(collect_list(struct(F.hour("hour_start"), log_return)))
    unit_vector = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0.0)) / col("length"),
    )
    return (
        returns.groupBy("name", to_utc_date(col("hour_start")).alias("tick_date"))
        .agg(
            by_hour.alias("by_hour"),
            sqrt(F.sum(log_return * log_return)).alias("length"),
        )
        .where((size("by_hour") >= MIN_RETURNS) & (col("length") > 0))
        .select("name", "tick_date", unit_vector.alias("shape"))
    )


def _find_nearest_neighbours(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and cosine similarities of each query's top ``count`` targets, best first."""
    count = min(count, len(targets))
    num_chunks = math.ceil(len(queries) * len(targets) / _SCORES_AT_ONCE)
    indices, similarities = [], []
    for chunk in np.array_split(queries, num_chunks):
        scores = chunk @ targets.T
        rows = np.arange(len(chunk))[:, None]
        if count == 1:
            top_k = scores.argmax(axis=1, keepdims=True)
        else:
            top_k = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        top_k = top_k[rows, np.argsort(-scores[rows, top_k], axis=1)]
        indices.append(top_k)
        similarities.append(scores[rows, top_k])
    return np.concatenate(indices), np.concatenate(similarities)


def _draw(vectors: DataFrame, total: int, count: int) -> np.ndarray:
    """Sample up to ``count`` of the ``total`` vectors in a deterministic pseudo-random order."""
    sample_key = F.abs(xxhash64("name", "tick_date") / 2.0**63)
    sample = (
        vectors.where(sample_key <= 2 * count / total).orderBy(sample_key).limit(count)
    )
    return np.stack(sample.select("shape").toArrow()["shape"].to_numpy())


def _deduplicate_centroids(candidates: np.ndarray) -> np.ndarray:
    """Drop candidates that duplicate an earlier one, since they would produce empty cells."""
    is_new = [
        (candidates[:index] @ candidate).max(initial=-1) < 1 - 1e-9
        for index, candidate in enumerate(candidates)
    ]
    return candidates[is_new]


def _train_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Run spherical k-means on the sample and return the centroids of non-empty clusters."""
    centroids = _deduplicate_centroids(sample[:count])
    for _ in range(_TRAINING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_neighbours(sample, centroids, 1)[0][:, 0], sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids = _deduplicate_centroids(sums[norms > 0] / norms[norms > 0, None])
    return centroids[np.unique(_find_nearest_neighbours(sample, centroids, 1)[0])]


def _nearest_cells(centroids: np.ndarray, count: int) -> Column:
    @pandas_udf("array<int>")
    def find_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(_find_nearest_neighbours(np.stack(vectors), centroids, count)[0])
        )

    return find_cells("shape")


def _estimate_probe_count(
    vectors: DataFrame,
    queries: np.ndarray,
    centroids: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Estimate how many cells must be probed to reach ``recall`` on the trial queries."""

    def exact_search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids = range(len(queries))
        cell_scores = queries @ centroids.T
        for batch in batches:
            targets = np.stack(batch["shape"])
            indices, similarities = _find_nearest_neighbours(
                queries, targets, count + 1
            )
            for neighbours, similarity in zip(indices.T, similarities.T):
                cells = _find_nearest_neighbours(targets[neighbours], centroids, 1)[0]
                probes = (
                    cell_scores >= np.take_along_axis(cell_scores, cells, axis=1)
                ).sum(axis=1)
                yield pd.DataFrame(
                    {"trial": query_ids, "cosine": similarity, "probes": probes}
                )

    rank_window = Window.partitionBy("trial").orderBy(desc("cosine"), "probes")
    required_probes = (
        vectors.select("shape")
        .mapInPandas(exact_search, "trial int, cosine double, probes int")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place").between(2, count + 1))
        .agg(percentile_approx("probes", recall))
        .first()[0]
    )
    # No cell is empty, so count + 1 probes always yield enough matches besides the self-match.
    return max(required_probes or 0, count + 1)


def _search_cells(probing: DataFrame, count: int) -> DataFrame:
    """Find each query's top ``count`` matches in every probed cell. May include self-matches."""

    def search_group(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[~pdf["is_member"]]
        members = pdf[pdf["is_member"]]
        if queries.empty or members.empty:
            return pd.DataFrame()
        indices, similarities = _find_nearest_neighbours(
            np.stack(queries["shape"]), np.stack(members["shape"]), count
        )
        matches = members.iloc[indices.ravel()]
        return queries.loc[
            queries.index.repeat(indices.shape[1]), ["name", "tick_date"]
        ].assign(
            match_name=matches["name"].to_numpy(),
            match_date=matches["tick_date"].to_numpy(),
            similarity=similarities.ravel().clip(-1, 1),
        )

    groups = _deal_into_tasks(probing, count).groupBy(
        "cell", "search_lane", "member_lane"
    )
    return groups.applyInPandas(search_group, _MATCHES)


def _deal_into_tasks(probing: DataFrame, count: int) -> DataFrame:
    """Salt each cell's queries and members into bounded buckets, with one group per bucket pair."""
    queries = probing.select(
        "name", "tick_date", "shape", explode("cells").alias("cell")
    )
    # Identical vectors tie in every search, so any ``count`` of them give the same similarities.
    duplicate_window = Window.partitionBy("shape").orderBy("name", "tick_date")
    members = (
        probing.withColumn("copy", row_number().over(duplicate_window))
        .where(col("copy") <= count)
        .select("name", "tick_date", "shape", col("cells")[0].alias("cell"))
    )
    is_member = col("is_member")
    combined = queries.withColumn("is_member", lit(False))
    combined = combined.unionByName(members.withColumn("is_member", lit(True)))
    bucket_counts = combined.groupBy("cell").agg(
        ceil(count_if(~is_member) / SEARCHES_PER_TASK).alias("search_lanes"),
        ceil(count_if(is_member) / MEMBERS_PER_TASK).alias("member_lanes"),
    )

    def explode_buckets(side: str, is_same_side: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("name", "tick_date"), f"{side}_lanes"))
        all_buckets = sequence(lit(0), col(f"{side}_lanes") - 1)
        return explode(when(is_same_side, hash_bucket).otherwise(all_buckets))

    # The bucket counts have one row per cell, so they are safe to broadcast.
    return (
        combined.join(broadcast(bucket_counts), "cell")
        .withColumn("search_lane", explode_buckets("search", ~is_member))
        .withColumn("member_lane", explode_buckets("member", is_member))
    )


def find_similar_days(
    returns: DataFrame, count: int = 5, recall: float = 0.98
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per asset and day at the target ``recall``."""
    vectors = materialize(day_shapes(returns), "day-shapes")
    total = vectors.count()
    if total:
        # Use few, large cells: shuffling a vector to one more cell costs hundreds of comparisons.
        num_cells = min(math.ceil(math.sqrt(total) / 2), MAX_CELLS)
        sample = _draw(vectors, total, TRAINING_SHAPES + TRIAL_SHAPES)
        centroids = _train_centroids(sample[:TRAINING_SHAPES], num_cells)
        num_probes = _estimate_probe_count(
            vectors, sample[-TRIAL_SHAPES:], centroids, count, recall
        )
        with_cells = vectors.withColumn("cells", _nearest_cells(centroids, num_probes))
        matches = _search_cells(materialize(with_cells, "probed-cells"), count + 1)
    else:
        matches = returns.sparkSession.createDataFrame([], _MATCHES)

    rank_window = Window.partitionBy("name", "tick_date").orderBy(
        desc("similarity"), "match_name", "match_date"
    )
    rank = col("place")
    return (
        matches.where("name != match_name OR tick_date != match_date")
        .withColumn("place", row_number().over(rank_window))
        .where(rank <= count)
        .select(
            "name",
            "tick_date",
            rank.cast("bigint"),
            "match_name",
            "match_date",
            "similarity",
        )
    )
