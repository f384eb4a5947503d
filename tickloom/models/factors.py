"""Principal component analysis (PCA) of hourly asset returns.

Assets far outnumber hours, so the components are computed from the hours-by-hours Gram matrix using
subspace iteration. Only a matrix of shape (hours, width) is collected to the driver. If the number
of hours does not exceed the subspace width, a single pass gives the exact solution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    lit,
    pandas_udf,
    posexplode,
    struct,
)

from tickloom.operators.bars import build_return_histories
from tickloom.workspace import materialize

MIN_RETURNS = 24
SUBSPACE_WIDTH = 400
MAX_PASSES = 1_000
TOLERANCE = 1e-7

_ASSETS_AT_ONCE = 256
_HOURS_PER_STRIPE = 64
_FACTOR = "factor_no int, variance_share double, loading double"


def _iter_standardised_returns(
    histories: pd.DataFrame, hours: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield standardised returns in batches of assets, filling missing hours with 0."""
    for start in range(0, len(histories), _ASSETS_AT_ONCE):
        chunk = histories.iloc[start : start + _ASSETS_AT_ONCE]
        matrix = np.zeros((len(chunk), len(hours)))
        for row, asset_hours, returns in zip(matrix, chunk["hours"], chunk["returns"]):
            row[np.searchsorted(hours, asset_hours)] = (
                returns - returns.mean()
            ) / returns.std()
        yield matrix


def _times_covariance(
    histories: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``Z'Z basis`` for the assets-by-hours matrix ``Z``, aggregating by row stripe."""

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(basis)
        for batch in batches:
            for matrix in _iter_standardised_returns(batch, hours):
                product += matrix.T @ (matrix @ basis)
        starts = range(0, len(hours), _HOURS_PER_STRIPE)
        cells = [product[start : start + _HOURS_PER_STRIPE].ravel() for start in starts]
        yield pd.DataFrame({"stripe": starts, "cells": cells})

    stripes = (
        histories.mapInPandas(multiply_partition, "stripe int, cells array<double>")
        .groupBy("stripe")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("cells"))).alias("cells"))
    )
    cells = stripes.toArrow().sort_by("stripe")["cells"].combine_chunks().flatten()
    return cells.to_numpy().reshape(basis.shape)


def _compute_top_components(
    histories: DataFrame, hours: np.ndarray, count: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest non-zero eigenvalues of ``Z'Z`` and their eigenvectors over the hours."""
    product = np.random.default_rng(0).normal(size=(len(hours), min(width, len(hours))))
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(product)[0]
        product = _times_covariance(histories, hours, basis)
        eigvals, coeffs = (
            part[..., ::-1][..., :count] for part in np.linalg.eigh(basis.T @ product)
        )
        eigvecs = basis @ coeffs
        if (
            np.linalg.norm(product @ coeffs - eigvecs * eigvals)
            <= TOLERANCE * eigvals[0]
        ):
            break
    else:
        raise ArithmeticError(
            f"the factors did not settle in {MAX_PASSES} passes; raise the width"
        )
    is_nonzero = eigvals > 1e-10 * eigvals[0]
    return eigvals[is_nonzero], eigvecs[:, is_nonzero]


def compute_factor_loadings(
    returns: DataFrame, count: int = 3, width: int = SUBSPACE_WIDTH
) -> DataFrame:
    """Return each asset's ``loading`` on the top factors, with their explained variance ratios."""
    has_variance = array_min("returns") < array_max("returns")
    histories = materialize(
        build_return_histories(returns, MIN_RETURNS).where(has_variance), "histories"
    )
    hour_counts = (
        histories.select(explode("hours").alias("hour"))
        .groupBy("hour")
        .count()
        .collect()
    )
    if not hour_counts:
        return returns.sparkSession.createDataFrame([], f"name string, {_FACTOR}")

    hours = np.sort([row["hour"] for row in hour_counts])
    eigvals, eigvecs = _compute_top_components(histories, hours, count, width)
    # The sum of squares of a standardised series equals its length.
    variance_shares = lit((eigvals / sum(row["count"] for row in hour_counts)).tolist())

    @pandas_udf("array<double>")
    def compute_loadings(batch: pd.DataFrame) -> pd.Series:
        chunks = (
            matrix @ eigvecs / np.sqrt(eigvals)
            for matrix in _iter_standardised_returns(batch, hours)
        )
        return pd.Series([row for chunk in chunks for row in chunk])

    index = col("index")
    loadings = posexplode(compute_loadings(struct("hours", "returns"))).alias(
        "index", "loading"
    )
    return histories.select("name", loadings).select(
        "name",
        (index + 1).alias("factor_no"),
        variance_shares[index].alias("variance_share"),
        "loading",
    )
