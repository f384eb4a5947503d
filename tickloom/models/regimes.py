"""Detect calm and turbulent regimes per asset with a two-state hidden Markov model (HMM).

Hourly returns follow a Student t distribution with a regime-dependent scale. Its heavy tails stop
an isolated misprint from being classified as a regime. Spark aggregates ticks into hourly histories
and distributes the assets across tasks; each task fits batches of assets by expectation
maximisation. Hours without a return, such as market closures, are skipped. Priors shrink the two
scales towards each other, so a short history needs strong evidence to yield a second regime.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, pandas_udf, when

from tickloom.functions.clock import HOUR, from_micros
from tickloom.operators.bars import build_return_histories

DEGREES_OF_FREEDOM = 4
EM_STEPS = 25

# Transition pseudo-counts added for every asset to favour persistent regimes.
_PRIOR_TRANSITIONS = np.array([[20.0, 1.0], [1.0, 20.0]])

# An asset has only a calm regime unless the ratio of its two scales exceeds this threshold.
MIN_CONTRAST = 1.25

_ASSET_BATCH_SIZE = 128


def _forward_backward(
    likelihood: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return state and transition posteriors for likelihoods of shape (hours, assets, regimes)."""
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    predicted = np.full(likelihood.shape[1:], 0.5)
    for hour, emission in enumerate(likelihood):
        belief = predicted * emission
        forward[hour] = belief / belief.sum(axis=1, keepdims=True)
        predicted = np.einsum("ai,aij->aj", forward[hour], transition)
    for hour in reversed(range(1, len(likelihood))):
        belief = np.einsum("aij,aj->ai", transition, likelihood[hour] * backward[hour])
        backward[hour - 1] = belief / belief.sum(axis=1, keepdims=True)
    state_probs = forward * backward
    pair_probs = (
        forward[:-1, :, :, None] * transition * (likelihood * backward)[1:, :, None, :]
    )
    return (
        state_probs / state_probs.sum(axis=2, keepdims=True),
        pair_probs / pair_probs.sum(axis=(2, 3), keepdims=True),
    )


def _fit_hmm(histories: list[np.ndarray]) -> pd.DataFrame:
    """Fit an HMM per history and return hourly turbulence probabilities and both regime scales."""
    lengths = np.array([len(history) for history in histories])
    squared_returns = np.zeros((lengths.max(), len(histories), 1))
    for asset, history in enumerate(histories):
        squared_returns[: len(history), asset, 0] = history**2
    # Mask zero returns: they carry no information about scale and would collapse one scale to zero.
    is_nonzero = squared_returns > 0
    transition_mask = (np.arange(1, lengths.max())[:, None] < lengths)[:, :, None, None]
    prior_variance = np.ma.median(
        np.ma.masked_array(squared_returns, ~is_nonzero), axis=0
    ).filled(1.0)

    variance = prior_variance * [0.75, 6.0]
    counts = np.zeros((len(histories), 2, 2))
    for _ in range(EM_STEPS):
        counts += _PRIOR_TRANSITIONS
        weight = (DEGREES_OF_FREEDOM + 1) / (
            DEGREES_OF_FREEDOM + squared_returns / variance
        )
        density = weight ** ((DEGREES_OF_FREEDOM + 1) / 2) / np.sqrt(variance)
        transition = counts / counts.sum(axis=2, keepdims=True)
        state_probs, pair_probs = _forward_backward(
            np.where(is_nonzero, density, 1.0), transition
        )
        counts = (pair_probs * transition_mask).sum(axis=0)
        responsibilities = state_probs * is_nonzero
        weighted_squares = (responsibilities * weight * squared_returns).sum(axis=0)
        variance = (weighted_squares + prior_variance) / (
            responsibilities.sum(axis=0) + 1
        )

    results = []
    for asset, scales in enumerate(np.sqrt(variance) * is_nonzero.any(axis=0)):
        turbulence = state_probs[: lengths[asset], asset, scales.argmax()]
        has_two_regimes = scales.max() > MIN_CONTRAST * scales.min()
        results.append((turbulence * has_two_regimes, scales.min(), scales.max()))
    return pd.DataFrame(
        results, columns=["turbulence", "calm_scale", "turbulent_scale"]
    )


def label_regimes(returns: DataFrame) -> DataFrame:
    """Label each hourly return with its regime, regime scale and turbulence probability."""

    @pandas_udf("turbulence array<double>, calm_scale double, turbulent_scale double")
    def fit(histories: pd.Series) -> pd.DataFrame:
        starts = range(0, len(histories), _ASSET_BATCH_SIZE)
        return pd.concat(
            _fit_hmm(histories.iloc[i : i + _ASSET_BATCH_SIZE].tolist()) for i in starts
        )

    is_turbulent = col("turbulence") > 0.5
    scale = when(is_turbulent, col("turbulent_scale")).otherwise(col("calm_scale"))
    return (
        build_return_histories(returns)
        .withColumn("fit", fit("returns"))
        .select("name", "hours", "returns", "fit.*")
        .select(
            "name",
            "calm_scale",
            "turbulent_scale",
            inline(arrays_zip("hours", "returns", "turbulence")),
        )
        .select(
            "name",
            from_micros(col("hours") * HOUR).alias("hour_start"),
            col("returns").alias("log_return"),
            when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
            col("turbulence").alias("turbulent_probability"),
            scale.alias("regime_scale"),
        )
    )
