"""Linear models fitted by Spark ML and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, stddev_pop

_MIN_DEVIATION = 1e-6
_PRIOR_EXAMPLES = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def value(self) -> Column:
        """Return the linear predictor: the weighted sum of the features plus the intercept."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def _fit(
    df: DataFrame, features: Sequence[str], label: Column, **glm_params
) -> LinearModel:
    # Drop near-constant features: the solver scales to unit variance, which amplifies their
    # rounding noise and destabilises the fit.
    stddevs = df.agg(*map(stddev_pop, features)).first()
    selected_features = [
        name for name, stddev in zip(features, stddevs) if stddev > _MIN_DEVIATION
    ]
    train_df = df.select(
        array_to_vector(array(*selected_features).cast("array<double>")).alias(
            "features"
        ),
        label.cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(**glm_params).fit(train_df)
    return LinearModel(
        dict(zip(selected_features, model.coefficients.toArray().tolist())),
        model.intercept,
    )


def ridge_penalty(num_examples: int, least: float) -> float:
    """Return ``least`` plus a penalty worth a few examples, so any sample size can be fitted."""
    return least + _PRIOR_EXAMPLES / num_examples


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a ridge regression with a single-pass solver."""
    return _fit(df, features, label, family="gaussian", regParam=penalty)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a logistic regression in a few Newton steps. ``label`` must contain both classes."""
    return _fit(
        df, features, label, family="binomial", regParam=penalty, maxIter=12, tol=1e-3
    )
