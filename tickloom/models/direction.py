"""Predict the probability that an asset's price rises over the next hour, retraining daily.

Each day is scored by a logistic regression trained on the preceding days, so there is no
look-ahead bias and the result also serves as a walk-forward backtest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    log,
    sqrt,
    tanh,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    from_micros,
    period_index,
    add_micros,
)
from tickloom.functions.prices import log_ratio
from tickloom.models.evaluated import EvaluationResult
from tickloom.models.linear import LinearModel, fit_logistic, logistic, ridge_penalty
from tickloom.models.parallel import fit_in_parallel
from tickloom.operators.bars import bar_aggregates
from tickloom.operators.joins import lookup_join
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.workspace import materialize

FEATURES = [
    "hour_move",
    "recent_move",
    "day_move",
    "market_move",
    "stretch",
    "place_in_range",
    "flat_share",
]


def _build_asset_features(ticks: DataFrame) -> DataFrame:
    """Build per-asset point-in-time features and the label for the hour after each hourly bar.

    Returns are scaled by the asset's hourly volatility and bounded with tanh, so one model can be
    shared across all assets.
    """
    close = col("close")
    asset_window = Window.partitionBy("name").orderBy("hour_start")
    trailing_window = asset_window.rowsBetween(-23, 0)

    def scaled_return(base_price: Column) -> Column:
        scaled = try_divide(log_ratio(close, base_price), 2 * col("usual_move"))
        return coalesce(tanh(scaled), lit(0.0))

    next_hour = add_micros(floor_time(col("ts"), HOUR), HOUR).alias("hour_start")
    has_next_hour = lead("hour_start").over(asset_window) == add_micros(
        col("hour_start"), HOUR
    )
    range_position = try_divide(
        close - col("low_price"), col("high_price") - col("low_price")
    )
    log_return = log_ratio(close, col("before"))
    return (
        filter_positive_ticks(ticks)
        .groupBy("name", next_hour)
        .agg(*bar_aggregates(), exp(avg(log("price"))).alias("typical_price"))
        .withColumn("close", col("last.price"))
        .withColumn("before", F.lag(close).over(asset_window))
        .withColumn(
            "usual_move", F.pow(avg(sqrt(F.abs(log_return))).over(trailing_window), 2)
        )
        .select(
            "name",
            "hour_start",
            period_index(col("hour_start"), DAY).alias("day"),
            when(has_next_hour, lead(close).over(asset_window) > close).alias("rose"),
            scaled_return(col("before")).alias("hour_move"),
            scaled_return(F.lag(close, 4).over(asset_window)).alias("recent_move"),
            scaled_return(F.lag(close, 24).over(asset_window)).alias("day_move"),
            scaled_return(col("typical_price")).alias("stretch"),
            coalesce(range_position - 0.5, lit(0.0)).alias("place_in_range"),
            avg(log_return.eqNullSafe(0).cast("int"))
            .over(trailing_window)
            .alias("flat_share"),
        )
    )


def build_direction_features(ticks: DataFrame) -> DataFrame:
    """Build per-asset features and add the mean market return, which thinly traded assets lag."""
    asset_features = materialize(_build_asset_features(ticks), "own-features")
    market_returns = asset_features.groupBy("hour_start").agg(
        avg("hour_move").alias("market_move")
    )
    return lookup_join(asset_features, market_returns, ["hour_start"])


def _fit_daily_models(
    features: DataFrame, training_days: int
) -> dict[int, LinearModel]:
    """Fit a model for each epoch day whose training window contains both classes."""
    count_rows = (
        features.groupBy("day").agg(count_if("rose"), count_if(~col("rose"))).collect()
    )
    counts_by_day = {day: counts for day, *counts in count_rows}

    def count_training_labels(day: int) -> list[int]:
        daily_counts = (
            counts_by_day.get(day - lag, (0, 0)) for lag in range(1, training_days + 1)
        )
        return [sum(counts) for counts in zip(*daily_counts)]

    def fit(day: int) -> LinearModel:
        is_training_row = (
            col("day").between(day - training_days, day - 1) & col("rose").isNotNull()
        )
        penalty = ridge_penalty(sum(count_training_labels(day)), least=0.01)
        return fit_logistic(
            features.filter(is_training_row), FEATURES, col("rose"), penalty
        )

    days = sorted(day for day in counts_by_day if all(count_training_labels(day)))
    return dict(zip(days, fit_in_parallel(features.sparkSession, fit, days)))


def forecast_direction(ticks: DataFrame, training_days: int = 7) -> EvaluationResult:
    """Predict the price direction for the hour after each hourly bar.

    Each prediction has its target ``hour_start``, the model's ``trained_until`` cutoff, the
    ``probability``, and the ``rose`` label, which is null if that hour has no ticks. Days without
    a model get probability 0.5 and a null ``trained_until``. The Brier score is the mean squared
    error of the probabilities from trained models; a constant 0.5 baseline scores 0.25.
    """
    features = materialize(build_direction_features(ticks), "direction-features")
    models = _fit_daily_models(features, training_days)
    weights = features.sparkSession.createDataFrame(
        [
            (day, model.intercept, [model.weights.get(name, 0.0) for name in FEATURES])
            for day, model in models.items()
        ],
        "day bigint, intercept double, weights array<double>",
    )
    terms = (col(name) * col("weights")[index] for index, name in enumerate(FEATURES))
    log_odds = coalesce(sum(terms, col("intercept")), lit(0.0))
    is_trained = col("intercept").isNotNull()
    # With one model per calendar day, the weights table is small enough to broadcast.
    predictions = features.join(broadcast(weights), "day", "left").select(
        "name",
        "hour_start",
        when(is_trained, from_micros(col("day") * DAY)).alias("trained_until"),
        logistic(log_odds).alias("probability"),
        "rose",
    )
    error = F.abs(col("probability") - col("rose").cast("int"))
    metrics = (
        predictions.filter("trained_until IS NOT NULL")
        .agg(
            count("rose").alias("tested_hours"),
            avg(error * error).alias("brier_score"),
            avg((error < 0.5).cast("int")).alias("accuracy"),
        )
        .first()
    )
    return EvaluationResult(predictions, metrics.asDict())
