"""Forecasts how widely an asset's price will range in the coming hour.

The logarithm of the range is regressed on averages of past ranges, moves and tick counts over
several horizons, after Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility"
(2009). One model serves all assets. Which measures it uses is chosen on the last training hours.
"""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    median,
    percentile,
    sqrt,
    try_divide,
    when,
)

from tickloom.functions.clock import HOUR, micros_between, timestamp_literal, to_micros
from tickloom.functions.prices import log_ratio
from tickloom.models.evaluated import EvaluationResult
from tickloom.models.linear import LinearModel, fit_least_squares, ridge_penalty
from tickloom.models.parallel import fit_in_parallel
from tickloom.operators.bars import build_bars
from tickloom.workspace import materialize

MIN_TICKS = 5

# Ranges and moves are clamped for learning, so that frozen hours and misprints do not dominate.
MIN_RANGE = 1e-4
MAX_RANGE = 0.05
MAX_MOVE = 0.03

# A feature is the mean of one measure over so many of the asset's earlier hours with ticks.
HORIZONS = {"level": (1, 6, 24, 168), "move": (6, 24, 168), "activity": (3, 168)}

# These measures are also averaged over the same hour of so many earlier days.
SEASONAL_MEASURES = ("level", "activity")
SEASONAL_DAYS = 7

# What is assumed of an asset without any history.
TYPICAL_VALUES = {
    "level": math.log(0.005),
    "move": 0.005,
    "activity": math.log(MIN_TICKS),
}

FEATURES = [
    *(
        f"{measure}_{hours}"
        for measure, horizons in HORIZONS.items()
        for hours in horizons
    ),
    *(f"{measure}_same_hour" for measure in SEASONAL_MEASURES),
]
CANDIDATE_MEASURES = [
    ("level",),
    ("level", "move"),
    ("level", "activity"),
    tuple(HORIZONS),
]
VALIDATION_FRACTION = 0.25

# Without a single training hour: the mean of the last day's ranges.
FALLBACK_MODEL = LinearModel({"level_24": 1.0})


def _compute_hourly_measures(ticks: DataFrame) -> DataFrame:
    """Per asset and hour: the range, its log ``level``, the close's ``move``, and ``activity``."""
    history = Window.partitionBy("name").orderBy("bar_start")
    close = col("last.price")
    start = col("bar_start")
    hours_passed = micros_between(lag(start).over(history), start) / HOUR
    move = F.abs(log_ratio(close, lag(close).over(history))) / sqrt(hours_passed)
    price_range = log_ratio(col("high_price"), col("low_price"))
    level = log(least(greatest(price_range, lit(MIN_RANGE)), lit(MAX_RANGE)))
    has_range = col("ticks") >= MIN_TICKS
    return build_bars(ticks, HOUR).select(
        "name",
        start.alias("hour_start"),
        when(has_range, price_range).alias("actual_range"),
        when(has_range, level).alias("level"),
        when(move > MAX_MOVE, MAX_MOVE).otherwise(move).alias("move"),
        log("ticks").alias("activity"),
    )


def build_range_features(ticks: DataFrame) -> DataFrame:
    """Each asset's hours that have a range, with features from earlier hours only."""

    def earlier_mean(measure: str, count: int, *alike: Column) -> Column:
        history = Window.partitionBy("name", *alike).orderBy("hour_start")

        # The difference of two running totals; a sliding frame would be added up anew for each row.
        def recent(total: Column) -> Column:
            up_to_now = total.over(history.rowsBetween(Window.unboundedPreceding, -1))
            too_old = total.over(
                history.rowsBetween(Window.unboundedPreceding, -count - 1)
            )
            return up_to_now - coalesce(too_old, lit(0))

        return try_divide(recent(F.sum(measure)), recent(F.count(measure)))

    features = {}
    for measure, horizons in HORIZONS.items():
        means = {hours: earlier_mean(measure, hours) for hours in horizons}
        if measure in SEASONAL_MEASURES:
            means["same_hour"] = earlier_mean(
                measure, SEASONAL_DAYS, F.hour("hour_start")
            )
        for label, mean in means.items():
            known = coalesce(mean, means[max(horizons)], lit(TYPICAL_VALUES[measure]))
            as_logarithm = log(known + MIN_RANGE) if measure == "move" else known
            features[f"{measure}_{label}"] = as_logarithm
    return (
        _compute_hourly_measures(ticks)
        .withColumns(features)
        .filter(col("level").isNotNull())
    )


def _fit_ridge(rows: DataFrame, measures: tuple[str, ...]) -> LinearModel:
    level = col("level")
    count, lowest, highest = rows.agg(F.count("*"), F.min(level), F.max(level)).first()
    if lowest == highest:
        return LinearModel({}, lowest)
    features = [name for name in FEATURES if name.startswith(measures)]
    return fit_least_squares(rows, features, level, ridge_penalty(count, least=0.001))


def _select_measures(training: DataFrame) -> tuple[str, ...]:
    """The measures with which the earlier training hours best forecast the later ones."""
    hour = to_micros(col("hour_start"))
    is_later = hour > training.agg(percentile(hour, 1 - VALIDATION_FRACTION)).first()[0]
    fit = partial(_fit_ridge, training.filter(~is_later))
    models = fit_in_parallel(training.sparkSession, fit, CANDIDATE_MEASURES)
    errors = (F.sum(F.abs(model.value() - col("level"))) for model in models)
    totals = [total or 0.0 for total in training.filter(is_later).agg(*errors).first()]
    return CANDIDATE_MEASURES[totals.index(min(totals))]


def _median_log(ranges: Column) -> Column:
    # Three decimals leave so few values that the exact median needs little memory.
    return median(F.round(log(greatest(ranges, lit(MIN_RANGE))), 3))


def _fit(training: DataFrame) -> LinearModel:
    """Least squares, then shifted to match the median range, which misprints do not move."""
    model = _fit_ridge(training, _select_measures(training))
    gap = _median_log(col("actual_range")) - _median_log(exp(model.value()))
    return replace(model, intercept=model.intercept + training.agg(gap).first()[0])


def _rank_correlation(forecasts: DataFrame) -> float | None:
    pairs = forecasts.select(
        array_to_vector(array("forecast", "actual_range")).alias("pair")
    )
    correlation = float(Correlation.corr(pairs, "pair", "spearman").first()[0][0, 1])
    return None if math.isnan(correlation) else correlation


def forecast_ranges(ticks: DataFrame, held_out_from: datetime) -> EvaluationResult:
    """Learn from the hours before ``held_out_from`` and forecast each later one.

    Errors are mean absolute differences of logarithms. The naive forecast repeats the last range.
    """
    hours = materialize(build_range_features(ticks), "range-features")
    is_held_out = col("hour_start") >= timestamp_literal(held_out_from)
    training = hours.filter(~is_held_out)
    held_out = hours.filter(is_held_out)
    level = col("level")

    training_hours = training.count()
    model = _fit(training) if training_hours else FALLBACK_MODEL
    forecast = exp(model.value())
    forecasts = held_out.select(
        "name", "hour_start", "actual_range", forecast.alias("forecast")
    )

    quality = held_out.agg(
        lit(float(model is not FALLBACK_MODEL)).alias("is_trained"),
        lit(training_hours).alias("training_hours"),
        F.count("*").alias("held_out_hours"),
        avg(F.abs(model.value() - level)).alias("error"),
        avg(F.abs(col("level_1") - level)).alias("naive_error"),
        exp(_median_log(forecast) - _median_log(col("actual_range"))).alias(
            "median_ratio"
        ),
    ).first()
    ranked = _rank_correlation(forecasts) if quality["held_out_hours"] > 1 else None
    return EvaluationResult(forecasts, {**quality.asDict(), "rank_correlation": ranked})
