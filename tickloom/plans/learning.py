"""Machine learning jobs. Predictive models also report evaluation metrics on held-out data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.day_kinds import cluster_days
from tickloom.models.direction import forecast_direction
from tickloom.models.evaluated import EvaluationResult
from tickloom.models.factors import compute_factor_loadings
from tickloom.models.misprints import score_misprints
from tickloom.models.range_forecast import forecast_ranges
from tickloom.models.regimes import label_regimes
from tickloom.operators.bars import compute_hourly_returns
from tickloom.plans.run import RunWorkspace
from tickloom.sources.landed import read_table

HELD_OUT_FROM = datetime(2024, 2, 25)


def _report_metrics(
    spark: SparkSession, model: str, result: EvaluationResult
) -> DataFrame:
    RunWorkspace.begin(spark, model).reports.note_quality(
        model, result.quality, "held-out"
    )
    return result.predictions


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Score each stored tick from 0 to 1 by how likely it is to be a bad tick.

    Uses logistic regression on each tick's deviation from its neighbours. The model is trained on
    labels before ``held_out_from`` and evaluated on the rest.
    """
    ticks_df = read_table(spark, data_dir, "stored_ticks")
    labels_df = read_table(spark, data_dir, "tick_reviews")
    return _report_metrics(
        spark, "misprints", score_misprints(ticks_df, labels_df, held_out_from)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual price range for each asset's held-out hours.

    The range is ``log(high / low)``, computed for hours with at least five ticks. Each forecast
    uses only data from before its target hour.
    """
    ticks_df = read_table(spark, data_dir, "stored_ticks")
    return _report_metrics(spark, "ranges", forecast_ranges(ticks_df, held_out_from))


def asset_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the assets' trading days into five clusters by direction, range and activity.

    Uses k-means on scaled features, so cluster IDs are arbitrary.
    """
    return cluster_days(read_table(spark, data_dir, "stored_ticks"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset loadings on the three factors that explain the most hourly return variance.

    Returns are standardised first, so that volatile assets do not dominate. A factor's sign is
    arbitrary.
    """
    return compute_factor_loadings(
        compute_hourly_returns(read_table(spark, data_dir, "stored_ticks"))
    )


def next_hour_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each asset rises in the next hour, retraining the model daily.

    Each row includes the actual outcome, where known, so the predictions can be evaluated.
    """
    ticks_df = read_table(spark, data_dir, "stored_ticks")
    return _report_metrics(spark, "direction", forecast_direction(ticks_df))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each asset's hours with a volatility regime, calm or turbulent.

    Regimes are relative to the asset's own history. Labels are retrospective: they use both earlier
    and later hours.
    """
    return label_regimes(
        compute_hourly_returns(read_table(spark, data_dir, "stored_ticks"))
    )
