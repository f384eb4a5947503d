"""K-means clustering of asset trading days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, stddev_pop, when

from tickloom.functions.clock import DAY, to_utc_date
from tickloom.functions.prices import log_ratio
from tickloom.models.parallel import fit_in_parallel
from tickloom.operators.bars import build_bars
from tickloom.workspace import cached, materialize

FEATURES = ["log_return", "log_range", "log_ticks"]
MIN_TICKS = 5


def build_daily_features(ticks: DataFrame) -> DataFrame:
    """Compute log return, range and tick count per asset-day with at least ``MIN_TICKS`` ticks."""
    return (
        build_bars(ticks, DAY)
        .filter(col("ticks") >= MIN_TICKS)
        .select(
            "name",
            to_utc_date(col("bar_start")).alias("tick_date"),
            log_ratio(col("last.price"), col("first.price")).alias("log_return"),
            log_ratio(col("high_price"), col("low_price")).alias("log_range"),
            log("ticks").alias("log_ticks"),
        )
    )


def _scaled_feature_vector(daily_features: DataFrame) -> Column | None:
    """Assemble the non-constant features, scaled to unit variance; ``None`` if all are constant."""
    stddevs = daily_features.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev]
    return array_to_vector(array(*scaled)) if scaled else None


def cluster_days(
    ticks: DataFrame, num_clusters: int = 5, num_runs: int = 8
) -> DataFrame:
    """Return the features and ``cluster_id`` of each asset-day.

    Days with bad ticks are outliers that trap k-means in poor local optima, so the lowest-cost
    model from ``num_runs`` random initializations is used.
    """
    daily_features = materialize(build_daily_features(ticks), "day-features")
    feature_vector = _scaled_feature_vector(daily_features)
    if feature_vector is None:
        return daily_features.withColumn("cluster_id", lit(0))

    with cached(daily_features.select(feature_vector.alias("features"))) as training_df:

        def fit(seed: int) -> KMeansModel:
            params = {
                "k": num_clusters,
                "seed": seed,
                "initSteps": 4,
                "maxIter": 100,
                "tol": 1e-3,
            }
            return KMeans(predictionCol="cluster_id", **params).fit(training_df)

        models = fit_in_parallel(daily_features.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        daily_features.withColumn("features", feature_vector)
    ).drop("features")
