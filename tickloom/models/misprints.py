"""Detect misprinted prices with a classifier trained on manually labelled ticks."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    least,
    lit,
    log,
    signum,
    try_divide,
)

from tickloom.functions.clock import timestamp_literal
from tickloom.functions.prices import row_median
from tickloom.models.evaluated import EvaluationResult
from tickloom.models.linear import LinearModel, fit_logistic, logistic, ridge_penalty
from tickloom.operators.joins import lookup_join
from tickloom.operators.tick_quality import (
    FOLLOWING_OFFSETS,
    PRECEDING_OFFSETS,
    with_neighbours,
)
from tickloom.schemas import TICK_KEY
from tickloom.workspace import materialize

FEATURES = [
    "from_median",
    "from_nearer_side",
    "from_nearer_neighbour",
    "scatter",
    "level_shift",
]

# Informative range of relative distances: smaller values are noise, larger ones are clear errors.
MIN_DISTANCE = 0.002
MAX_DISTANCE = 0.5

# Used when the training set lacks either class. It scores 0.5 at 3% from the neighbours' median,
# and the quality report marks the model as untrained.
FALLBACK_MODEL = LinearModel({"from_median": 2.0}, -2.0 * math.log(0.03))


def build_misprint_features(ticks: DataFrame) -> DataFrame:
    """Compute price distances from each finite tick to its neighbours, and among the neighbours.

    A misprint is far from both the preceding and following prices, which agree with each other.
    A real price jump is close to one side.
    """
    price = col("price")
    median = col("local_median")

    def log_distance(abs_diff: Column) -> Column:
        relative = coalesce(
            try_divide(abs_diff, F.abs(median)), signum(abs_diff), lit(0.0)
        )
        return log(least(relative, lit(MAX_DISTANCE)) + MIN_DISTANCE)

    def min_log_distance(first: str, second: str) -> Column:
        return log_distance(
            least(F.abs(price - col(first)), F.abs(price - col(second)))
        )

    neighbour_stats = {
        "before": row_median(*map(col, PRECEDING_OFFSETS)),
        "after": row_median(*map(col, FOLLOWING_OFFSETS)),
        "spread": row_median(
            *(
                F.abs(col(name) - median)
                for name in [*PRECEDING_OFFSETS, *FOLLOWING_OFFSETS]
            )
        ),
    }
    return (
        with_neighbours(ticks)
        .withColumns(neighbour_stats)
        .select(
            *TICK_KEY,
            log_distance(F.abs(price - median)).alias("from_median"),
            min_log_distance("before", "after").alias("from_nearer_side"),
            min_log_distance("before_1", "after_1").alias("from_nearer_neighbour"),
            log_distance(col("spread")).alias("scatter"),
            log_distance(F.abs(col("before") - col("after"))).alias("level_shift"),
        )
    )


def get_unanimous_labels(reviews: DataFrame) -> DataFrame:
    """Return ``is_bad`` for each tick whose non-null labels all agree."""
    return (
        reviews.groupBy(TICK_KEY)
        .agg(bool_and("is_bad").alias("is_bad"), bool_or("is_bad").alias("ever_bad"))
        .filter("is_bad = ever_bad")
        .drop("ever_bad")
    )


def score_misprints(
    ticks: DataFrame, reviews: DataFrame, held_out_from: datetime
) -> EvaluationResult:
    """Train on labels before ``held_out_from``, evaluate on the rest, and score all ticks."""
    features = materialize(build_misprint_features(ticks), "misprint-features")
    labelled = lookup_join(features, get_unanimous_labels(reviews), TICK_KEY)
    is_held_out = col("ts") >= timestamp_literal(held_out_from)
    labelled = materialize(
        labelled.withColumn("is_held_out", is_held_out), "labelled-ticks"
    )
    class_counts = {False: [0, 0], True: [0, 0]}
    for held_out, is_bad, count in (
        labelled.groupBy("is_held_out", "is_bad").count().collect()
    ):
        class_counts[held_out][is_bad] = count

    model = FALLBACK_MODEL
    if all(class_counts[False]):
        penalty = ridge_penalty(sum(class_counts[False]), least=0.05)
        model = fit_logistic(
            labelled.filter("NOT is_held_out"), FEATURES, col("is_bad"), penalty
        )
    score = logistic(model.value()).alias("score")

    auc = None
    if min(class_counts[True]):
        predictions = labelled.filter("is_held_out").select(
            score, col("is_bad").cast("double")
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="is_bad"
        )
        auc = evaluator.setNumBins(0).evaluate(predictions)
    metrics = {
        "is_trained": float(model is not FALLBACK_MODEL),
        "training_labels": sum(class_counts[False]),
        "held_out_labels": sum(class_counts[True]),
        "area_under_roc": auc,
    }
    return EvaluationResult(features.select(*TICK_KEY, score), metrics)
