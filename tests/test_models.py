"""Tests for the ML models: holdout metrics, recovery of synthetic patterns, and data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    create_df,
    to_hourly_matrix,
    run_duckdb_query,
    create_returns_df,
    load_returns_matrix,
    collect_rows,
)
from tickloom.functions.clock import (
    MINUTE,
    integer_divide,
    add_micros,
    timestamp_literal,
)
from tickloom.models import factors as factor_model
from tickloom.models.day_kinds import cluster_days
from tickloom.models.direction import forecast_direction
from tickloom.models.factors import compute_factor_loadings
from tickloom.models.linear import fit_logistic
from tickloom.models.misprints import score_misprints
from tickloom.models.range_forecast import forecast_ranges
from tickloom.models.regimes import label_regimes
from tickloom.plans import learning
from tickloom.plans.learning import HELD_OUT_FROM
from tickloom.plans.sql_parts import (
    CLOSE_PRICE_SQL,
    OPEN_PRICE_SQL,
    POSITIVE_TICKS_CTE,
    HOURLY_RETURN_CTES,
)
from tickloom.schemas import STORED_TICKS_SCHEMA, TICK_REVIEWS_SCHEMA
from tickloom.sources.landed import read_table


@pytest.fixture
def ticks(spark, sample_dir):
    return read_table(spark, sample_dir, "stored_ticks")


def perturb_prices_from(ticks, cutoff):
    factor = 1 + pmod(xxhash64("ts"), 7) / 10
    should_perturb = col("ts") >= timestamp_literal(cutoff)
    return ticks.withColumn(
        "price", col("price") * when(should_perturb, factor).otherwise(1)
    )


def test_near_constant_features_get_no_weight(spark):
    df = spark.range(40).selectExpr(
        "id % 4 = 0 AS label", "1D AS level", "id * 1e-15 AS noise"
    )
    model = fit_logistic(df, ["level", "noise"], col("label"), penalty=0.01)
    assert (model.weights, model.intercept) == (
        {},
        pytest.approx(math.log(1 / 3), abs=1e-4),
    )


def test_quality_metrics_are_written_to_reports(reports):
    reports.note_quality(
        "misprints", {"labels": 3, "area": 0.5, "error": None}, "today"
    )
    metrics = [("labels", 3.0), ("area", 0.5), ("error", None)]
    assert_same_rows(
        reports.model_quality.read(), [("misprints", *row) for row in metrics]
    )


def test_detects_misprints_without_holdout_label_leakage(spark, sample_dir, ticks):
    reviews = read_table(spark, sample_dir, "tick_reviews")
    result = score_misprints(ticks, reviews, HELD_OUT_FROM)
    labels = run_duckdb_query(
        sample_dir,
        f"""SELECT name, price, ts, bool_or(is_bad) AS is_bad FROM tick_reviews
            WHERE ts >= '{HELD_OUT_FROM}' GROUP BY ALL HAVING count(DISTINCT is_bad) = 1""",
    )
    holdout = labels.to_pandas().merge(result.predictions.toArrow().to_pandas())
    bad_scores, good_scores = (
        holdout["score"][holdout["is_bad"] == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2
    assert auc >= 0.95
    assert result.quality["area_under_roc"] == pytest.approx(auc)
    assert result.quality["held_out_labels"] == len(holdout)

    is_held_out = col("ts") >= timestamp_literal(HELD_OUT_FROM)
    flipped_reviews = reviews.withColumn("is_bad", col("is_bad") != is_held_out)
    assert_same_rows(
        score_misprints(ticks, flipped_reviews, HELD_OUT_FROM).predictions,
        result.predictions,
    )


def test_every_finite_tick_gets_a_score(spark, data_dir):
    scores = collect_rows(
        learning.bad_tick_classifier(spark, data_dir, time_at(days=1))
    )
    finite_ticks = run_duckdb_query(
        data_dir, "SELECT * FROM stored_ticks WHERE isfinite(price)"
    )
    assert_same_rows([row[:3] for row in scores], finite_ticks)
    assert all(0 <= row[3] <= 1 for row in scores)


def test_outlier_scores_highest_without_labels(spark):
    rows = [
        ("a", 70.0 if step == 4 else 100.0 + step % 2, time_at(step))
        for step in range(9)
    ]
    result = score_misprints(
        create_df(spark, STORED_TICKS_SCHEMA, rows),
        create_df(spark, TICK_REVIEWS_SCHEMA, []),
        time_at(),
    )
    assert result.quality["area_under_roc"] is None
    assert [
        row["price"] for row in result.predictions.where("score > 0.5").collect()
    ] == [70.0]


def test_misprint_model_trains_on_one_example_per_class(spark):
    rows = [
        ("a", 70.0 if step == 4 else 100.0 + step % 2, time_at(step))
        for step in range(9)
    ]
    # Label the outlier good and a normal tick bad, so only a model fitted to the labels passes.
    labels = create_df(
        spark, TICK_REVIEWS_SCHEMA, [(*rows[4], False), (*rows[1], True)]
    )
    result = score_misprints(
        create_df(spark, STORED_TICKS_SCHEMA, rows), labels, time_at(days=1)
    )
    assert result.quality["is_trained"]
    assert result.predictions.orderBy("score").first()["price"] == 70.0


@pytest.mark.parametrize("hours", [0, 1, 2, 12])
def test_range_forecasts_handle_small_or_empty_training_sets(spark, hours):
    rows = [
        ("a", 100.0 + n % 6 * (1 + n // 6 % 5) / 20, time_at(600 * n))
        for n in range(120)
    ]
    result = forecast_ranges(
        create_df(spark, STORED_TICKS_SCHEMA, rows), time_at(hours=hours)
    )
    assert (result.quality["training_hours"], result.quality["is_trained"]) == (
        hours,
        hours > 0,
    )
    assert all(1e-3 < row["forecast"] < 0.05 for row in result.predictions.collect())


def test_range_forecasts_correlate_with_holdout_ranges(spark, sample_dir):
    predictions = learning.volatility_forecast(spark, sample_dir).toArrow()
    ranges = run_duckdb_query(
        sample_dir,
        f"""WITH {POSITIVE_TICKS_CTE} SELECT name, date_trunc('hour', ts), ln(max(price) / min(price))
            FROM ticks WHERE ts >= '{HELD_OUT_FROM}' GROUP BY ALL HAVING count(*) >= 5""",
    )
    assert_same_rows(predictions.drop_columns("forecast"), ranges)
    actual = predictions["actual_range"].to_pandas()
    forecast = predictions["forecast"].to_pandas()
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert actual.rank().corr(forecast.rank()) >= 0.4
    assert 0.6 < forecast.median() / actual.median() < 1.6


def test_range_forecasts_beat_naive_baseline_without_lookahead(ticks):
    cutoff = HELD_OUT_FROM + timedelta(days=1, hours=15)
    original, perturbed = (
        forecast_ranges(df, HELD_OUT_FROM)
        for df in (ticks, perturb_prices_from(ticks, cutoff))
    )
    assert original.quality["error"] < original.quality["naive_error"]
    assert (
        original.quality["rank_correlation"] >= 0.4
        and 0.6 < original.quality["median_ratio"] < 1.6
    )
    up_to_cutoff = col("hour_start") <= timestamp_literal(cutoff)
    assert_same_rows(
        perturbed.predictions.where(up_to_cutoff).drop("actual_range"),
        original.predictions.where(up_to_cutoff).drop("actual_range"),
    )


def test_range_forecasts_do_not_depend_on_partitioning(spark, configure):
    ticks = spark.range(200_000).select(
        (col("id") % 100).cast("string").alias("name"),
        (100 + pmod(xxhash64("id"), 1000) * (col("id") % 100) / 3e4).alias("price"),
        add_micros(
            timestamp_literal(time_at()), integer_divide(col("id"), 100) * 12 * MINUTE
        ).alias("ts"),
    )
    configure("spark.sql.adaptive.enabled", "false")
    forecasts = []
    for num_partitions in (2, 7):
        configure("spark.sql.shuffle.partitions", num_partitions)
        forecasts.append(
            collect_rows(forecast_ranges(ticks, time_at(hours=395)).predictions)
        )
    assert_same_rows(*forecasts)


def test_forecasts_stay_finite_on_edge_case_ticks(spark, awkward_dir):
    ranges = learning.volatility_forecast(spark, awkward_dir, time_at(days=2)).collect()
    assert ranges and all(0 <= row["forecast"] < math.inf for row in ranges)
    probabilities = collect_rows(
        learning.next_hour_direction(spark, awkward_dir).select("probability")
    )
    assert probabilities and all(
        0 < probability < 1 for (probability,) in probabilities
    )


def lowest_cost(points, num_restarts=40):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < 5:
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=distances / distances.sum())]
            )
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def test_day_clusters_converge_with_low_kmeans_cost(spark, data_dir):
    clusters = learning.asset_day_clusters(spark, data_dir).toArrow()
    features = run_duckdb_query(
        data_dir,
        f"""WITH {POSITIVE_TICKS_CTE}
            SELECT name, ts::DATE, ln({CLOSE_PRICE_SQL} / {OPEN_PRICE_SQL}), ln(max(price) / min(price)),
                   ln(count(*))
            FROM ticks GROUP BY ALL HAVING count(*) >= 5""",
    )
    assert_same_rows(clusters.drop_columns("cluster_id"), features)
    points, labels = (
        np.array(clusters.columns[2:5]).T,
        clusters["cluster_id"].to_numpy(),
    )
    points /= points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(points)), labels].sum() <= 1.2 * lowest_cost(points)


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_few_distinct_days_get_separate_clusters(spark, kinds):
    tick_counts = [5] * 60 + [5 + 3**kind for kind in range(1, kinds)]
    rows = [
        (f"n{asset}", 2.0, time_at(step))
        for asset, count in enumerate(tick_counts)
        for step in range(count)
    ]
    clusters = cluster_days(create_df(spark, STORED_TICKS_SCHEMA, rows))
    assert clusters.select("cluster_id").distinct().count() == kinds


def assert_principal_components(factors_df, matrix, num_factors):
    matrix = matrix.loc[:, (matrix.count() >= 24) & (matrix.min() < matrix.max())]
    standardized = ((matrix - matrix.mean()) / matrix.std(ddof=0)).fillna(0)
    eigenvalues = np.linalg.svd(standardized, compute_uv=False) ** 2
    actual = factors_df.toArrow().to_pandas()
    loadings = actual.pivot(index="name", columns="factor_no", values="loading")
    variance_shares = actual.groupby("factor_no")["variance_share"].max()
    assert list(loadings.index) == list(standardized.columns)
    assert list(variance_shares.index) == [1, 2, 3][:num_factors]
    assert np.allclose(variance_shares, eigenvalues[:num_factors] / eigenvalues.sum())
    assert np.allclose(loadings.T @ loadings, np.eye(num_factors), atol=1e-6)
    assert np.allclose(
        ((standardized @ loadings) ** 2).sum() / eigenvalues.sum(), variance_shares
    )


def test_factors_match_full_svd(spark, data_dir):
    factors = learning.return_factors(spark, data_dir)
    assert_principal_components(factors, load_returns_matrix(data_dir), 3)


@pytest.mark.parametrize("rank, noise, count", [(1, 0, 1), (2, 0, 2), (3, 0.3, 3)])
def test_factors_match_svd_when_history_exceeds_subspace_width(
    spark, rank, noise, count
):
    rng = np.random.default_rng(rank)
    returns = rng.normal(size=(90, rank)) @ rng.normal(size=(rank, 40))
    matrix = to_hourly_matrix(returns + rng.normal(0, noise, returns.shape)).sort_index(
        axis=1
    )
    factors = compute_factor_loadings(create_returns_df(spark, matrix), width=12)
    assert_principal_components(factors, matrix, count)


def test_factor_iteration_converges_or_raises(spark, monkeypatch):
    calls = []
    covariance = np.diag(0.9 ** np.arange(50))

    def fake_times_covariance(histories, hours, basis):
        calls.append(basis)
        return covariance @ basis

    monkeypatch.setattr(factor_model, "_times_covariance", fake_times_covariance)
    eigenvalues, _ = factor_model._compute_top_components(None, np.arange(50), 3, 4)
    assert len(calls) > 30 and eigenvalues == pytest.approx([1, 0.9, 0.81])
    monkeypatch.setattr(factor_model, "MAX_PASSES", 30)
    with pytest.raises(ArithmeticError, match="did not settle"):
        factor_model._compute_top_components(None, np.arange(50), 3, 4)


def test_direction_is_predicted_for_every_hour_with_short_history(spark):
    rows = [("a", 100.0 + hour % 2, time_at(hours=hour)) for hour in range(19, 28)]
    predictions = forecast_direction(
        create_df(spark, STORED_TICKS_SCHEMA, rows)
    ).predictions
    hours = predictions.orderBy("hour_start").toArrow().to_pylist()
    assert [hour["trained_until"] for hour in hours] == [None] * 4 + [
        time_at(days=1)
    ] * 5
    assert {hour["probability"] for hour in hours[:4]} == {0.5}
    assert all((hour["probability"] > 0.5) == hour["rose"] for hour in hours[4:-1])


def test_direction_model_adapts_to_regime_change(spark):
    rng, rows = random.Random(6), []
    for asset in range(12):
        price, log_return = 100.0, 0.01
        for hour in range(24 * 8):
            trend_continues = rng.random() < (0.85 if hour < 24 * 4 else 0.15)
            log_return = log_return if trend_continues else -log_return
            price *= math.exp(log_return)
            rows.append((f"n{asset}", price, time_at(hours=hour)))
    result = forecast_direction(
        create_df(spark, STORED_TICKS_SCHEMA, rows), training_days=2
    )
    predictions = result.predictions.toArrow().to_pandas().dropna()
    is_correct = (predictions["probability"] > 0.5) == predictions["rose"]
    accuracy = is_correct.groupby(
        (predictions["trained_until"] - BASE_TIME).dt.days
    ).mean()
    assert list(accuracy.index) == list(range(1, 8))
    assert min(accuracy[[1, 2, 3, 6, 7]]) > 0.75 and accuracy[4] < 0.35
    assert result.quality["tested_hours"] == len(predictions)
    assert result.quality["accuracy"] == pytest.approx(is_correct.mean())


def test_direction_forecasts_are_calibrated_without_lookahead(spark, sample_dir, ticks):
    cutoff = HELD_OUT_FROM + timedelta(hours=12)
    up_to_cutoff = col("hour_start") <= timestamp_literal(cutoff)
    original = learning.next_hour_direction(spark, sample_dir)
    perturbed = forecast_direction(perturb_prices_from(ticks, cutoff)).predictions
    assert_same_rows(
        *(df.where(up_to_cutoff).drop("rose") for df in (perturbed, original))
    )
    predictions = original.toArrow().to_pandas().dropna()
    assert predictions["probability"].between(0, 1).all()
    assert (predictions["trained_until"] <= predictions["hour_start"]).all()
    assert ((predictions["probability"] - predictions["rose"]) ** 2).mean() < 0.255


def test_regimes_are_recovered_despite_misprints(spark):
    rng = np.random.default_rng(8)
    is_turbulent = np.arange(400) // 50 % 3 == 1
    returns = rng.normal(size=(400, 5)) * np.where(is_turbulent, 4, 1)[:, None]
    returns *= [1e-2, 1e-4, 0, 1, 1]
    returns[[20, 21], 0] = [0.3, -0.3]
    returns[:, 3] = rng.normal(0, 0.01, 400)
    returns[3:, 4] = np.nan
    result = (
        label_regimes(create_returns_df(spark, to_hourly_matrix(returns)))
        .toArrow()
        .to_pandas()
    )
    regimes = result.pivot(index="hour_start", columns="name", values="regime")
    assert len(result) == np.isfinite(returns).sum()
    for switching_asset in ["n0", "n1"]:
        assert ((regimes[switching_asset] == "turbulent") == is_turbulent).mean() > 0.93
    for stable_asset in ["n2", "n3", "n4"]:
        assert set(regimes[stable_asset].dropna()) == {"calm"}


def test_detects_turbulent_regime_in_short_history(spark):
    returns = np.array([[1e-3, -1e-3] * 6 + [0.1, -0.1] * 4]).T
    result = label_regimes(create_returns_df(spark, to_hourly_matrix(returns))).orderBy(
        "hour_start"
    )
    assert [row["regime"] for row in result.collect()] == ["calm"] * 12 + [
        "turbulent"
    ] * 8


def test_every_hourly_return_gets_a_regime(spark, data_dir):
    result = collect_rows(learning.volatility_regimes(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        run_duckdb_query(data_dir, f"WITH {HOURLY_RETURN_CTES} FROM hourly"),
    )
    for *_, regime, probability, scale in result:
        assert 0 <= probability <= 1 and scale >= 0
        assert regime == ("turbulent" if probability > 0.5 else "calm")
