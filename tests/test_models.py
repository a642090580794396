"""Test models for held-out accuracy, absence of look-ahead bias and consistent scores after reloading."""

from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tapeline import schemas
from tapeline.models import anomalies, signals
from tapeline.models.activity import activity_profiles, cluster_profiles
from tapeline.models.smoothing import fit_smoothing
from tapeline.operators.bars import build_close_bars
from tapeline.operators.ticks import filter_tradable_ticks, usable_ticks
from tapeline.operators.trend import compute_tick_trend
from tapeline.plans import models
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    time_after_open,
    make_df,
    collect_sorted_rows,
    make_ticks_from_closes,
    make_ticks_df,
)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def area_under_roc(labels, scores):
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))


def prediction_errors(closes, factors):
    emas = np.full_like(factors, closes[0])
    squared_error_sum = 0
    for close in closes[1:]:
        squared_error_sum = squared_error_sum + (close - emas) ** 2
        emas = factors * close + (1 - factors) * emas
    return squared_error_sum / (len(closes) - 1)


def test_fitted_smoothing_error_is_near_grid_search_minimum(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    rng = np.random.default_rng(1)
    series = {
        f"N{noise}": rng.normal(size=300).cumsum() + noise * rng.normal(size=300)
        for noise in (0, 1, 5, 50)
    }
    series |= {"WAVE": np.sin(np.arange(200) * 1.1), "SPIKE": np.eye(20)[7]}
    excluded_series = {"FLAT": np.ones(30), "SHORT": np.arange(19.0)}
    fits = fit_smoothing(
        build_close_bars(
            make_ticks_from_closes(
                spark,
                {
                    symbol: closes.tolist()
                    for symbol, closes in (series | excluded_series).items()
                },
            )
        )
    ).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(series)
    for fit in fits:
        prices = series[fit.symbol]
        assert fit.bar_count == len(prices) and 0.01 <= fit.alpha <= 1
        assert [fit.fitted_error, fit.default_error] == pytest.approx(
            prediction_errors(prices, np.array([fit.alpha, 2 / 39]))
        )
        assert (
            fit.fitted_error
            <= 1.001 * prediction_errors(prices, np.linspace(0.01, 1, 20_000)).min()
        )


def test_activity_clustering_cost_is_near_brute_force_optimum(spark):
    counts = np.random.default_rng(2).multinomial(60, [0.25] * 4, size=7)
    counts = np.vstack([counts, 2 * counts[:1]])
    trades = [
        (f"S{n}", time_after_open(60 * hour), 1.0)
        for n, row in enumerate(counts)
        for hour, count in enumerate(row)
        for _ in range(count)
    ]
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(assignments):
        same_cluster = np.equal.outer(assignments, assignments)
        return np.linalg.norm(
            profiles
            - same_cluster @ profiles / same_cluster.sum(axis=1, keepdims=True),
            axis=1,
        )

    rows = (
        cluster_profiles(
            activity_profiles(
                make_ticks_df(spark, trades + [("RARE", time_after_open(), 1.0)] * 49)
            )
        )
        .orderBy("symbol")
        .collect()
    )
    assignments = [row.cluster for row in rows]
    assert [row.tick_count for row in rows] == list(counts.sum(axis=1))
    assert assignments[0] == assignments[-1] and set(assignments) <= {0, 1, 2, 3}
    assert [row.distance for row in rows] == pytest.approx(
        compute_centroid_distances(assignments)
    )
    assert sum(compute_centroid_distances(assignments) ** 2) <= 1.2 * min(
        sum(compute_centroid_distances((0, *candidate)) ** 2)
        for candidate in product(range(4), repeat=7)
    )


@pytest.mark.parametrize("symbols", [0, 1, 2])
def test_fewer_symbols_than_clusters(spark, symbols):
    ticks = make_ticks_df(
        spark, [(f"S{n}", time_after_open(60 * n), 1.0) for n in range(symbols)] * 50
    )
    assert (
        collect_sorted_rows(
            cluster_profiles(activity_profiles(ticks), restarts=1), "distance"
        )
        == [(0.0,)] * symbols
    )


@pytest.fixture(scope="module")
def crossover(spark, data_root, tmp_path_factory):
    ticks = filter_tradable_ticks(read_table(spark, f"{data_root}/sf0.01", "ticks"))
    model_path = f"{tmp_path_factory.mktemp('crossover')}/model"
    return (
        ticks,
        model_path,
        materialize(signals.predict_crossovers(compute_tick_trend(ticks), model_path)),
    )


def test_crossover_model_outperforms_base_rate(crossover):
    test_pdf = crossover[2].toPandas()
    assert test_pdf.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(test_pdf.label, test_pdf.probability) <= 0.6 * log_loss(
        test_pdf.label, test_pdf.label.mean()
    )


def test_saved_model_reproduces_predictions_without_future_ticks(crossover):
    ticks, model_path, predictions = crossover
    cutoff = datetime(2024, 2, 21, 12)
    columns = ["symbol", "window_start", "probability"]
    expected = predictions.where(col("window_start") < cutoff)
    scored_df = signals.score_bars(
        compute_tick_trend(ticks.where(col("event_time") < cutoff)),
        model_path,
        signals.CROSSOVER_BARS,
    )
    assert expected.count() > 100
    assert_same_rows(
        collect_sorted_rows(
            scored_df.join(expected, columns[:2], "left_semi"), *columns
        ),
        collect_sorted_rows(expected, *columns),
        1e-12,
    )


def test_holdout_data_does_not_leak_into_training(crossover, tmp_path):
    ticks, model_path, _ = crossover
    noise = when(
        col("event_time") >= datetime(2024, 2, 21), 1 + pmod(xxhash64("seq"), lit(9))
    ).otherwise(1)
    signals.predict_crossovers(
        compute_tick_trend(ticks.withColumn("last_price", col("last_price") * noise)),
        f"{tmp_path}/model",
    )
    baseline_coefficients, perturbed_coefficients = (
        signals.LogisticRegressionModel.load(path).coefficients
        for path in (model_path, f"{tmp_path}/model")
    )
    assert list(perturbed_coefficients) == pytest.approx(
        list(baseline_coefficients), abs=1e-6
    )


def test_whipsaw_model_auc_exceeds_random_baseline(spark, data_root):
    test_pdf = models.whipsaw_filter_model(spark, f"{data_root}/sf0.1").toPandas()
    assert min(test_pdf.label.value_counts()) >= 25
    assert area_under_roc(test_pdf.label, test_pdf.probability) >= 0.6


def test_profit_model_distinguishes_trending_from_choppy_symbols(spark, tmp_path):
    rng = np.random.default_rng(3)
    bar_indices = np.arange(8 * 288)
    trending_series = {
        f"TREND{n}": 100
        + 10 * np.sin(bar_indices / 50 + n)
        + 0.05 * rng.normal(size=len(bar_indices))
        for n in range(12)
    }
    choppy_series = {
        f"CHOP{n}": 100 + rng.normal(size=len(bar_indices)) for n in range(2)
    }
    trend = materialize(
        compute_tick_trend(
            make_ticks_from_closes(
                spark,
                {
                    symbol: closes.tolist()
                    for symbol, closes in (trending_series | choppy_series).items()
                },
            )
        )
    )
    predictions = signals.predict_profits(trend, f"{tmp_path}/model")
    test_pdf = predictions.toPandas().dropna()
    assert (
        np.mean((test_pdf.realized_return - test_pdf.expected_return) ** 2)
        < 0.5 * test_pdf.realized_return.var()
    )
    mean_returns = test_pdf.groupby(test_pdf.symbol.str[:4]).expected_return.mean()
    assert mean_returns["CHOP"] < 0 < mean_returns["TREN"]

    columns = ["symbol", "window_start", "expected_return"]
    rescored_df = signals.score_profits(trend, f"{tmp_path}/model").join(
        predictions, columns[:2], "left_semi"
    )
    assert_same_rows(
        collect_sorted_rows(rescored_df, *columns),
        collect_sorted_rows(predictions, *columns),
        1e-12,
    )


def test_injected_anomalies_are_detected_with_correct_cause(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    expected_causes = {}

    def add_tick(symbol, minute, price, delay, cause=None):
        rows.append(
            (
                len(rows),
                symbol,
                "E",
                time_after_open(minute),
                time_after_open(minute, delay),
                float(price),
            )
        )
        if cause:
            expected_causes[len(rows) - 1] = cause

    for minute in range(0, 6 * 1440, 4):
        add_tick("CALM", minute, 100 + 0.02 * rng.normal(), rng.uniform(0, 0.2))
        add_tick("WILD", minute, 100 + 2 * rng.normal(), rng.uniform(0, 300))
    test_day_start = 5 * 1440
    for symbol in ("CALM", "WILD"):
        add_tick(
            symbol, test_day_start + 1, 103, 0.1, "price" if symbol == "CALM" else None
        )
        add_tick(
            symbol, test_day_start + 61, 100, 200, "delay" if symbol == "CALM" else None
        )
        add_tick(symbol, test_day_start + 121, -100, 0.1, "price")
    for minute, price in enumerate([50, 50, 50, 500]):
        add_tick(
            "NEW",
            test_day_start + 5 * minute,
            price,
            0.1,
            "price" if price == 500 else None,
        )
    for _ in range(100):
        add_tick("CALM", 6 * 1440 + 6, 100, 0.1, "pace")

    scored_df = anomalies.find_anomalies(
        make_df(spark, rows, schemas.TICKS), str(tmp_path)
    )
    assert scored_df.count() == len(rows)
    assert (
        dict(
            scored_df.where("held_out and cause is not null")
            .select("seq", "cause")
            .collect()
        )
        == expected_causes
    )


def test_profit_estimates_are_finite_for_extreme_prices(spark, odd_dir):
    estimates = models.signal_profit_model(spark, odd_dir).toPandas().expected_return
    assert len(estimates) > 0 and estimates.between(-1, 1).all()


def test_each_usable_edge_case_tick_has_one_finite_anomaly_score(spark, odd_dir):
    scored_pdf = models.tick_anomaly_model(spark, odd_dir).toPandas()
    assert [(seq,) for seq in sorted(scored_pdf.seq)] == collect_sorted_rows(
        usable_ticks(read_table(spark, odd_dir, "ticks")), "seq"
    )
    assert scored_pdf.score.between(0, np.inf, inclusive="left").all()
