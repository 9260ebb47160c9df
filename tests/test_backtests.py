from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtide.models import candidates
from claimtide.models.candidates import backtest
from claimtide.models.trees import Boosting, fit_trees
from claimtide.plans import backtests, boosted_forecasts, features, linear_forecasts
from claimtide.plans.portfolio import Portfolio
from claimtide.schema import TARGETS
from claimtide.workspace import materialize
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_claim,
    get_data_dir,
    month,
    write_tables,
)

MARCH = date(2025, 3, 1)


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return materialize(
        Portfolio(spark, data_dir).domicile_series.where(F.col("month") < MARCH)
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("backtest"))


@pytest.fixture(scope="module")
def compared(spark, data_dir, output):
    return backtests.model_backtest(spark, data_dir, output=output).toPandas()


def compute_rmse_by_group(predictions):
    groups = predictions.groupby(["target", "model"])
    return {key: by_hand.rmse(group.actual, group.predicted) for key, group in groups}


def test_ridge_smoothing_and_blend_match_reference_implementations(compared, history):
    series_by_domicile = by_hand.collect_series(history, "domicile")
    _, predict = by_hand.ridge(
        *by_hand.build_training_data(series_by_domicile.values())[1:], alpha=1
    )
    pivoted = compared.set_index(
        ["domicile", "month", "target", "model"]
    ).predicted.unstack()
    forecastable = {
        domicile: points
        for domicile, points in series_by_domicile.items()
        if len(points) >= 3
    }
    assert pivoted.shape == (15 * len(forecastable), 5)
    np.testing.assert_allclose(
        pivoted.blend, pivoted.drop(columns="blend").mean(axis=1, skipna=False)
    )
    for domicile, points in forecastable.items():
        expected = by_hand.forecast(points, predict, MARCH).ravel()
        np.testing.assert_allclose(pivoted.ridge[domicile], expected, rtol=1e-7)
        level = np.array(points[0][1])
        for _, values in points[1:]:
            level = 0.3 * np.array(values) + 0.7 * level
        np.testing.assert_allclose(
            pivoted.smoothing[domicile], np.tile(np.maximum(level, 0), 5)
        )


def test_all_models_beat_mean_frequency_baseline(compared, history):
    mean_frequency = history.agg(F.avg("frequency")).first()[0]
    for _, group in compared[compared.target == "frequency"].groupby("model"):
        assert by_hand.rmse(group.actual, group.predicted) < by_hand.rmse(
            group.actual, mean_frequency
        )


def test_publishes_error_metrics_and_excludes_zero_actuals_from_mape(
    spark, compared, output
):
    published = spark.read.parquet(f"{output}/backtest_errors").collect()
    assert len(published) == 15
    for row in published:
        group = compared[
            (compared.model == row.model) & (compared.target == row.target)
        ]
        abs_errors = (group.predicted - group.actual).abs()
        assert row.rmse == pytest.approx(by_hand.rmse(abs_errors, 0))
        assert row.mae == pytest.approx(abs_errors.mean())
        relative_errors = (abs_errors / group.actual.abs())[group.actual != 0]
        assert row.mape == pytest.approx(100 * relative_errors.mean())


def test_holdout_months_do_not_leak_into_predictions(spark, odd_data):
    series_df = Portfolio(spark, odd_data).domicile_series
    factor = F.when(F.col("month") >= MARCH, 7).otherwise(1)
    inflated_df = series_df.withColumns(
        {target: F.col(target) * factor for target in TARGETS}
    )
    expected_df, actual_df = (
        backtest(materialize(df), ["domicile"], MARCH).drop("actual")
        for df in (series_df, inflated_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_forecast_uses_model_with_lowest_backtest_rmse(spark, data_dir, compared):
    forecast = backtests.best_model_forecast(spark, data_dir).toPandas()
    ridge = linear_forecasts.ridge_forecast(spark, data_dir).toPandas()
    rmse_by_group = compute_rmse_by_group(compared)
    assert len(forecast) == 3 * len(ridge)
    assert (forecast.predicted >= 0).all()
    for target, group in forecast.sort_values(["domicile", "month"]).groupby("target"):
        best_rmse, best_model = min(
            (rmse, key[1]) for key, rmse in rmse_by_group.items() if key[0] == target
        )
        assert set(group.model) == {best_model}
        np.testing.assert_allclose(group.backtest_rmse, best_rmse)
        if best_model == "ridge":
            expected = ridge.sort_values(["domicile", "month"])[target]
            np.testing.assert_allclose(group.predicted, expected)


def test_random_forest_stays_in_training_range_and_beats_mean_baseline(
    spark, data_dir, history
):
    training = history.toPandas()
    holdout = backtests.random_forest_holdout(spark, data_dir).toPandas()
    assert holdout.month.min() == MARCH
    for target, group in holdout.groupby("target"):
        assert group.predicted.between(
            training[target].min(), training[target].max()
        ).all()
    group = holdout[holdout.target == "frequency"]
    baseline_rmse = by_hand.rmse(group.actual, training.frequency.mean())
    assert by_hand.rmse(group.actual, group.predicted) < 0.9 * baseline_rmse


def test_portfolio_backtest_reports_errors_for_total_series(
    spark, sample_data, monkeypatch
):
    def spy_fit_trees(df, settings):
        captured_settings.append(settings)
        return fit_trees(df, settings)

    captured_settings = []
    monkeypatch.setattr(candidates, "fit_trees", spy_fit_trees)
    (points,) = by_hand.collect_series(
        Portfolio(spark, sample_data).total_series
    ).values()
    train_points = [point for point in points if point[0] < MARCH]
    actual = np.array([values for _, values in points[len(train_points) :]])
    _, predict = by_hand.ridge(
        *by_hand.build_training_data([train_points])[1:], alpha=1
    )
    expected = 100 * np.mean(
        abs(by_hand.forecast(train_points, predict, MARCH) / actual - 1), axis=0
    )

    errors = backtests.portfolio_backtest(spark, sample_data).toPandas()
    mape = errors.pivot(index="target", columns="model", values="mape")
    np.testing.assert_allclose(mape.ridge, expected)
    assert (mape.loc["frequency"] < 25).all()
    assert (
        Boosting(trees=200, learning_rate=0.05, max_depth=5, min_rows_per_leaf=3)
        in captured_settings
    )


def test_published_accuracy_evaluates_forecast_from_five_months_earlier(
    spark, tmp_path
):
    def make_claims(months):
        return [
            make_claim(admit_date=month(n), amount=90 + n)
            for n in months
            for _ in range(2 + n % 3)
        ]

    options = {"settings": Boosting(trees=3)}
    earlier_dir = write_tables(tmp_path / "earlier", claims=make_claims(range(14)))
    published_df = boosted_forecasts.portfolio_forecast(
        spark, earlier_dir, start=MARCH, **options
    )
    later_dir = write_tables(
        tmp_path / "later", claims=make_claims([*range(16), 17, 18])
    )
    accuracy = backtests.published_forecast_accuracy(
        spark, later_dir, **options
    ).toPandas()
    accuracy = accuracy.sort_values(["month", "target"])
    np.testing.assert_allclose(
        accuracy.predicted, published_df.toPandas().value, atol=0.0051
    )

    frequency_rows = accuracy[accuracy.target == "frequency"]
    abs_errors = (frequency_rows.predicted - frequency_rows.actual).abs()
    assert list(frequency_rows.actual) == [4, 2, 0, 4, 2]
    np.testing.assert_allclose(frequency_rows.mae, abs_errors.mean())
    np.testing.assert_allclose(frequency_rows.rmse, by_hand.rmse(abs_errors, 0))
    relative_errors = (abs_errors / frequency_rows.actual)[frequency_rows.actual > 0]
    np.testing.assert_allclose(frequency_rows.mape, 100 * relative_errors.mean())


def test_boosting_size_search_reports_rmse_of_smaller_models(spark, data_dir):
    max_config = Boosting(trees=4, from_recent_mean=True)
    scores = backtests.boosting_size_search(
        spark, data_dir, depths=(1, 2), settings=max_config
    )
    scores = scores.toPandas().set_index(["target", "max_depth", "trees"])
    features_df = materialize(features.causal_feature_table(spark, data_dir))
    models = fit_trees(
        features_df.where(F.col("month") < MARCH),
        replace(max_config, trees=3, max_depth=2),
    )
    holdout = models.score(features_df.where(F.col("month") >= MARCH)).toPandas()
    for target, trials in scores.groupby("target"):
        expected_rmse = by_hand.rmse(holdout[target], holdout[f"predicted_{target}"])
        assert trials.rmse[target, 2, 3] == pytest.approx(expected_rmse)
        assert (len(trials), list(trials.rmse[trials.is_best])) == (
            8,
            [trials.rmse.min()],
        )
