from datetime import date

import numpy as np
import pytest

from claimtide.models.linear import LinearModels
from claimtide.operators.moments import compute_column_moments, compute_correlations
from claimtide.operators.recursion import recursive_forecast
from claimtide.plans import linear_forecasts
from claimtide.plans.portfolio import Portfolio
from claimtide.schema import FEATURES, TARGETS
from tests import by_hand
from tests.support import assert_same_rows, make_claim, month, write_tables

AUGUST = date(2025, 8, 1)


@pytest.fixture(scope="module", params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def domiciles(spark, data_dir):
    return by_hand.collect_series(
        Portfolio(spark, data_dir).domicile_series, "domicile"
    )


def test_ridge_coefficients_match_reference_solution(spark, data_dir, domiciles):
    _, features, targets = by_hand.build_training_data(domiciles.values())
    expected, _ = by_hand.ridge(features, targets, alpha=1)
    rows = linear_forecasts.ridge_coefficients(spark, data_dir).collect()
    coefficients = {(row.term, row.target): row.coefficient for row in rows}
    assert len(rows) == 123
    actual = [
        [coefficients[term, target] for target in TARGETS]
        for term in ("intercept", *FEATURES)
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-7)


def test_ridge_forecast_is_recursive_with_causal_features(spark, data_dir, domiciles):
    _, features, targets = by_hand.build_training_data(domiciles.values())
    _, predict = by_hand.ridge(features, targets, alpha=1)
    actual = by_hand.collect_series(
        linear_forecasts.ridge_forecast(spark, data_dir), "domicile"
    )
    assert actual.keys() == {
        domicile for domicile, points in domiciles.items() if len(points) >= 3
    }
    for domicile, points in actual.items():
        assert [period for period, _ in points] == [
            month(step, AUGUST) for step in range(5)
        ]
        expected = by_hand.forecast(domiciles[domicile], predict, AUGUST)
        np.testing.assert_allclose(
            [values for _, values in points], expected, rtol=1e-7
        )


def test_saved_ridge_models_reproduce_forecast(spark, odd_data, tmp_path):
    linear_forecasts.ridge_coefficients(spark, odd_data, output=str(tmp_path))
    models = LinearModels.from_table(spark.read.parquet(f"{tmp_path}/ridge_models"))
    series = Portfolio(spark, odd_data).domicile_series
    assert_same_rows(
        recursive_forecast(
            series, ["domicile"], models.predictor(), AUGUST, causal=True
        ),
        linear_forecasts.ridge_forecast(spark, odd_data),
    )


def test_penalty_search_scores_only_holdout_months(spark, data_dir, domiciles):
    months, features, targets = by_hand.build_training_data(domiciles.values())
    train_mask = months < date(2025, 3, 1)
    rows = linear_forecasts.ridge_penalty_search(spark, data_dir).collect()
    assert len(rows) == 15
    for row in rows:
        _, predict = by_hand.ridge(features[train_mask], targets[train_mask], row.alpha)
        errors = np.maximum(predict(features[~train_mask]), 0) - targets[~train_mask]
        target_errors = errors[:, TARGETS.index(row.target)]
        assert row.pairs == len(target_errors)
        assert (row.rmse, row.mae) == pytest.approx(
            (by_hand.rmse(target_errors, 0), abs(target_errors).mean())
        )
        best = min(
            (other.rmse, other.alpha) for other in rows if other.target == row.target
        )
        assert row.is_best == (row.alpha == best[1])


def test_log_ridge_forecast_overwrites_single_sorted_csv(spark, data_dir, tmp_path):
    (points,) = by_hand.collect_series(Portfolio(spark, data_dir).total_series).values()
    log_points = [
        (period, np.log1p(np.maximum(values, 0)).tolist()) for period, values in points
    ]
    _, features, targets = by_hand.build_training_data([log_points])
    q1, median, q3 = np.quantile(features, [0.25, 0.5, 0.75], axis=0)
    _, predict = by_hand.ridge(features, targets, 1, median, q3 - q1)
    expected = np.expm1(by_hand.forecast(log_points, predict, AUGUST)).ravel()

    linear_forecasts.log_ridge_forecast(
        spark, data_dir, output=str(tmp_path), horizon=7
    )
    result_df = linear_forecasts.log_ridge_forecast(
        spark, data_dir, output=str(tmp_path)
    )
    header, *lines = (tmp_path / "forecast.csv").read_text().splitlines()
    csv_rows = [(line.split(",")[0], float(line.split(",")[1])) for line in lines]

    assert header == "id,value"
    assert [name for name, _ in csv_rows] == [
        f"2025_{month_number:02d}_{label}"
        for month_number in range(8, 13)
        for label in ("Claim_Frequency", "Claim_Severity", "Total_Claim")
    ]
    np.testing.assert_allclose(
        [value for _, value in csv_rows], expected, rtol=1e-9, atol=0.0051
    )
    assert sorted(map(tuple, result_df.collect())) == csv_rows
    assert not list(tmp_path.glob("_staging*"))


def test_forecast_is_empty_with_two_months_of_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, claims=[make_claim(admit_date=month(index)) for index in (0, 1)]
    )
    assert linear_forecasts.log_ridge_forecast(spark, data_dir).isEmpty()


@pytest.mark.parametrize("fan_in", [2, 256])
def test_moments_are_numerically_stable_for_large_values(spark, fan_in):
    df = (
        spark.range(1000, numPartitions=7)
        .where("id < 800")
        .selectExpr("1e9 + id % 7 AS large", "sin(id) AS small", "0.1D AS constant")
    )
    values = df.toPandas().to_numpy()
    moments = compute_column_moments(df, df.columns, fan_in)
    assert moments.rows == 800
    np.testing.assert_allclose(
        moments.scatter[:2, :2], 799 * np.cov(values[:, :2].T), rtol=1e-6
    )
    assert moments.mean[2] == 0.1
    assert not moments.scatter[2].any()


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(50).selectExpr("id AS a", "-2 * id AS b", "0.1D AS c")
    actual = {
        (row[0], row[1]): row[2]
        for row in compute_correlations(df, ["c", "b", "a"]).collect()
    }
    assert actual == {("a", "b"): pytest.approx(-1), ("a", "c"): None, ("b", "c"): None}
