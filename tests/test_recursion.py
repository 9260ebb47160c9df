from datetime import date

import numpy as np
import pytest

from claimtide.operators.features import (
    BACKWARD,
    FORWARD,
    build_feature_table,
    fill_missing,
)
from claimtide.operators.recursion import (
    build_recursive_features,
    recursive_forecast,
    build_seed_features,
)
from claimtide.schema import FEATURES, TARGETS
from tests.support import month

SERIES_SCHEMA = (
    "name string, month date, frequency bigint, severity double, total_amount double"
)


def make_increasing_series(spark, **lengths):
    """Build monthly series 10, 20, 30, ... of the given lengths, starting in January 2024."""
    rows = [
        (name, month(index), 10 * (index + 1), 10.0 * (index + 1), 10.0 * (index + 1))
        for name, length in lengths.items()
        for index in range(length)
    ]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def get_feature_by_step(series, feature, causal=False):
    """Return a frequency feature per step, using a stub that outputs it as the total and adds 10 a month."""
    lag_1_index, feature_index = (
        FEATURES.index(f"frequency_{name}") for name in ("lag_1", feature)
    )

    def predict(features):
        return features[:, [lag_1_index, lag_1_index, feature_index]] + [10, 10, 0]

    forecast = recursive_forecast(series, ["name"], predict, causal=causal)
    return [row.total_amount for row in forecast.orderBy("step").collect()]


@pytest.mark.parametrize(
    ("points", "feature", "causal", "expected"),
    [
        (14, "lag_2", False, [130, 130, 150, 160, 170]),
        (14, "lag_2", True, [130, 140, 150, 160, 170]),
        (14, "lag_3", False, [120, 120, 120, 150, 160]),
        (14, "lag_12", False, [30, 40, 50, 60, 70]),
        (14, "std_3", False, [10, 8.164966, 8.164966, 8.164966, 8.164966]),
        (14, "std_3", True, [10, 10, 10, 10, 10]),
        (14, "yoy", False, [0, 0, 0, 0, 0]),
        (11, "yoy", True, [0, 0, 12, 6, 4]),
        (4, "lag_6", False, [40, 10, 10, 20, 30]),
        (4, "lag_6", True, [0, 0, 10, 20, 30]),
        (4, "mean_6", False, [30, 30, 35, 45, 55]),
        (4, "mean_12", False, [25, 30, 35, 40, 45]),
    ],
)
def test_feature_values_at_each_forecast_step(spark, points, feature, causal, expected):
    assert get_feature_by_step(
        make_increasing_series(spark, a=points), feature, causal
    ) == pytest.approx(expected)


def test_negative_predictions_are_clipped_before_next_step(spark):
    lag_1_index = FEATURES.index("frequency_lag_1")
    forecast = recursive_forecast(
        make_increasing_series(spark, a=3), [], lambda x: 5 - x[:, [lag_1_index] * 3]
    )
    assert [row.frequency for row in forecast.orderBy("step").collect()] == [
        0,
        5,
        0,
        5,
        0,
    ]


def test_forecast_starts_after_last_month_of_each_series(spark):
    series = make_increasing_series(spark, long=14, short=3, too_short=2)
    forecast = recursive_forecast(series, ["name"], lambda x: x[:, :3], horizon=15)
    assert sorted((row.name, row.month) for row in forecast.collect()) == [
        (name, month(length + step))
        for name, length in (("long", 14), ("short", 3))
        for step in range(15)
    ]


def test_arrow_batch_boundaries_do_not_mix_series(spark, configure):
    series = make_increasing_series(
        spark, **{f"s{length}": length for length in range(1, 20)}
    )

    def collect_forecast():
        forecast = recursive_forecast(
            series, ["name"], lambda x: x[:, 5:8], date(2026, 1, 1)
        )
        return sorted(forecast.collect())

    expected = collect_forecast()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 500)
    assert collect_forecast() == expected


def test_seed_and_recursive_features_reproduce_forecast(spark):
    series = make_increasing_series(spark, **{f"s{n}": n for n in range(1, 16)})
    start = date(2025, 11, 1)
    weights = np.random.default_rng(0).uniform(
        0.01, 0.04, (len(FEATURES), len(TARGETS))
    )
    forecast = recursive_forecast(series, ["name"], lambda x: x @ weights, start)
    tagged_df = forecast.selectExpr("*", "'own' AS source")
    recursive_df = build_recursive_features(
        series, ["name"], tagged_df, "source", start
    ).drop("source", "month")
    features_df = (
        build_seed_features(series, ["name"], start)
        .selectExpr("*", "1L AS step")
        .unionByName(recursive_df)
    )
    features, predictions = (
        df.orderBy("name", "step").toPandas() for df in (features_df, forecast)
    )
    np.testing.assert_allclose(
        features[list(FEATURES)] @ weights, predictions[list(TARGETS)], rtol=1e-12
    )


def test_constant_series_has_exactly_zero_stddev(spark):
    series = make_increasing_series(spark, a=13).selectExpr(
        "* EXCEPT (severity)", "1e9 / 7 AS severity"
    )
    for features_df in (
        build_seed_features(series, ["name"]),
        build_feature_table(series, ["name"]),
    ):
        stddev_df = features_df.select(
            "severity_std_3", "severity_std_6", "severity_std_12"
        )
        assert set(map(tuple, stddev_df.collect())) == {(0, 0, 0)}


def test_warm_up_rows_are_backfilled(spark):
    feature_names = ("lag_1", "lag_3", "lag_12", "mean_3", "std_3", "yoy")
    features_df = build_feature_table(make_increasing_series(spark, a=14)).orderBy(
        "month"
    )
    rows = features_df.select(
        *(f"frequency_{name}" for name in feature_names)
    ).collect()
    assert rows[0] == pytest.approx((10, 10, 10, 10, 7.071068, 12))
    assert rows[3] == pytest.approx((30, 10, 10, 20, 10, 12))
    assert rows[13] == pytest.approx((130, 110, 20, 120, 10, 6))


def test_causal_features_do_not_leak_current_or_future_months(spark):
    series = make_increasing_series(spark, a=20)
    perturbed_series = series.replace(160, 999)

    def collect_features_through_perturbed_month(df):
        return (
            build_feature_table(df, causal=True)
            .where("trend <= 15")
            .select(*FEATURES)
            .collect()
        )

    assert collect_features_through_perturbed_month(
        perturbed_series
    ) == collect_features_through_perturbed_month(series)


@pytest.mark.parametrize(
    ("directions", "expected"),
    [
        ([BACKWARD], [20, 20, 40, 40, None]),
        ([FORWARD], [None, 20, 20, 40, 40]),
        ([BACKWARD, FORWARD], [20, 20, 40, 40, 40]),
    ],
)
def test_fill_missing(spark, directions, expected):
    series_with_nulls = make_increasing_series(spark, a=5, b=6).replace(
        [10.0, 30.0, 50.0], None, ["severity"]
    )
    filled_df = fill_missing(
        series_with_nulls, ["name"], ["severity"], directions
    ).where("name = 'a'")
    assert [row.severity for row in filled_df.orderBy("month").collect()] == expected
