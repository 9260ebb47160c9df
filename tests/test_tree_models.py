from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from claimtide.errors import DataQualityError
from claimtide.models import trees
from claimtide.models.candidates import forecast_with_models
from claimtide.models.trees import (
    Boosting,
    Forest,
    TreeModels,
    rank_feature_importances,
    fit_trees,
)
from claimtide.operators.evaluation import unpivot_targets
from claimtide.operators.features import build_feature_table
from claimtide.operators.recursion import build_seed_features
from claimtide.plans import boosted_forecasts, features, series
from claimtide.schema import FEATURES, TARGETS
from claimtide.workspace import materialize
from tests.by_hand import rmse
from tests.support import (
    assert_same_rows,
    make_claim,
    get_data_dir,
    month,
    write_tables,
)

FAST_BOOSTING = Boosting(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def domicile_rows(spark, sample_data):
    return materialize(features.causal_feature_table(spark, sample_data))


def test_portfolio_models_fit_training_data_and_round_trip(
    spark, sample_data, tmp_path
):
    fitted_df = boosted_forecasts.train_boosted_models(
        spark, sample_data, output=str(tmp_path)
    )
    for _, target_pdf in fitted_df.toPandas().groupby("target"):
        assert (
            rmse(target_pdf.actual, target_pdf.fitted)
            <= target_pdf.actual.std(ddof=0) / 2
        )

    loaded_models = TreeModels.load(spark, f"{tmp_path}/portfolio_models")
    assert tuple(loaded_models.features) == FEATURES
    assert [model.ensemble.getNumTrees for model in loaded_models.models.values()] == [
        200,
        200,
        200,
    ]
    scored_df = loaded_models.score(features.monthly_feature_table(spark, sample_data))
    assert_same_rows(
        unpivot_targets(scored_df, ["month"]).withColumnRenamed("predicted", "fitted"),
        fitted_df,
    )

    importance_df = boosted_forecasts.feature_importance(
        spark, sample_data, output=str(tmp_path)
    )
    assert importance_df.count() == 120
    for _, target_pdf in importance_df.toPandas().groupby("target"):
        target_pdf = target_pdf.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert target_pdf.importance.sum() == pytest.approx(1)
        assert target_pdf.importance.min() >= 0
        assert list(target_pdf["rank"]) == list(range(1, 41))
        assert list(target_pdf.is_top) == [True] * 5 + [False] * 35

    forecast_df = boosted_forecasts.portfolio_forecast(
        spark, sample_data, output=str(tmp_path), reuse_models=True
    )
    august_row = loaded_models.score(
        build_seed_features(series.monthly_series(spark, sample_data), [])
    ).first()
    expected = pytest.approx(august_row.predicted_total_amount, abs=0.0051)
    assert dict(forecast_df.collect())["2025_08_Total_Claim"] == expected


@pytest.mark.parametrize(
    "settings",
    [FAST_BOOSTING, replace(trees.POOLED_BOOSTING, trees=2), Forest(trees=4)],
)
def test_recursive_forecast_matches_batch_scoring_of_extended_history(
    domicile_rows, settings
):
    keys = ["domicile", "month"]
    # Scale to non-integer values so that no feature lands on a split threshold, where rounding picks the branch.
    history_df = domicile_rows.selectExpr(
        *keys, *(f"{name} * 1.0123D AS {name}" for name in TARGETS)
    )
    models = fit_trees(domicile_rows, settings, features=FEATURES[::-1])
    forecast_df = forecast_with_models(
        models, history_df, ["domicile"], None, 3, causal=True
    ).drop("step")
    extended_df = build_feature_table(
        history_df.unionByName(forecast_df), ["domicile"], causal=True
    )
    scored_df = models.score(extended_df.join(forecast_df, keys, "semi"))
    clipped_exprs = (
        f"greatest(predicted_{target}, 0D) AS {target}" for target in TARGETS
    )
    assert_same_rows(forecast_df, scored_df.selectExpr(*keys, *clipped_exprs))


def test_feature_driving_synthetic_target_ranks_first(spark, domicile_rows):
    synthetic_df = domicile_rows.selectExpr("*", "if(trend > 30, 100, 0) AS planted")
    models = fit_trees(
        synthetic_df, FAST_BOOSTING, targets=["planted"], with_importances=True
    )
    assert (
        rank_feature_importances(spark, models).where("rank = 1").first().feature
        == "trend"
    )


def test_importances_are_weighted_by_per_tree_error_reduction(domicile_rows):
    settings = Boosting(trees=6, learning_rate=0.4, max_depth=2)
    models = fit_trees(
        domicile_rows, settings, targets=["frequency"], with_importances=True
    )
    model = models.models["frequency"]
    labelled_df = domicile_rows.select(
        array_to_vector(F.array(*FEATURES)).alias(trees.FEATURE_VECTOR_COL),
        (F.col("frequency") - model.offset).alias("label"),
    )
    errors = model.ensemble.evaluateEachIteration(labelled_df, "squared")
    error_reductions = -np.diff(
        [labelled_df.agg(F.var_pop("label")).first()[0], *errors]
    )
    feature_gains = error_reductions @ [
        tree.featureImportances.toArray() for tree in model.ensemble.trees
    ]
    np.testing.assert_allclose(
        model.importances, feature_gains / feature_gains.sum(), atol=1e-9
    )


@pytest.mark.parametrize("months", [1, 2, 20])
def test_constant_target_is_fitted_exactly(spark, tmp_path, months):
    claims = [
        make_claim(admit_date=month(index), amount="123456789.1")
        for index in range(months)
    ]
    data_dir = write_tables(tmp_path, claims=claims)
    output = str(tmp_path)
    fitted_df = boosted_forecasts.train_boosted_models(
        spark, data_dir, output=output, settings=FAST_BOOSTING
    )
    assert [row.fitted == row.actual for row in fitted_df.collect()] == [
        True
    ] * 3 * months
    importance_df = boosted_forecasts.feature_importance(spark, data_dir, output=output)
    assert {row.importance for row in importance_df.collect()} == {0}


def test_incomplete_model_versions_are_skipped(spark, domicile_rows, tmp_path):
    models = fit_trees(domicile_rows, FAST_BOOSTING, targets=["frequency"])
    (tmp_path / "000001" / "frequency").mkdir(parents=True)
    assert TreeModels.load(spark, str(tmp_path)) is None
    models.save(spark, str(tmp_path))
    (tmp_path / "000003" / "manifest").mkdir(parents=True)
    assert trees.get_latest_version_path(spark, str(tmp_path)).endswith("000002")


def compute_recent_means(df, key):
    history_pdf = (
        df.toPandas()
        .sort_values("month")
        .groupby(key)
        .filter(lambda group: len(group) >= 3)
    )
    return history_pdf.groupby(key).tail(12).groupby(key)[list(TARGETS)].mean()


def test_domicile_forecast_stays_near_recent_means(spark, sample_data, domicile_rows):
    forecast_pdf = boosted_forecasts.domicile_boosted_forecast(
        spark, sample_data
    ).toPandas()
    recent_means = compute_recent_means(domicile_rows, "domicile")
    predicted_means = forecast_pdf.groupby("domicile")[list(TARGETS)].mean()
    assert len(forecast_pdf) == 5 * len(recent_means)
    assert (forecast_pdf[list(TARGETS)] >= 0).all(axis=None)
    assert (predicted_means.sum() / recent_means.sum()).between(0.5, 2).all()
    assert predicted_means.frequency.corr(recent_means.frequency) > 0.9


def test_policy_forecast_trains_once_and_scores_from_saved_models(
    spark, tmp_path, monkeypatch
):
    data_dir = get_data_dir("sf0.001")
    output = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        boosted_forecasts.forecast_policies(spark, data_dir, output=output)
    job = boosted_forecasts.policy_forecast_from_saved_models
    first_forecast = job(spark, data_dir, output=output).toArrow()

    recent_means = compute_recent_means(
        series.gap_filled_series(spark, data_dir), "policy_id"
    ).frequency
    predicted_means = first_forecast.to_pandas().groupby("policy_id").frequency.mean()
    assert first_forecast.num_rows == 5 * len(recent_means)
    assert 0.5 < predicted_means.sum() / recent_means.sum() < 2
    assert predicted_means.rank().corr(recent_means.rank()) > 0.7

    monkeypatch.setattr(trees, "fit_trees", lambda *_: pytest.fail("trained again"))
    assert_same_rows(job(spark, data_dir, output=output), first_forecast)
    assert_same_rows(
        boosted_forecasts.forecast_policies(spark, data_dir, output=output),
        first_forecast,
    )


def test_portfolio_forecast_writes_forecast_and_reports_end_to_end(spark, tmp_path):
    def run(amount, **options):
        admit_dates = [
            f"28/{month(index).month}/{month(index).year}" for index in range(8)
        ]
        claims = [
            make_claim(admit_date=day, amount=amount)
            for day in [*admit_dates, "2024-01-28", None]
        ]
        data_dir = write_tables(tmp_path, claims=claims)
        return boosted_forecasts.portfolio_forecast(
            spark,
            data_dir,
            output=data_dir,
            date_format="d/M/yyyy",
            settings=FAST_BOOSTING,
            **options,
        )

    def read_report_rows(name):
        return spark.read.parquet(f"{tmp_path}/{name}").collect()

    assert [row.value for row in run(amount=100).collect()] == [1, 100, 100] * 5
    assert read_report_rows("summary") == [(10, 8, month(0), month(7), 8)]
    assert [row.raw_value for row in read_report_rows("unreadable_admissions")] == [
        "2024-01-28"
    ]
    assert [row.rank for row in read_report_rows("top_features")] == [1, 2, 3, 4, 5] * 3
    assert [row.kind for row in read_report_rows("outlook")] == ["actual"] * 6 + [
        "forecast"
    ] * 5

    run(amount=250)
    with pytest.raises(DataQualityError, match="admit_date.*2024-01-28"):
        run(amount=999, strict=True)
    assert (tmp_path / "forecast.csv").read_text().splitlines()[:4] == [
        "id,value",
        "2025_08_Claim_Frequency,1.00",
        "2025_08_Claim_Severity,250.00",
        "2025_08_Total_Claim,250.00",
    ]
