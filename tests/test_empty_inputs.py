"""Model jobs return an empty result instead of failing when there is no training data."""

import pytest

from claimtide.plans import (
    backtests,
    boosted_forecasts,
    exploration,
    linear_forecasts,
    risk,
)


@pytest.mark.parametrize(
    "job",
    [
        backtests.best_model_forecast,
        backtests.boosting_size_search,
        backtests.model_backtest,
        backtests.portfolio_backtest,
        backtests.published_forecast_accuracy,
        backtests.random_forest_holdout,
        boosted_forecasts.domicile_boosted_forecast,
        boosted_forecasts.feature_importance,
        boosted_forecasts.policy_forecast_from_saved_models,
        boosted_forecasts.portfolio_forecast,
        boosted_forecasts.train_boosted_models,
        exploration.approx_amount_quantiles,
        exploration.approx_claimants,
        exploration.approx_frequent_claimants,
        linear_forecasts.log_ridge_forecast,
        linear_forecasts.reconciled_forecast,
        linear_forecasts.ridge_coefficients,
        linear_forecasts.ridge_forecast,
        linear_forecasts.ridge_penalty_search,
        risk.claim_amount_model,
        risk.frequency_severity_model,
        risk.high_risk_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
