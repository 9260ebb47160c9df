"""Jobs that fit and apply linear models: fixed weights, ridge and exponential smoothing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.measures import clamped_log1p
from claimtide.models import linear
from claimtide.models.candidates import forecast_with_models
from claimtide.models.linear import LinearModels, RidgeProblem, fit_ridge
from claimtide.operators import smoothing
from claimtide.operators.features import build_feature_table
from claimtide.operators.forecasts import reconcile_forecasts
from claimtide.operators.reports import to_long_format
from claimtide.periods import FORECAST_START, HOLDOUT_START, HORIZON
from claimtide.plans.portfolio import DOMICILE_KEYS, POLICY_KEYS, Portfolio
from claimtide.schema import TARGETS
from claimtide.sources.exports import write_forecast_file
from claimtide.sources.tables import publish_table
from claimtide.workspace import run_in_parallel, materialize, resolve_output_dir

RIDGE_ALPHAS = (1, 10, 100, 1000, 10000)


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each policy-month with the stored linear weights, clipping predictions at zero."""
    portfolio = Portfolio(spark, data_dir)
    models = LinearModels.from_rules(portfolio.table("scorer_weights"))
    scored_df = models.score(build_feature_table(portfolio.policy_series, POLICY_KEYS))
    clipped_exprs = (
        f"greatest(predicted_{target}, 0D) AS predicted_{target}" for target in TARGETS
    )
    return scored_df.selectExpr(*POLICY_KEYS, "month", *clipped_exprs)


def recursive_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each policy recursively with the stored linear weights."""
    portfolio = Portfolio(spark, data_dir)
    models = LinearModels.from_rules(portfolio.table("scorer_weights"))
    return forecast_with_models(
        models, portfolio.policy_series, POLICY_KEYS, start, horizon
    )


def ridge_coefficients(
    spark: SparkSession, data_dir: str, *, output: str | None = None, alpha: float = 1.0
) -> DataFrame:
    """Fit a ridge model per target across all domiciles and return the standardised coefficients.

    The coefficients are saved to the ``ridge_models`` table with each feature's mean (``centre``)
    and standard deviation (``spread``). Load the table with `LinearModels.from_table`.
    """
    series = Portfolio(spark, data_dir).domicile_series
    models = fit_ridge(
        build_feature_table(series, DOMICILE_KEYS, causal=True), alpha
    ) or LinearModels({})
    models_df = publish_table(
        models.to_table(spark).coalesce(1),
        resolve_output_dir(spark, output),
        "ridge_models",
    )
    return models_df.select("target", "term", "coefficient")


def ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 1.0,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each domicile recursively with the pooled ridge models."""
    series = materialize(Portfolio(spark, data_dir).domicile_series)
    models = fit_ridge(build_feature_table(series, DOMICILE_KEYS, causal=True), alpha)
    return forecast_with_models(
        models, series, DOMICILE_KEYS, start, horizon, causal=True
    )


def log_ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    alpha: float = 1.0,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write the portfolio's ``forecast.csv`` by ridge regression on robustly scaled log values."""
    forecast = _log_ridge_forecast(spark, data_dir, alpha, start, horizon)
    return write_forecast_file(
        to_long_format(forecast), resolve_output_dir(spark, output)
    )


def reconciled_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 1.0,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Scale the domicile ridge forecasts to sum to the portfolio-level log-ridge forecast."""
    domicile_forecast, total_forecast = run_in_parallel(
        spark,
        lambda: ridge_forecast(
            spark, data_dir, alpha=alpha, start=start, horizon=horizon
        ),
        lambda: _log_ridge_forecast(spark, data_dir, alpha, start, horizon),
    )
    return reconcile_forecasts(domicile_forecast, total_forecast, DOMICILE_KEYS)


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    alphas: Sequence[int] = RIDGE_ALPHAS,
) -> DataFrame:
    """Select each target's ridge penalty by one-step-ahead error on a time-based holdout."""
    series = Portfolio(spark, data_dir).domicile_series
    features_df = materialize(build_feature_table(series, DOMICILE_KEYS, causal=True))
    is_training = F.col("month") < holdout_start
    return linear.compare_penalties(
        features_df.filter(is_training), features_df.filter(~is_training), alphas
    )


def exponential_smoothing(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = smoothing.DEFAULT_SMOOTHING_FACTOR,
) -> DataFrame:
    """Compute a flat forecast of the three targets per policy by simple exponential smoothing."""
    series = Portfolio(spark, data_dir).policy_series
    return smoothing.fit_exponential_smoothing(series, POLICY_KEYS, alpha)


def smoothing_factor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each policy's smoothing factor by one-step-ahead RMSE and forecast total amount."""
    series = Portfolio(spark, data_dir).policy_series
    return smoothing.select_best_alpha(series, POLICY_KEYS, "total_amount")


def _log_ridge_forecast(
    spark: SparkSession, data_dir: str, alpha: float, start: date, horizon: int
) -> DataFrame:
    log_targets = {target: clamped_log1p(target) for target in TARGETS}
    series = materialize(
        Portfolio(spark, data_dir).total_series.withColumns(log_targets)
    )
    features_df = build_feature_table(series, causal=True)
    problem, scaling = run_in_parallel(
        spark,
        lambda: RidgeProblem.of(features_df),
        lambda: linear.fit_robust_scaling(features_df),
    )
    models = problem and problem.solve(alpha, scaling)
    forecast = forecast_with_models(models, series, (), start, horizon, causal=True)
    return forecast.withColumns({target: F.expm1(target) for target in TARGETS})
