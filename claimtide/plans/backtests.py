"""Jobs that evaluate forecast models on holdout months and forecast with the best models."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.models import candidates
from claimtide.models.trees import (
    POOLED_BOOSTING,
    POOLED_FOREST,
    PORTFOLIO_BOOSTING,
    Boosting,
    Forest,
    compare_ensemble_sizes,
    fit_trees,
)
from claimtide.operators.evaluation import (
    unpivot_targets,
    compute_error_metrics,
    evaluate_naive_forecasts,
    join_actuals,
)
from claimtide.operators.features import build_feature_table
from claimtide.periods import FORECAST_START, HOLDOUT_START, HORIZON, MIN_POINTS
from claimtide.plans.portfolio import DOMICILE_KEYS, POLICY_KEYS, Portfolio
from claimtide.schema import TARGETS
from claimtide.sources.tables import publish_table, create_local_table
from claimtide.workspace import materialize, resolve_output_dir

MAX_POOLED_BOOSTING = replace(POOLED_BOOSTING, trees=60)


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    settings: Forest = POOLED_FOREST,
) -> DataFrame:
    """Fit a random forest per target on the domiciles' training months and predict the holdout."""
    series = Portfolio(spark, data_dir).domicile_series
    features_df = materialize(build_feature_table(series, DOMICILE_KEYS, causal=True))
    is_training = F.col("month") < holdout_start
    models = fit_trees(features_df.filter(is_training), settings)
    predictions = candidates.score_with_models(models, features_df.filter(~is_training))
    return unpivot_targets(predictions, [*DOMICILE_KEYS, "month"])


def model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Backtest ridge, boosting, random forest, smoothing and their blend on every domicile.

    Publishes the ``backtest_errors`` table with RMSE, MAE and MAPE per model and target.
    """
    series = materialize(Portfolio(spark, data_dir).domicile_series)
    backtest_df = materialize(
        candidates.backtest(series, DOMICILE_KEYS, holdout_start, horizon)
    )
    metrics = compute_error_metrics(backtest_df, ["model", "target"])
    publish_table(metrics, resolve_output_dir(spark, output), "backtest_errors")
    return backtest_df


def portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    horizon: int = HORIZON,
    settings: Boosting = PORTFOLIO_BOOSTING,
) -> DataFrame:
    """Evaluate the five candidate models on the portfolio-level series by MAPE, RMSE and MAE.

    Boosting uses the portfolio ``settings``, but the same causal features as the other candidates.
    """
    series = materialize(Portfolio(spark, data_dir).total_series)
    backtest_df = candidates.backtest(series, (), holdout_start, horizon, settings)
    return compute_error_metrics(backtest_df, ["model", "target"])


def published_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    horizon: int = HORIZON,
    settings: Boosting = PORTFOLIO_BOOSTING,
) -> DataFrame:
    """Run the very model that writes ``forecast.csv`` from ``holdout_start``, and score it.

    Each month's row repeats its target's MAPE, RMSE and MAE.
    """
    series = materialize(Portfolio(spark, data_dir).total_series)
    history = series.filter(F.col("month") < holdout_start)
    models = (
        fit_trees(build_feature_table(history), settings)
        if history.count() >= MIN_POINTS
        else None
    )
    forecast = candidates.forecast_with_models(
        models, history, (), holdout_start, horizon
    )
    backtest_df = unpivot_targets(join_actuals(forecast, series, ()), ["month"])
    metrics = compute_error_metrics(backtest_df, ["target"]).select(
        "target", "mape", "rmse", "mae"
    )
    return backtest_df.join(metrics, "target")


def boosting_size_search(
    spark: SparkSession,
    data_dir: str,
    *,
    by_policy: bool = False,
    holdout_start: date = HOLDOUT_START,
    depths: Sequence[int] = (2, 4, 6),
    settings: Boosting = MAX_POOLED_BOOSTING,
) -> DataFrame:
    """Tune the pooled model's tree depth and tree count by one-step-ahead holdout error.

    Uses the per-policy series if ``by_policy`` is set, otherwise the per-domicile series.
    """
    portfolio = Portfolio(spark, data_dir)
    keys = POLICY_KEYS if by_policy else DOMICILE_KEYS
    series = portfolio.filled_policy_series if by_policy else portfolio.domicile_series
    features_df = materialize(build_feature_table(series, keys, causal=True))
    is_training = F.col("month") < holdout_start
    return compare_ensemble_sizes(
        features_df.filter(is_training),
        features_df.filter(~is_training),
        settings,
        depths,
        keys,
    )


def best_model_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Publish ``best_forecast`` using each target's best backtest model, refitted on all months."""
    series = materialize(Portfolio(spark, data_dir).domicile_series)
    backtest_df = candidates.backtest(series, DOMICILE_KEYS, holdout_start, horizon)
    best_models = candidates.select_best_models(backtest_df).collect()
    model_names = {row.model for row in best_models}
    forecasts = candidates.forecast_with_candidates(
        series, DOMICILE_KEYS, start, horizon, model_names
    )
    best_models_df = create_local_table(
        spark, best_models, "target string, model string, backtest_rmse double"
    )
    forecast = (
        forecasts.unpivot(
            ["model", *DOMICILE_KEYS, "month"], list(TARGETS), "target", "predicted"
        )
        .join(F.broadcast(best_models_df), ["target", "model"])
        .select(
            *DOMICILE_KEYS, "month", "target", "model", "backtest_rmse", "predicted"
        )
    )
    return publish_table(forecast, resolve_output_dir(spark, output), "best_forecast")


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Compute baseline errors with a rolling-origin backtest of three naive forecasts on all policies."""
    filled_series = Portfolio(spark, data_dir).filled_policy_series
    return evaluate_naive_forecasts(filled_series, POLICY_KEYS, "total_amount", horizon)
