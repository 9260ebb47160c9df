"""Candidate forecast models and backtest-based model selection."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.models.linear import LinearModels, fit_ridge
from claimtide.models.trees import (
    POOLED_BOOSTING,
    POOLED_FOREST,
    Boosting,
    TreeModels,
    fit_trees,
)
from claimtide.operators.evaluation import (
    unpivot_targets,
    compute_error_metrics,
    join_actuals,
)
from claimtide.operators.features import build_feature_table
from claimtide.operators.forecasts import blend_forecasts
from claimtide.operators.ranking import top_n_per_group
from claimtide.operators.recursion import recursive_forecast, stepwise_forecast
from claimtide.operators.smoothing import forecast_with_smoothing
from claimtide.periods import HORIZON
from claimtide.schema import TARGETS
from claimtide.workspace import run_in_parallel, materialize

FittedModels = LinearModels | TreeModels

CANDIDATE_MODELS = ("ridge", "boosting", "forest", "smoothing", "blend")


def score_with_models(models: FittedModels | None, rows: DataFrame) -> DataFrame:
    """Add predictions to the feature rows. The result is empty if ``models`` is None."""
    if models is None:
        return rows.limit(0).withColumns(
            {f"predicted_{name}": F.lit(0.0) for name in TARGETS}
        )
    return models.score(rows)


def forecast_with_models(
    models: FittedModels | None,
    series_df: DataFrame,
    keys: Sequence[str],
    start: date | None,
    horizon: int = HORIZON,
    causal: bool = False,
) -> DataFrame:
    """Forecast recursively with fitted models. The result is empty if ``models`` is None."""
    if models is None:
        target_exprs = (f"0D AS {target}" for target in TARGETS)
        return series_df.limit(0).selectExpr(
            *keys, "0L AS step", "month", *target_exprs
        )
    if isinstance(models, TreeModels):
        return stepwise_forecast(series_df, keys, models.score, start, horizon, causal)
    return recursive_forecast(
        series_df, keys, models.predictor(), start, horizon, causal
    )


def forecast_with_candidates(
    history_df: DataFrame,
    keys: Sequence[str],
    start: date,
    horizon: int = HORIZON,
    names: Collection[str] = CANDIDATE_MODELS,
    boosting: Boosting = POOLED_BOOSTING,
) -> DataFrame:
    """Fit the named candidates on causal features of ``history_df`` and forecast per ``model``.

    Each model feeds back only its own predictions. The blend is the unweighted mean of the other four.
    """
    features_df = materialize(build_feature_table(history_df, keys, causal=True))
    trainers = {
        "ridge": fit_ridge,
        "boosting": partial(fit_trees, settings=boosting),
        "forest": partial(fit_trees, settings=POOLED_FOREST),
    }

    def run_forecast(name: str) -> DataFrame:
        if name == "smoothing":
            df = forecast_with_smoothing(history_df, keys, start, horizon)
        else:
            df = forecast_with_models(
                trainers[name](features_df), history_df, keys, start, horizon, True
            )
        return materialize(
            df.selectExpr(f"'{name}' AS model", *keys, "month", *TARGETS)
        )

    required_models = [
        "smoothing",
        *(name for name in trainers if name in names or "blend" in names),
    ]
    model_dfs = run_in_parallel(
        history_df.sparkSession,
        *(partial(run_forecast, name) for name in required_models),
    )
    forecasts_df = reduce(DataFrame.unionByName, model_dfs)
    blend_df = blend_forecasts(forecasts_df, keys, "model").withColumn(
        "model", F.lit("blend")
    )
    return forecasts_df.unionByName(blend_df.drop("forecasters")).filter(
        F.col("model").isin(*names)
    )


def backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    start: date,
    horizon: int = HORIZON,
    boosting: Boosting = POOLED_BOOSTING,
) -> DataFrame:
    """Train every candidate on the months before ``start`` and join its forecasts to the actuals."""
    history_df = series_df.filter(F.col("month") < start)
    forecasts_df = forecast_with_candidates(
        history_df, keys, start, horizon, boosting=boosting
    )
    return unpivot_targets(
        join_actuals(forecasts_df, series_df, keys), ["model", *keys, "month"]
    )


def select_best_models(backtest_df: DataFrame) -> DataFrame:
    """Return the ``model`` with the lowest ``backtest_rmse`` per target, breaking ties by name."""
    metrics_df = compute_error_metrics(backtest_df, ["model", "target"])
    best_df = top_n_per_group(metrics_df, ["target"], ["rmse", "model"], 1)
    return best_df.selectExpr("target", "model", "rmse AS backtest_rmse")
