"""Jobs that train gradient-boosted trees and forecast with them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.models import trees
from claimtide.models.candidates import forecast_with_models, score_with_models
from claimtide.models.trees import (
    POOLED_BOOSTING,
    PORTFOLIO_BOOSTING,
    Boosting,
    TreeModels,
)
from claimtide.operators.claims import prepare_claims
from claimtide.operators.evaluation import unpivot_targets
from claimtide.operators.features import build_feature_table
from claimtide.operators.quality import (
    require_parseable_dates,
    count_unparseable_claim_dates,
)
from claimtide.operators.reports import summarise_claims, to_long_format
from claimtide.periods import CURRENT_YEAR_START, FORECAST_START, HORIZON
from claimtide.plans.portfolio import DOMICILE_KEYS, POLICY_KEYS, Portfolio
from claimtide.plans.publishing import (
    PORTFOLIO_MODELS_DIR,
    forecast_portfolio,
    log_rows,
    publish_report,
)
from claimtide.sources.exports import write_forecast_file
from claimtide.sources.tables import publish_table, create_local_table
from claimtide.workspace import run_in_parallel, materialize, resolve_output_dir

POLICY_MODELS_DIR = "policy_models"


def train_boosted_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Boosting = PORTFOLIO_BOOSTING,
) -> DataFrame:
    """Fit a boosted model for each portfolio target and return the actual and fitted values.

    The models are saved with their feature order under ``portfolio_models``.
    """
    features_df = materialize(
        build_feature_table(Portfolio(spark, data_dir).total_series)
    )
    models = trees.fit_trees(features_df, settings, with_importances=True)
    if models:
        models.save(
            spark, f"{resolve_output_dir(spark, output)}/{PORTFOLIO_MODELS_DIR}"
        )
    predictions = unpivot_targets(score_with_models(models, features_df), ["month"])
    return predictions.selectExpr("target", "month", "actual", "predicted AS fitted")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Boosting = PORTFOLIO_BOOSTING,
) -> DataFrame:
    """Rank the portfolio models' features by importance and flag the top five per target.

    Loads the models that `train_boosted_models` saved in ``output``, or fits them if none exist.
    """
    models = (
        TreeModels.load(spark, f"{output}/{PORTFOLIO_MODELS_DIR}") if output else None
    )
    if models is None:
        features_df = build_feature_table(Portfolio(spark, data_dir).total_series)
        models = trees.fit_trees(features_df, settings, with_importances=True)
    return trees.rank_feature_importances(spark, models)


def portfolio_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
    date_format: str | None = None,
    reuse_models: bool = False,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
    settings: Boosting = PORTFOLIO_BOOSTING,
) -> DataFrame:
    """Write ``forecast.csv``, the portfolio's boosted forecast, from the stored claims.

    Also publishes the models and four logged reports: ``unreadable_admissions``, any of which stops
    a ``strict`` run, ``summary``, ``top_features`` and ``outlook`` (the forecast after the last
    observed months). With ``reuse_models``, models already saved in ``output`` are not refitted.
    """
    output_dir = resolve_output_dir(spark, output)
    raw_claims = Portfolio(spark, data_dir).table("claims")
    unparseable_dates = count_unparseable_claim_dates(
        raw_claims, ["admit_date"], date_format
    )
    unparseable_dates = publish_table(
        unparseable_dates, output_dir, "unreadable_admissions"
    )
    if strict:
        require_parseable_dates(unparseable_dates)
    log_rows("unreadable_admissions", unparseable_dates.orderBy(F.desc("occurrences")))

    claims = prepare_claims(raw_claims, date_format)
    saved_models = (
        TreeModels.load(spark, f"{output_dir}/{PORTFOLIO_MODELS_DIR}")
        if reuse_models
        else None
    )
    _, forecast = run_in_parallel(
        spark,
        lambda: publish_report(summarise_claims(claims), output_dir, "summary"),
        lambda: forecast_portfolio(
            claims, output_dir, start, horizon, settings, saved_models
        ),
    )
    return write_forecast_file(to_long_format(forecast), output_dir)


def domicile_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
    settings: Boosting = POOLED_BOOSTING,
) -> DataFrame:
    """Forecast all domiciles with one boosted model per target and publish ``domicile_forecast``."""
    series = materialize(Portfolio(spark, data_dir).domicile_series)
    models = trees.fit_trees(build_feature_table(series, DOMICILE_KEYS), settings)
    forecast = forecast_with_models(models, series, DOMICILE_KEYS, start, horizon)
    return publish_table(
        forecast, resolve_output_dir(spark, output), "domicile_forecast"
    )


def train_policy_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    before: date = CURRENT_YEAR_START,
    settings: Boosting = POOLED_BOOSTING,
) -> DataFrame:
    """Fit and save ``policy_models``, and return each model's tree and node counts.

    Training uses all policies' months earlier than ``before``.
    """
    filled_series = Portfolio(spark, data_dir).filled_policy_series
    models = _train_policy_models(filled_series, output, before, settings)
    model_sizes = [
        (target, model.ensemble.getNumTrees, model.ensemble.totalNumNodes)
        for target, model in (models.models.items() if models else ())
    ]
    return create_local_table(spark, model_sizes, "target string, trees int, nodes int")


def forecast_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Publish ``policy_forecast`` from the models saved in ``output``, without training."""
    models = TreeModels.load(spark, f"{output}/{POLICY_MODELS_DIR}")
    if models is None:
        raise FileNotFoundError(f"No policy models have been saved in {output}")
    filled_series = Portfolio(spark, data_dir).filled_policy_series
    return _publish_policy_forecast(filled_series, models, output, start, horizon)


def policy_forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    before: date = CURRENT_YEAR_START,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
    settings: Boosting = POOLED_BOOSTING,
) -> DataFrame:
    """Forecast every policy from saved models, training them first only if ``output`` has none."""
    output_dir = resolve_output_dir(spark, output)
    filled_series = Portfolio(spark, data_dir).filled_policy_series
    if (
        trees.get_latest_version_path(spark, f"{output_dir}/{POLICY_MODELS_DIR}")
        is None
    ):
        _train_policy_models(filled_series, output_dir, before, settings)
    models = TreeModels.load(spark, f"{output_dir}/{POLICY_MODELS_DIR}")
    return _publish_policy_forecast(filled_series, models, output_dir, start, horizon)


def _train_policy_models(
    filled_series: DataFrame, output_dir: str, before: date, settings: Boosting
) -> TreeModels | None:
    features_df = build_feature_table(
        filled_series.filter(F.col("month") < before), POLICY_KEYS, causal=True
    )
    models = trees.fit_trees(features_df, settings, keys=POLICY_KEYS)
    if models:
        models.save(filled_series.sparkSession, f"{output_dir}/{POLICY_MODELS_DIR}")
    return models


def _publish_policy_forecast(
    filled_series: DataFrame,
    models: TreeModels | None,
    output_dir: str,
    start: date,
    horizon: int,
) -> DataFrame:
    forecast = forecast_with_models(
        models, filled_series, POLICY_KEYS, start, horizon, causal=True
    )
    return publish_table(forecast, output_dir, "policy_forecast")
