"""Build the portfolio forecast and publish its summary reports."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from claimtide.models.candidates import forecast_with_models
from claimtide.models.trees import (
    Boosting,
    TreeModels,
    rank_feature_importances,
    fit_trees,
)
from claimtide.operators.features import build_feature_table
from claimtide.operators.forecasts import build_timeline
from claimtide.operators.series import monthly_series, get_recent_history
from claimtide.periods import MIN_POINTS
from claimtide.schema import TARGETS
from claimtide.sources.tables import publish_table
from claimtide.workspace import run_in_parallel, materialize

PORTFOLIO_MODELS_DIR = "portfolio_models"
REPORT_HISTORY_MONTHS = 6
MAX_LOGGED_ROWS = 20

log = logging.getLogger(__name__)


def forecast_portfolio(
    claims: DataFrame,
    output_dir: str,
    start: date,
    horizon: int,
    settings: Boosting,
    saved_models: TreeModels | None = None,
) -> DataFrame:
    """Forecast the monthly series of prepared claims and publish ``top_features`` and ``outlook``.

    Unless ``saved_models`` is given, new models are fitted and saved under ``portfolio_models``.
    """
    spark = claims.sparkSession
    series = materialize(monthly_series(claims).select("month", *TARGETS))
    fitted_models = None
    if saved_models is None and series.count() >= MIN_POINTS:
        fitted_models = fit_trees(
            build_feature_table(series), settings, with_importances=True
        )
    top_features = (
        rank_feature_importances(spark, saved_models or fitted_models)
        .where("is_top")
        .drop("is_top")
    )
    forecast, *_ = run_in_parallel(
        spark,
        lambda: forecast_with_models(
            saved_models or fitted_models, series, (), start, horizon
        ),
        lambda: publish_report(
            top_features.orderBy("target", "rank"), output_dir, "top_features"
        ),
        lambda: fitted_models
        and fitted_models.save(spark, f"{output_dir}/{PORTFOLIO_MODELS_DIR}"),
    )
    outlook = build_timeline(
        get_recent_history(series, (), REPORT_HISTORY_MONTHS), forecast, ()
    )
    publish_report(
        outlook.drop("trend").orderBy("month", "kind"), output_dir, "outlook"
    )
    return forecast


def publish_report(report_df: DataFrame, output_dir: str, name: str) -> None:
    """Publish a small DataFrame as a single-file table and log it."""
    log_rows(name, publish_table(report_df.coalesce(1), output_dir, name))


def log_rows(title: str, df: DataFrame) -> None:
    """Log up to `MAX_LOGGED_ROWS` rows of a DataFrame."""
    if log.isEnabledFor(logging.INFO):
        preview = df.limit(MAX_LOGGED_ROWS).toPandas()
        log.info(
            "%s:\n%s",
            title,
            preview.to_string(index=False, float_format="{:,.2f}".format),
        )
