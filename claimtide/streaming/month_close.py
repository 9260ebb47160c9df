"""Streaming job that retrains the portfolio models at each month-end close."""

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.measures import claim_severity, sum_or_zero
from claimtide.models.candidates import forecast_with_models
from claimtide.models.trees import PORTFOLIO_BOOSTING, Boosting, fit_trees
from claimtide.operators.features import build_feature_table
from claimtide.periods import (
    GO_LIVE,
    HORIZON,
    MIN_POINTS,
    iter_month_starts,
    next_month,
)
from claimtide.sources.keyed_table import KeyedTable
from claimtide.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    RunningStream,
    start,
)
from claimtide.workspace import run_in_parallel, materialize

# Maximum number of months to train concurrently when one micro-batch closes several.
MAX_CONCURRENT_CLOSES = 4

FORECAST_VERSIONS_SCHEMA = (
    "closed_month date, training_months bigint, step bigint, month date, "
    "frequency double, severity double, total_amount double"
)


def stream_month_close_forecast(
    spark: SparkSession,
    claim_folder: str,
    *,
    output: str,
    go_live: date = GO_LIVE,
    grace_days: int = 14,
    horizon: int = HORIZON,
    settings: Boosting = PORTFOLIO_BOOSTING,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Retrain the boosted models when a month closes, and add a version to ``forecast_versions``.

    A month closes ``grace_days`` after it ends; the first claim received after that cutoff triggers
    the close. Every closed month from ``go_live`` onward gets a version, provided at least three
    months have claims; earlier months are only used as training data. The portfolio models are
    trained on claims received before the cutoff and admitted up to that month, and forecast the
    following months.

    As long as files arrive in order of receipt, versions do not depend on batch boundaries. Each
    version is identified by its ``closed_month`` and is immutable; late-arriving claims are
    included in the next version.
    """
    totals_table = KeyedTable(spark, f"{output}/running_books", ["month", "booked_in"])
    versions_table = KeyedTable(
        spark,
        f"{output}/forecast_versions",
        ["closed_month", "step"],
        FORECAST_VERSIONS_SCHEMA,
    )
    booked_in = F.trunc(F.col("received_at").cast("date") - grace_days, "month").alias(
        "booked_in"
    )
    grouped_claims = pace.claims(spark, claim_folder).groupBy("month", booked_in)
    running_totals_df = grouped_claims.agg(
        F.count("claim_id").alias("claims"),
        sum_or_zero("approved_amount").alias("amount"),
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(batch_df, batch_id)
        snapshot_df = totals_table.read(batch_id)
        (open_month,) = snapshot_df.selectExpr("max(booked_in)").first()
        last_published = versions_table.last_commit() or 0
        closed_months = iter_month_starts(go_live, before=open_month or date.min)
        for pending_months in batched(
            (m for m in closed_months if _to_yyyymm(m) > last_published),
            MAX_CONCURRENT_CLOSES,
        ):
            tasks = (
                partial(_build_forecast_version, snapshot_df, month, horizon, settings)
                for month in pending_months
            )
            for month, version_df in zip(
                pending_months, run_in_parallel(spark, *tasks), strict=True
            ):
                versions_table.upsert(version_df, _to_yyyymm(month))

    return RunningStream(
        start(running_totals_df, commit_batch, totals_table, pace), versions_table.read
    )


def _to_yyyymm(month: date) -> int:
    return 100 * month.year + month.month


def _build_forecast_version(
    books: DataFrame, closed: date, horizon: int, settings: Boosting
) -> DataFrame:
    """Build a point-in-time forecast from the totals in ``books`` as of the month ``closed``."""
    booked_df = books.filter(
        (F.col("month") <= closed) & (F.col("booked_in") <= closed)
    )
    totals_df = booked_df.groupBy("month").agg(
        F.expr("sum(claims) AS frequency"),
        F.expr("double(sum(amount)) AS total_amount"),
    )
    history_df = materialize(totals_df.withColumn("severity", claim_severity()))
    num_months = history_df.count()
    models = (
        fit_trees(build_feature_table(history_df), settings)
        if num_months >= MIN_POINTS
        else None
    )
    forecast_df = forecast_with_models(
        models, history_df, (), next_month(closed), horizon
    )
    metadata_exprs = (
        f"DATE '{closed}' AS closed_month",
        f"{num_months}L AS training_months",
    )
    return forecast_df.selectExpr(*metadata_exprs, "*")
