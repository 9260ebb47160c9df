"""Jobs that aggregate claims into monthly time series."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.dates import calendar_parts
from claimtide.operators import series
from claimtide.periods import HORIZON
from claimtide.plans.portfolio import DOMICILE_KEYS, POLICY_KEYS, Portfolio
from claimtide.sources.tables import publish_table
from claimtide.workspace import resolve_output_dir


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all claims into monthly frequency, severity, totals and distinct policy counts."""
    monthly_df = series.monthly_series(Portfolio(spark, data_dir).claims)
    measures = [*series.ADDITIVE_MEASURES, "unique_policies", "severity"]
    with_calendar_df = monthly_df.withColumns(calendar_parts())
    return with_calendar_df.selectExpr("month", "year", "month_num", *measures).orderBy(
        "month"
    )


def policy_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series for every policy id that has claims."""
    claims = Portfolio(spark, data_dir).claims
    return series.monthly_series(claims, POLICY_KEYS).drop("unique_policies")


def segment_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series for every combination of domicile and plan."""
    portfolio = Portfolio(spark, data_dir)
    segment_keys = ("domicile", "plan_code")
    return series.build_segment_series(
        portfolio.claims, portfolio.current_policies, segment_keys
    )


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in each policy's series so that lags correspond to calendar months."""
    return Portfolio(spark, data_dir).filled_policy_series


def recent_history(spark: SparkSession, data_dir: str, *, points: int = 6) -> DataFrame:
    """Return each domicile's latest observed months, for comparison with a forecast."""
    return series.get_recent_history(
        Portfolio(spark, data_dir).domicile_series, DOMICILE_KEYS, points
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    points: int = HORIZON
) -> DataFrame:
    """Hold out the last ``points`` observations of each policy's series.

    Splitting before feature engineering prevents leakage. The two sets are written to the
    partitions ``series/split=train`` and ``series/split=holdout``.
    """
    split_df = series.holdout_split(
        Portfolio(spark, data_dir).policy_series, POLICY_KEYS, points
    )
    return publish_table(
        split_df, resolve_output_dir(spark, output), "series", partition_by=["split"]
    )
