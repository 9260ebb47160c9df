"""Feature engineering jobs for historical and forecast months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators import features, recursion
from claimtide.operators.series import series_window
from claimtide.periods import FORECAST_START, HORIZON
from claimtide.plans.portfolio import DOMICILE_KEYS, POLICY_KEYS, Portfolio
from claimtide.schema import MONTHS_PER_YEAR, TARGETS


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each target lagged by 1, 2, 3, 6 and 12 observations to every policy's series."""
    return features.add_lag_features(
        Portfolio(spark, data_dir).policy_series, POLICY_KEYS
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's rolling mean and stddev over the previous 3, 6 and 12 observations."""
    series = Portfolio(spark, data_dir).policy_series
    return features.add_rolling_features(series, POLICY_KEYS).drop(*TARGETS)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domicile's frequency and severity growth relative to 12 observations earlier."""
    series = Portfolio(spark, data_dir).domicile_series.drop("total_amount")
    base_month = F.lag("month", MONTHS_PER_YEAR).over(series_window(DOMICILE_KEYS))
    indexed_df = features.add_trend_index(series, DOMICILE_KEYS).withColumn(
        "base_month", base_month
    )
    return features.add_yoy_growth(indexed_df, DOMICILE_KEYS)


def monthly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 calendar, lag, rolling and growth features for the portfolio-level series."""
    return features.build_feature_table(Portfolio(spark, data_dir).total_series)


def policy_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 training features for each policy's series."""
    return features.build_feature_table(
        Portfolio(spark, data_dir).policy_series, POLICY_KEYS
    )


def causal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 features per domicile without look-ahead, to avoid leakage in validation."""
    series = Portfolio(spark, data_dir).domicile_series
    return features.build_feature_table(series, DOMICILE_KEYS, causal=True)


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the policy-level training matrix, dropping warm-up rows instead of imputing them."""
    return features.get_complete_feature_rows(
        Portfolio(spark, data_dir).policy_series, POLICY_KEYS
    )


def future_calendar(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Generate the months that follow each policy's series, with calendar and trend features."""
    return recursion.build_future_calendar(
        Portfolio(spark, data_dir).policy_months, POLICY_KEYS, horizon
    )


def seed_features(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Build features for each policy's first forecast month using only its history."""
    return recursion.build_seed_features(
        Portfolio(spark, data_dir).policy_series, POLICY_KEYS, start
    )


def recursive_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    horizon: int = HORIZON
) -> DataFrame:
    """Build features for later forecast months from history and each forecaster's predictions."""
    portfolio = Portfolio(spark, data_dir)
    predictions = portfolio.table("outside_forecasts")
    return recursion.build_recursive_features(
        portfolio.policy_series, POLICY_KEYS, predictions, "forecaster", start, horizon
    )
