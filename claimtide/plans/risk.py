"""Jobs that predict claim-level and policy-level costs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.models import risk
from claimtide.models.risk import COUNT_HEADROOM, DEFAULT_ENCODING, HashEncoding
from claimtide.operators.policies import enrich_claims, build_policy_lookup
from claimtide.periods import CURRENT_YEAR_START, FIRST_MODEL_YEAR, LAST_COMPLETE_YEAR
from claimtide.plans.portfolio import Portfolio
from claimtide.workspace import materialize


def claim_amount_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = CURRENT_YEAR_START,
    encoding: HashEncoding = DEFAULT_ENCODING,
) -> DataFrame:
    """Predict holdout claims' approved amounts with a log-scale ridge model fit on earlier claims."""
    portfolio = Portfolio(spark, data_dir)
    policy_lookup = build_policy_lookup(portfolio.current_policies)
    train_df, test_df = (
        enrich_claims(
            period.claims.filter("month IS NOT NULL AND approved_amount > 0"),
            policy_lookup,
        )
        for period in (
            portfolio.between(before=holdout_start),
            portfolio.between(holdout_start),
        )
    )
    predictions = risk.predict_claim_amounts(train_df, test_df, encoding)
    return predictions.select(
        "claim_id", "policy_id", "approved_amount", "predicted_log", "predicted_amount"
    )


def frequency_severity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_MODEL_YEAR,
    year: int = LAST_COMPLETE_YEAR,
    encoding: HashEncoding = DEFAULT_ENCODING,
    count_headroom: float = COUNT_HEADROOM,
) -> DataFrame:
    """Predict each policy's cost in ``year`` as predicted frequency times predicted severity.

    Predicted counts are capped at ``count_headroom`` times the highest observed yearly count. Pass
    ``inf`` to disable the cap.
    """
    train_df, test_df = _train_test_split_by_year(
        Portfolio(spark, data_dir), first_year, year
    )
    predictions = risk.predict_yearly_cost(train_df, test_df, encoding, count_headroom)
    return predictions.select(
        "policy_id",
        "claim_count",
        "total_amount",
        "predicted_frequency",
        "predicted_severity",
        "predicted_total",
    )


def high_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_MODEL_YEAR,
    year: int = LAST_COMPLETE_YEAR,
    encoding: HashEncoding = DEFAULT_ENCODING,
) -> DataFrame:
    """Score how likely each policy is to be in the top cost decile in ``year``."""
    train_df, test_df = _train_test_split_by_year(
        Portfolio(spark, data_dir), first_year, year
    )
    predictions = risk.predict_high_cost(train_df, test_df, encoding)
    return predictions.select("policy_id", "is_high_cost", "risk_score")


def _train_test_split_by_year(
    portfolio: Portfolio, first_year: int, year: int
) -> tuple[DataFrame, DataFrame]:
    """Split policy-years into a training set (before ``year``) and a test set (``year``)."""
    policy_years = materialize(portfolio.policy_years(first_year, year))
    return policy_years.filter(F.col("year") < year), policy_years.filter(
        F.col("year") == year
    )
