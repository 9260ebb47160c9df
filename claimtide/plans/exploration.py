"""Exploratory analysis jobs for the portfolio's claim costs and their drivers."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.attributes import age_band
from claimtide.functions.measures import clamped_log1p
from claimtide.operators import exploration, profiles, sketches
from claimtide.operators.features import build_feature_table
from claimtide.operators.moments import compute_correlations
from claimtide.operators.policies import DEMOGRAPHICS
from claimtide.operators.series import monthly_series
from claimtide.plans.portfolio import POLICY_KEYS, Portfolio
from claimtide.schema import FEATURES, TARGETS


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the skewed distribution of approved amounts by care type."""
    claims = Portfolio(spark, data_dir).table("claims")
    return exploration.amount_distribution(claims, "approved_amount", ["care_type"])


def demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claims per policy and severity by gender, age band, domicile and plan."""
    policies = _get_policies_with_cost(Portfolio(spark, data_dir))
    return exploration.demographic_profile(policies, [*DEMOGRAPHICS, "plan_code"])


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal indices by calendar month and diagnosis category."""
    series = monthly_series(Portfolio(spark, data_dir).claims, ["icd_category"])
    return exploration.seasonal_profile(series, ["icd_category"])


def diagnosis_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's claim cost by diagnosis category."""
    return exploration.diagnosis_mix(Portfolio(spark, data_dir).claims)


def care_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay, approved cost share and payment delay by care type and settlement."""
    return exploration.care_profile(Portfolio(spark, data_dir).claims)


def claim_rate_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claims and cost per started policy by plan, to control for growth."""
    portfolio = Portfolio(spark, data_dir)
    return exploration.claim_rate_per_policy(
        portfolio.current_policies, portfolio.claims, "plan_code"
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative cost share by policy percentile, from highest cost to lowest."""
    claims = Portfolio(spark, data_dir).table("claims")
    return exploration.cost_concentration(profiles.aggregate_policy_totals(claims))


def high_risk_policies(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """List the policies with the highest total approved amount in each plan."""
    portfolio = Portfolio(spark, data_dir)
    return profiles.get_top_cost_policies(
        portfolio.current_policies, portfolio.table("claims"), count
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the 40 features and the targets over all policy-months."""
    features_df = build_feature_table(
        Portfolio(spark, data_dir).policy_series, POLICY_KEYS
    )
    return compute_correlations(features_df, [*TARGETS, *FEATURES])


def interaction_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log-cost variance explained by single attributes and by plan interactions."""
    policies = _get_policies_with_cost(Portfolio(spark, data_dir))
    terms = [
        *((attribute,) for attribute in (*DEMOGRAPHICS, "plan_code")),
        *((attribute, "plan_code") for attribute in DEMOGRAPHICS),
    ]
    labelled_df = policies.withColumn("log_cost", clamped_log1p("total_amount"))
    return exploration.explained_variance(labelled_df, "log_cost", terms)


def approx_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct policies with claims per month and trailing 12 months."""
    return sketches.approx_distinct_claimants(Portfolio(spark, data_dir).claims)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quartiles and tail quantiles of approved amounts in a single pass."""
    dated_claims = Portfolio(spark, data_dir).claims.filter("month IS NOT NULL")
    quantiles = exploration.REPORTED_QUANTILES
    return sketches.approx_quantiles(
        dated_claims, "approved_amount", quantiles, ["month"]
    )


def approx_frequent_claimants(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find policies with a large share of all claims (heavy hitters) in a single pass."""
    claims = Portfolio(spark, data_dir).table("claims")
    return sketches.approx_frequent_values(claims, "policy_id", min_share)


def _get_policies_with_cost(portfolio: Portfolio) -> DataFrame:
    policies = profiles.with_policy_totals(
        portfolio.current_policies, portfolio.table("claims")
    )
    return policies.withColumn("age_band", age_band())
