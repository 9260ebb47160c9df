"""Jobs that prepare raw policies and claims for analysis and modelling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators import policies, profiles, quality, transforms
from claimtide.operators.encoding import (
    POLICY_CATEGORIES,
    label_encode,
    fit_label_encoding,
)
from claimtide.periods import CURRENT_YEAR_START, FIRST_MODEL_YEAR, LAST_COMPLETE_YEAR
from claimtide.plans.portfolio import Portfolio
from claimtide.schema import CLAIM_DATE_COLUMNS, STAY_DATE_COLUMNS
from claimtide.sources.tables import publish_table
from claimtide.workspace import run_in_parallel, resolve_output_dir


def prepare_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse claims and add month, length of stay, care flags and diagnosis category columns.

    Unparseable admission and discharge dates are reported in the ``unreadable_dates`` table and
    fail the job in ``strict`` mode.
    """
    portfolio = Portfolio(spark, data_dir)
    date_errors = quality.count_unparseable_claim_dates(
        portfolio.table("claims"), STAY_DATE_COLUMNS
    )
    _report_invalid_dates(date_errors, resolve_output_dir(spark, output), strict)
    return portfolio.claims.selectExpr(
        "claim_id",
        "policy_id",
        *CLAIM_DATE_COLUMNS,
        "month",
        "year",
        "month_num",
        "length_of_stay",
        "is_cashless",
        "is_inpatient",
        "icd_category",
        "approved_amount",
        "hospital_cost",
    )


def policy_claim_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim statistics per policy id, including ids missing from the policies table."""
    return profiles.policy_claim_stats(Portfolio(spark, data_dir).claims)


def policy_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a risk profile per policy row: age, category codes, coverage and 12 claim metrics.

    Unparseable dates that the profile depends on are reported in the ``unreadable_dates`` table.
    In ``strict`` mode they fail the job before the ``policy_profile`` table is overwritten.
    """
    portfolio = Portfolio(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    date_errors = quality.count_unparseable_policy_dates(
        portfolio.table("policies")
    ).unionByName(
        quality.count_unparseable_claim_dates(
            portfolio.table("claims"), STAY_DATE_COLUMNS
        )
    )
    _, profile = run_in_parallel(
        spark,
        lambda: _report_invalid_dates(date_errors, output_dir, strict),
        lambda: profiles.policy_profile(portfolio.policies, portfolio.claims),
    )
    return publish_table(profile, output_dir, "policy_profile")


def enrich_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join current policy attributes to claims without dropping or duplicating any claim."""
    portfolio = Portfolio(spark, data_dir)
    claims = portfolio.claims.select(
        "claim_id", "policy_id", "month", "approved_amount"
    )
    policy_lookup = policies.build_policy_lookup(portfolio.current_policies)
    return policies.enrich_claims(claims, policy_lookup).selectExpr(
        *claims.columns,
        "has_policy",
        "plan_code",
        "gender",
        "domicile",
        "coverage",
        "age",
    )


def encode_new_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    new_from: date = CURRENT_YEAR_START,
) -> DataFrame:
    """Label-encode all policies with an encoding fitted on those effective before ``new_from``.

    The encoding is saved as the ``code_book`` table, so unseen domiciles and plans do not change
    existing codes.
    """
    policies_df = Portfolio(spark, data_dir).policies
    fitted_encoding = fit_label_encoding(
        policies_df.filter(F.col("effective_date") < new_from)
    )
    encoding = publish_table(
        fitted_encoding, resolve_output_dir(spark, output), "code_book"
    )
    return label_encode(policies_df.select("policy_id", *POLICY_CATEGORIES), encoding)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age band and demographic-by-plan interaction features for each policy row."""
    return policies.add_interaction_features(
        Portfolio(spark, data_dir).policies
    ).selectExpr(
        "policy_id",
        "age",
        "age_band",
        *policies.PLAN_CROSS_COLUMNS,
        *policies.AGE_INTERACTION_COLUMNS.values(),
    )


def amount_quantile_bins(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Assign each claim to a quantile bin by approved amount (deciles by default)."""
    amounts = (
        Portfolio(spark, data_dir).table("claims").select("claim_id", "approved_amount")
    )
    edges = transforms.compute_quantile_edges(amounts, "approved_amount", bins)
    return transforms.bin_continuous(amounts, "approved_amount", edges, "amount_bin")


def log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the right-skewed claim amounts, and inverse-transform the approved amount."""
    output_columns = {
        "approved_amount": "log_approved",
        "hospital_cost": "log_hospital_cost",
    }
    amounts = (
        Portfolio(spark, data_dir).table("claims").select("claim_id", *output_columns)
    )
    transformed_df = transforms.log_transform(amounts, output_columns)
    return transforms.invert_log_transform(
        transformed_df, {"log_approved": "restored_approved"}
    )


def robust_scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale amounts using the median and IQR of each care type, which are robust to outliers."""
    output_columns = {
        "approved_amount": "scaled_approved",
        "hospital_cost": "scaled_hospital_cost",
    }
    amounts = (
        Portfolio(spark, data_dir)
        .table("claims")
        .select("claim_id", "care_type", *output_columns)
    )
    return transforms.robust_scale(amounts, output_columns, ["care_type"])


def policy_year_table(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_MODEL_YEAR,
    last_year: int = LAST_COMPLETE_YEAR,
) -> DataFrame:
    """Build one modelling row per policy and year, with attributes, prior-year claims and targets."""
    return Portfolio(spark, data_dir).policy_years(first_year, last_year)


def _report_invalid_dates(
    date_errors: DataFrame, output_dir: str, strict: bool
) -> None:
    published_df = publish_table(date_errors, output_dir, "unreadable_dates")
    if strict:
        quality.require_parseable_dates(published_df)
