"""Jobs that validate the inputs before a run and explain the results after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtide.operators import development, movements, quality, reports
from claimtide.plans.portfolio import Portfolio


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the policy and claim row counts and the date range of the monthly series."""
    portfolio = Portfolio(spark, data_dir)
    return reports.summarise_dataset(portfolio.table("policies"), portfolio.claims)


def unreadable_dates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List each unparseable date string in the policies and claims, with its occurrence count.

    In ``strict`` mode, any unparseable date other than a payment date fails the job.
    """
    portfolio = Portfolio(spark, data_dir)
    unparseable_dates = quality.count_unparseable_policy_dates(
        portfolio.table("policies")
    ).unionByName(quality.count_unparseable_claim_dates(portfolio.table("claims")))
    if strict:
        quality.require_parseable_dates(unparseable_dates)
    return unparseable_dates


def claim_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per data quality issue that silently distorts the profile or monthly series."""
    portfolio = Portfolio(spark, data_dir)
    return quality.claim_quality_report(portfolio.claims, portfolio.table("policies"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claim counts and totals between the monthly series and the policy profile."""
    portfolio = Portfolio(spark, data_dir)
    return quality.reconcile_totals(portfolio.claims, portfolio.table("policies"))


def deduplicated_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly series deduplicated by claim id, to show the impact of duplicates."""
    return quality.deduplicated_monthly_series(Portfolio(spark, data_dir).claims)


def late_claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the development triangle of each month's claim count and amount by reporting lag."""
    return development.build_development_triangle(Portfolio(spark, data_dir).claims)


def completed_monthly_series(
    spark: SparkSession, data_dir: str, *, valuation: date | None = None
) -> DataFrame:
    """Estimate each month's ultimate claim count and amount, including claims not yet received.

    Reporting lag understates the most recent months. The difference from the known amount is the
    chain-ladder reserve for claims incurred but not reported (IBNR), as of the ``valuation`` month,
    which defaults to the month of the latest claim receipt.
    """
    return development.chain_ladder(Portfolio(spark, data_dir).claims, valuation)


def unpaid_claims_reserve(
    spark: SparkSession, data_dir: str, *, aged_months: int = 3
) -> DataFrame:
    """Roll forward each plan's reserve for reported but unpaid claims, and show its aged portion."""
    portfolio = Portfolio(spark, data_dir)
    return movements.compute_unpaid_reserve(
        portfolio.claims, portfolio.current_policies, aged_months
    )


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year cost change into volume, mix and price effects."""
    return movements.decompose_cost_change(Portfolio(spark, data_dir).claims)
