"""Jobs that ingest delivered CSV files, including the end-to-end forecast pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtide.models.trees import PORTFOLIO_BOOSTING, Boosting
from claimtide.operators.claims import resolve_claim_date_format, prepare_claims
from claimtide.operators.policies import prepare_policies
from claimtide.operators.profiles import policy_profile
from claimtide.operators.reports import summarise_dataset, to_long_format
from claimtide.periods import FORECAST_START, HORIZON
from claimtide.plans.publishing import forecast_portfolio, publish_report
from claimtide.sources.deliveries import claim_layout, load_files, policy_layout
from claimtide.sources.exports import write_forecast_file
from claimtide.sources.tables import publish_table
from claimtide.workspace import run_in_parallel, resolve_output_dir


def load_policy_files(
    spark: SparkSession,
    policy_files: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load policy CSV files into the ``policies`` table and return the accepted records.

    Rejected records are stored in the table with a rejection reason, or fail the job in ``strict``
    mode.
    """
    output_dir = resolve_output_dir(spark, output)
    return load_files(spark, policy_files, policy_layout(), output_dir, strict).accepted


def load_claim_files(
    spark: SparkSession,
    claim_files: str,
    *,
    output: str | None = None,
    strict: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Load claim CSV files into the ``claims`` table and return the accepted records.

    Rejected records are stored in the table with a rejection reason, or fail the job in ``strict``
    mode. An unparseable payment date becomes null and does not reject the record. Dates must be in
    ISO format or match ``date_format``.
    """
    layout = claim_layout(resolve_claim_date_format(spark, date_format))
    return load_files(
        spark, claim_files, layout, resolve_output_dir(spark, output), strict
    ).accepted


def forecast_from_files(
    spark: SparkSession,
    policy_files: str,
    claim_files: str,
    *,
    output: str | None = None,
    strict: bool = False,
    date_format: str | None = None,
    start: date = FORECAST_START,
    horizon: int = HORIZON,
    settings: Boosting = PORTFOLIO_BOOSTING,
) -> DataFrame:
    """Go from delivered files to ``forecast.csv``, the portfolio's boosted monthly forecast.

    Also publishes the loaded tables, the models, ``policy_profile``, and three logged reports:
    ``summary``, ``top_features`` and ``outlook`` (the forecast after the last observed months).
    """
    output_dir = resolve_output_dir(spark, output)
    policies, claims = run_in_parallel(
        spark,
        lambda: load_policy_files(
            spark, policy_files, output=output_dir, strict=strict
        ),
        lambda: load_claim_files(
            spark,
            claim_files,
            output=output_dir,
            strict=strict,
            date_format=date_format,
        ),
    )
    policies, claims = prepare_policies(policies), prepare_claims(claims)
    *_, forecast = run_in_parallel(
        spark,
        lambda: publish_report(
            summarise_dataset(policies, claims), output_dir, "summary"
        ),
        lambda: publish_table(
            policy_profile(policies, claims), output_dir, "policy_profile"
        ),
        lambda: forecast_portfolio(claims, output_dir, start, horizon, settings),
    )
    return write_forecast_file(to_long_format(forecast), output_dir)
