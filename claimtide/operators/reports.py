"""Format forecasts and run statistics for reports and downstream exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.measures import to_hundredths, sum_or_zero, round_to_hundredths
from claimtide.operators.forecasts import floor_forecasts

# Label used for each target in exported ids, in export order.
EXPORT_LABELS = {
    "frequency": "Claim_Frequency",
    "severity": "Claim_Severity",
    "total_amount": "Total_Claim",
}


def to_long_format(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """An ``(id, value)`` row per month and target, such as ``2025_08_Total_Claim``.

    Values are floored at 0 and have two decimals. Ids sort by month and then by target.
    """
    labelled_columns = [
        F.col(target).alias(label) for target, label in EXPORT_LABELS.items()
    ]
    prefixed_df = floor_forecasts(forecasts).withColumn(
        "prefix", F.date_format("month", "yyyy_MM_")
    )
    return prefixed_df.unpivot(
        [*keys, "prefix"], labelled_columns, "label", "value"
    ).select(
        *keys,
        F.concat("prefix", "label").alias("id"),
        round_to_hundredths(F.col("value")).alias("value"),
    )


def summarise_forecasts(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate forecasts by group and month, formatted as strings with thousands separators.

    Only rows with both a frequency and a total amount are included. Values are summed as integer
    hundredths, so the summary exactly matches the sum of the exported values.
    """
    is_valid = F.expr("frequency IS NOT NULL AND total_amount IS NOT NULL")
    sum_exprs = [
        sum_or_zero(
            F.when(is_valid, to_hundredths(F.col(target)).cast("decimal(32,0)"))
        )
        .cast("decimal(32,0)")
        .alias(target)
        for target in ("frequency", "total_amount")
    ]
    totals_df = (
        floor_forecasts(forecasts)
        .groupBy(*keys, "month")
        .agg(F.count_if(is_valid).alias("policy_count"), *sum_exprs)
        .withColumn(
            "severity", F.expr(_divide_half_even("total_amount * 100", "frequency"))
        )
    )
    return totals_df.selectExpr(
        *keys,
        "date_format(month, 'yyyy-MM') AS month_label",
        "policy_count",
        *(
            f"format_number({target} * 0.01BD, 2) AS {target}_text"
            for target in EXPORT_LABELS
        ),
    )


def summarise_dataset(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return a single row with the policy register's row count and `summarise_claims` columns."""
    policy_row_count = policies.selectExpr("count(*)").scalar()
    return summarise_claims(claims).select(policy_row_count.alias("policy_rows"), "*")


def summarise_claims(claims: DataFrame) -> DataFrame:
    """Return a single row with the row counts and month range of the prepared claims."""
    monthly_counts_df = claims.groupBy("month").agg(F.count("*").alias("claims"))
    return monthly_counts_df.selectExpr(
        "coalesce(sum(claims), 0) AS claim_rows",
        "coalesce(sum(claims) FILTER (WHERE month IS NOT NULL), 0) AS dated_claim_rows",
        "min(month) AS first_month",
        "max(month) AS last_month",
        "count(month) AS months",
    )


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides integer decimals with half-even rounding, or 0 for a zero divisor.

    Plain decimal division would first round the quotient to six places, creating false ties.
    """
    remainder = f"(({numerator}) % {denominator})"
    quotient = f"CAST(({numerator} - {remainder}) / {denominator} AS decimal(34,0))"
    should_round_up = f"2 * {remainder} + {quotient} % 2 > {denominator}"
    return f"if({denominator} = 0, 0, {quotient} + if({should_round_up}, 1, 0))"
