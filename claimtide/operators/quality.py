"""Detect data quality issues in the inputs and measure their impact on the results."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.errors import DataQualityError
from claimtide.functions.dates import (
    truncate_to_month,
    parse_compact_date,
    parse_timestamp,
)
from claimtide.functions.measures import claim_severity, safe_divide
from claimtide.operators.claims import resolve_claim_date_format
from claimtide.schema import CLAIM_DATE_COLUMNS, POLICY_DATE_COLUMNS, STAY_DATE_COLUMNS

# An unparseable payment date usually means "not paid yet", so it never fails a run.
STRICT_DATE_COLUMNS = (*POLICY_DATE_COLUMNS, *STAY_DATE_COLUMNS)


def count_unparseable_policy_dates(policies: DataFrame) -> DataFrame:
    """Count occurrences of each unparseable value in the raw policy register's date columns."""
    return _count_unparseable(
        policies, "policies", POLICY_DATE_COLUMNS, parse_compact_date
    )


def count_unparseable_claim_dates(
    claims: DataFrame,
    columns: Sequence[str] = CLAIM_DATE_COLUMNS,
    date_format: str | None = None,
) -> DataFrame:
    """Count occurrences of each unparseable value in the date columns of the raw claims."""
    date_format = resolve_claim_date_format(claims.sparkSession, date_format)
    return _count_unparseable(
        claims, "claims", columns, lambda name: parse_timestamp(name, date_format)
    )


def require_parseable_dates(parse_failures_df: DataFrame) -> None:
    """Raise `DataQualityError` for the most frequent parse failure in a strict column, if any."""
    top_failure = (
        parse_failures_df.filter("is_strict")
        .orderBy(F.desc("occurrences"), "raw_value")
        .first()
    )
    if top_failure:
        raise DataQualityError(
            f"{top_failure.table_name}.{top_failure.column_name} holds the unreadable date "
            f"{top_failure.raw_value!r} in {top_failure.occurrences} row(s)"
        )


def claim_quality_report(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Report the count, amount and share of claim rows that violate each of eight quality rules."""
    violation_flags = [
        F.expr("claim_id IS NULL AS no_claim_id"),
        F.expr("admit_date IS NULL AS undated"),
        F.expr("discharge_date < admit_date AS negative_stay"),
        F.expr("approved_amount IS NULL AS no_amount"),
    ]
    aggregations = [
        F.expr("count(*) AS claims"),
        F.expr("sum(approved_amount) AS amount"),
    ]
    by_policy_df = _with_register_row_count(
        claims.groupBy("policy_id", *violation_flags).agg(*aggregations), policies
    )
    duplicates_df = (
        claims.filter("claim_id IS NOT NULL")
        .groupBy("claim_id")
        .agg(*aggregations)
        .filter("claims > 1")
        .selectExpr("claims", "amount", "true AS repeated_claim_id")
    )
    rules = {
        "no_claim_id": "no_claim_id",
        "no_policy_id": "register_rows = 0 AND policy_id IS NULL",
        "repeated_claim_id": "repeated_claim_id",
        "unknown_policy": "register_rows = 0 AND policy_id IS NOT NULL",
        "repeated_policy": "register_rows > 1",
        "undated": "undated",
        "negative_stay": "negative_stay",
        "no_amount": "no_amount",
    }
    weights = {rule: f"int({condition})" for rule, condition in rules.items()}
    totals_df = _sum_weighted_items(
        by_policy_df.unionByName(duplicates_df, allowMissingColumns=True),
        {**weights, "all": "int(repeated_claim_id IS NULL)"},
    )
    row_share = F.coalesce(safe_divide("claims", "max(claims) OVER ()"), F.lit(0.0))
    return (
        totals_df.withColumn("row_share", row_share)
        .filter("item != 'all'")
        .selectExpr("item AS rule", "claims AS claim_rows", "total_amount", "row_share")
    )


def reconcile_totals(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Reconcile totals as monthly_series + undated - unmatched + multiplied = policy_profile."""
    by_policy_df = claims.groupBy(
        "policy_id", F.expr("admit_date IS NULL AS undated")
    ).agg(F.expr("count(claim_id) AS claims"), F.expr("sum(approved_amount) AS amount"))
    weights = {
        "monthly_series": "int(NOT undated)",
        "undated": "int(undated)",
        "unmatched": "int(register_rows = 0)",
        "multiplied": "greatest(register_rows - 1, 0)",
        "policy_profile": "register_rows",
    }
    totals_df = _sum_weighted_items(
        _with_register_row_count(by_policy_df, policies), weights
    )
    return totals_df.withColumnRenamed("claims", "claim_count")


def deduplicated_monthly_series(claims: DataFrame) -> DataFrame:
    """Build the monthly series from each claim id's last-received row, reporting dropped totals."""
    latest_record = F.expr(
        "max(struct(received_at, approved_amount, admit_date)) AS kept"
    )
    deduplicated_totals_df = (
        claims.filter("claim_id IS NOT NULL AND admit_date IS NOT NULL")
        .groupBy("claim_id")
        .agg(latest_record)
        .groupBy(truncate_to_month("kept.admit_date").alias("month"))
        .agg(
            F.expr("count(*) AS frequency"),
            F.expr("sum(kept.approved_amount) AS kept_amount"),
        )
    )
    raw_totals_df = claims.groupBy("month").agg(
        F.expr("count(month) AS dated_rows"),
        F.expr("count(claim_id) AS rows_with_id"),
        F.expr(
            "sum(approved_amount) FILTER (WHERE claim_id IS NOT NULL) AS amount_with_id"
        ),
        F.expr(
            "sum(approved_amount) FILTER (WHERE claim_id IS NULL) AS amount_without_id"
        ),
    )
    return (
        raw_totals_df.filter("dated_rows > 0")
        .join(deduplicated_totals_df, "month", "left")
        .fillna(0)
        .withColumn("total_amount", F.expr("double(kept_amount + amount_without_id)"))
        .withColumn("severity", claim_severity())
        .selectExpr(
            "month",
            "frequency",
            "severity",
            "total_amount",
            "rows_with_id - frequency AS dropped_rows",
            "double(amount_with_id - kept_amount) AS dropped_amount",
        )
    )


def _count_unparseable(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    parse: Callable[[str], Column],
) -> DataFrame:
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .filter(F.col("raw_value").isNotNull() & parse("raw_value").isNull())
        .groupBy(F.lit(table_name).alias("table_name"), "column_name", "raw_value")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("is_strict", F.col("column_name").isin(*STRICT_DATE_COLUMNS))
    )


def _with_register_row_count(by_policy_df: DataFrame, policies: DataFrame) -> DataFrame:
    register_counts_df = policies.groupBy("policy_id").agg(
        F.count("*").alias("register_rows")
    )
    return by_policy_df.join(register_counts_df, "policy_id", "left").fillna(
        {"register_rows": 0}
    )


def _sum_weighted_items(df: DataFrame, weights: Mapping[str, str]) -> DataFrame:
    """Return weighted sums of ``claims`` and ``amount``, one row per item even for empty input."""
    item_structs = ", ".join(
        f"struct('{item}' AS item, coalesce(sum(claims * {weight}), 0) AS claims, "
        f"coalesce(double(sum(amount * {weight})), 0) AS total_amount)"
        for item, weight in weights.items()
    )
    return df.selectExpr(f"array({item_structs}) AS items").selectExpr("inline(items)")
