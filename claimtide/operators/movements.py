"""Price-volume-mix analysis of claim costs and the roll-forward of the unpaid claims reserve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtide.functions.attributes import UNKNOWN
from claimtide.functions.dates import truncate_to_month
from claimtide.functions.measures import safe_divide, sum_or_zero
from claimtide.operators.series import series_window, aggregate_monthly_totals
from claimtide.schema import MONTHS_PER_YEAR

CASE_TYPE_COLUMNS = ("is_inpatient", "icd_category")


def decompose_cost_change(
    claims: DataFrame, case_type_columns: Sequence[str] = CASE_TYPE_COLUMNS
) -> DataFrame:
    """Decompose each month's year-over-year cost change into volume, mix and price effects.

    The volume effect is the change in claim count valued at the base month's severity. The mix
    effect is the additional cost of valuing this month's claims at each case type's base severity;
    case types absent from the base month use its overall severity. The price effect is the
    residual. Months whose base month has no claims are excluded.
    """

    def prior_year_window(*keys: str) -> WindowSpec:
        month_index = MONTHS_PER_YEAR * F.year("month") + F.month("month")
        window = Window.partitionBy(F.month("month"), *keys).orderBy(month_index)
        return window.rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)

    def add_base_metrics(df: DataFrame, *keys: str) -> DataFrame:
        source_columns = {"base_frequency": "frequency", "base_amount": "total_amount"}
        base_sums = {
            name: F.sum(column).over(prior_year_window(*keys))
            for name, column in source_columns.items()
        }
        severity = safe_divide("base_amount", "base_frequency")
        return df.withColumns(base_sums).withColumn("base_severity", severity)

    by_case_type_df = add_base_metrics(
        aggregate_monthly_totals(claims, case_type_columns), *case_type_columns
    )
    monthly_df = by_case_type_df.groupBy("month").agg(
        F.expr("sum(frequency) AS frequency"),
        F.expr("sum(total_amount) AS total_amount"),
        F.expr("sum(coalesce(frequency * base_severity, 0)) AS known_types_cost"),
        F.expr("sum(if(base_severity IS NULL, frequency, 0)) AS new_types_frequency"),
    )
    repriced_cost = "(known_types_cost + new_types_frequency * base_severity)"
    comparison_df = add_base_metrics(monthly_df).filter("base_frequency > 0")
    return comparison_df.selectExpr(
        "month",
        "double(total_amount) AS total_amount",
        "double(base_amount) AS base_amount",
        "(frequency - base_frequency) * base_severity AS volume_effect",
        f"{repriced_cost} - frequency * base_severity AS mix_effect",
        f"total_amount - {repriced_cost} AS price_effect",
    )


def compute_unpaid_reserve(
    claims: DataFrame, current_policies_df: DataFrame, aged_months: int = 3
) -> DataFrame:
    """Compute each plan's reserve for received but unpaid claims, for every month with activity.

    A claim opens in the month it is received and closes in the month it is paid, but never before
    it opens. ``aged_reserve`` is the portion opened at least ``aged_months`` earlier. Each claim
    contributes up to three movements to a running total, rather than a row per month it is open.
    """
    opened_month = truncate_to_month("received_at")
    paid_month = truncate_to_month("paid_date")
    aggregations = F.expr("sum(claim_rows) AS claim_rows"), sum_or_zero("amount").alias(
        "amount"
    )
    open_intervals_df = (
        claims.withColumns({"claim_rows": F.lit(1), "amount": F.col("approved_amount")})
        .groupBy("policy_id", opened_month.alias("opened"), paid_month.alias("paid"))
        .agg(*aggregations)
        .join(current_policies_df.select("policy_id", "plan_code"), "policy_id", "left")
        .fillna({"plan_code": UNKNOWN})
        .groupBy(
            "plan_code", "opened", F.expr("if(paid < opened, opened, paid) AS closed")
        )
        .agg(*aggregations)
        .withColumn("aged", F.add_months("opened", aged_months))
        .withColumn("grows_old", F.expr("int(closed IS NULL OR closed > aged)"))
    )
    stack_expr = "stack(3, opened, 1, 0, aged, 0, grows_old, closed, -1, -grows_old)"
    movements_df = open_intervals_df.selectExpr(
        "*", f"{stack_expr} AS (month, opens, ages)"
    ).dropna(subset="month")
    monthly_df = movements_df.groupBy("plan_code", "month").agg(
        F.expr("bool_or(opens != 0) AS has_moved"),
        F.expr("sum(if(opens > 0, amount, 0)) AS received_amount"),
        F.expr("sum(if(opens < 0, amount, 0)) AS paid_amount"),
        F.expr("sum(opens * claim_rows) AS new_rows"),
        F.expr("sum(ages * amount) AS newly_aged"),
    )
    cumulative_window = series_window(["plan_code"])
    balances = {
        "open_rows": F.sum("new_rows").over(cumulative_window),
        "reserve": F.sum(F.expr("received_amount - paid_amount"))
        .over(cumulative_window)
        .cast("double"),
        "aged_reserve": F.sum("newly_aged").over(cumulative_window).cast("double"),
    }
    flow_exprs = (
        f"double({name}) AS {name}" for name in ("received_amount", "paid_amount")
    )
    active_months_df = monthly_df.withColumns(balances).filter("has_moved")
    return active_months_df.selectExpr("plan_code", "month", *flow_exprs, *balances)
