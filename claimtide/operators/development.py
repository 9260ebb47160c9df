"""Claims development triangles and chain-ladder projections for late-reported claims."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.dates import elapsed_months, truncate_to_month
from claimtide.functions.measures import safe_divide, sum_or_zero
from claimtide.workspace import materialize


def build_development_triangle(claims_df: DataFrame) -> DataFrame:
    """Return incremental and cumulative claim totals by admission month and reporting lag."""
    months_late = F.greatest(elapsed_months("month", "received_at"), F.lit(0))
    incremental_df = claims_df.groupBy("month", months_late.alias("months_late")).agg(
        F.count("month").alias("dated_rows"),
        F.count("claim_id").alias("frequency"),
        sum_or_zero("approved_amount").alias("amount"),
    )
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy("months_late")
    cumulative_frequency = F.sum("frequency").over(cumulative_window)
    return incremental_df.filter("dated_rows > 0").select(
        "month",
        "months_late",
        "frequency",
        F.col("amount").cast("double").alias("total_amount"),
        cumulative_frequency.alias("known_frequency"),
        F.sum("amount").over(cumulative_window).cast("double").alias("known_amount"),
        F.try_divide(cumulative_frequency, F.sum("frequency").over(month_window)).alias(
            "known_share"
        ),
    )


def chain_ladder(
    claims_df: DataFrame, valuation_month: date | None = None
) -> DataFrame:
    """Project each month's reported claim count and amount to their ultimate values.

    Each age-to-age development factor is pooled over all admission months old enough to have
    reached that lag. More recent months are projected with the factors of their remaining lags.

    Only claims received by the end of ``valuation_month`` are included; it defaults to the month
    of the latest receipt. Later admission dates are treated as data entry errors: those months are
    returned unprojected and excluded from the development factors.
    """
    received_month = truncate_to_month("received_at")
    if valuation_month:
        claims_df = claims_df.filter(received_month <= valuation_month)
    as_of_month = F.lit(
        valuation_month or claims_df.select(F.max(received_month)).first()[0]
    ).cast("date")
    triangle_df = materialize(build_development_triangle(claims_df)).withColumn(
        "today", as_of_month
    )
    next_lag_sql = "lead(months_late) OVER (PARTITION BY month ORDER BY months_late)"
    dense_triangle_df = (
        triangle_df.filter("month <= today")
        .withColumn("age", elapsed_months("month", "today"))
        .withColumn("unchanged_through", F.expr(f"coalesce({next_lag_sql} - 1, age)"))
        .withColumn(
            "delay", F.expr("explode(sequence(months_late, unchanged_through))")
        )
    )

    def development_factor(cumulative_col: str, incremental_col: str) -> Column:
        return safe_divide(
            f"sum({cumulative_col})",
            f"sum({cumulative_col} - if(delay = months_late, {incremental_col}, 0))",
        )

    factors_df = dense_triangle_df.groupBy("delay").agg(
        development_factor("known_frequency", "frequency").alias("count_growth"),
        development_factor("known_amount", "total_amount").alias("amount_growth"),
    )
    later_lags_window = Window.orderBy(F.desc("delay")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_factors_df = factors_df.withColumns(
        {
            name: F.coalesce(F.product(name).over(later_lags_window), F.lit(1.0))
            for name in ("count_growth", "amount_growth")
        }
    )
    projected_df = dense_triangle_df.filter("delay = age").join(
        cumulative_factors_df, "delay"
    )
    return projected_df.unionByName(
        triangle_df.filter("month > today"), allowMissingColumns=True
    ).selectExpr(
        "month",
        "known_frequency",
        "known_amount",
        "known_frequency * coalesce(count_growth, 1) AS expected_frequency",
        "known_amount * coalesce(amount_growth, 1) AS expected_amount",
    )
