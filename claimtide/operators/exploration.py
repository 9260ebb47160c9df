"""Descriptive statistics on the distribution and drivers of claim cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.dates import calendar_parts, elapsed_days, truncate_to_month
from claimtide.functions.measures import (
    claim_severity,
    safe_divide,
    sample_stddev,
    sum_or_zero,
)
from claimtide.operators.joins import null_safe_join
from claimtide.operators.quantiles import exact_quantiles
from claimtide.operators.ranking import with_global_position
from claimtide.operators.series import aggregate_policy_month_totals, roll_up
from claimtide.schema import TARGETS
from claimtide.workspace import materialize

REPORTED_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def amount_distribution(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, exact quantiles and skewness of each group's non-null values."""
    moments_df = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("amounts"),
            safe_divide(f"sum({column})", "count(*)").alias("mean_amount"),
            sample_stddev(column).alias("std_amount"),
            F.expr(
                f"if(min({column}) < max({column}), skewness({column}), NULL) AS skewness"
            ),
        )
    )
    quantiles_df = exact_quantiles(df, column, REPORTED_QUANTILES, keys)
    return null_safe_join(moments_df, quantiles_df, keys).selectExpr(
        *keys,
        "amounts",
        "mean_amount",
        "std_amount",
        *(f"double({name}) AS {name}" for name in REPORTED_QUANTILES),
        "skewness",
    )


def demographic_profile(policies_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute claims per policy and severity for each value of each dimension.

    ``policies_df`` must have one row per policy, with its ``claim_count`` and ``total_amount``.
    """
    return (
        policies_df.unpivot(
            ["claim_count", "total_amount"], list(dimensions), "dimension", "value"
        )
        .groupBy("dimension", "value")
        .agg(
            F.expr("count(*) AS policy_count"),
            F.expr("sum(claim_count) AS claim_count"),
            F.expr("double(sum(total_amount)) AS total_amount"),
        )
        .withColumn("claims_per_policy", safe_divide("claim_count", "policy_count"))
        .withColumn("severity", claim_severity(count="claim_count"))
    )


def seasonal_profile(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each target's seasonal index: the calendar-month mean divided by the series mean."""
    calendar_month_totals_df = (
        series_df.withColumns(calendar_parts())
        .groupBy(*keys, "month_num")
        .agg(
            F.count("*").alias("points"),
            *(F.sum(target).alias(target) for target in TARGETS),
        )
    )
    window = Window.partitionBy(*keys)
    total_points = F.sum("points").over(window)
    index_cols = [
        F.try_divide(
            F.col(name) / F.col("points"), F.sum(name).over(window) / total_points
        ).alias(f"{name}_index")
        for name in TARGETS
    ]
    return calendar_month_totals_df.select(*keys, "month_num", "points", *index_cols)


def diagnosis_mix(claims_df: DataFrame) -> DataFrame:
    """Compute volume, cost and share of annual cost by admission year and diagnosis category."""
    category_totals_df = (
        claims_df.filter("year IS NOT NULL")
        .groupBy("year", "icd_category")
        .agg(
            F.count("claim_id").alias("frequency"),
            sum_or_zero("approved_amount").alias("total_amount"),
            F.count_distinct("policy_id").alias("unique_policies"),
            F.avg("is_inpatient").alias("inpatient_ratio"),
        )
    )
    return category_totals_df.select(
        "year",
        "icd_category",
        "frequency",
        F.col("total_amount").cast("double"),
        claim_severity().alias("severity"),
        "unique_policies",
        "inpatient_ratio",
        safe_divide("total_amount", "sum(total_amount) OVER (PARTITION BY year)").alias(
            "amount_share"
        ),
    )


def care_profile(claims_df: DataFrame) -> DataFrame:
    """Summarize length of stay, payment delay and approved share by care type and settlement.

    Delays are whole days between valid dates. Their low cardinality keeps Spark's exact
    ``percentile`` cheap, since it only buffers distinct values.
    """
    non_null_filter = (
        "FILTER (WHERE approved_amount IS NOT NULL AND hospital_cost IS NOT NULL)"
    )
    profile_df = (
        claims_df.withColumn("delay", elapsed_days("discharge_date", "paid_date"))
        .groupBy("is_inpatient", "is_cashless")
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("avg(length_of_stay) AS avg_los"),
            F.expr("count(paid_date) AS paid_rows"),
            F.expr("percentile(delay, array(0.5, 0.9)) AS delays"),
            safe_divide(
                f"sum(approved_amount) {non_null_filter}",
                f"sum(hospital_cost) {non_null_filter}",
            ).alias("share"),
        )
    )
    return profile_df.selectExpr(
        "* EXCEPT (delays, share)",
        "delays[0] AS median_delay",
        "delays[1] AS p90_delay",
        "share AS approved_share",
    )


def claim_rate_per_policy(
    current_policies_df: DataFrame, claims_df: DataFrame, segment: str
) -> DataFrame:
    """Compute claims and cost per effective policy, for each segment and month with any claim."""
    coverage_df = (
        current_policies_df.filter(
            f"{segment} IS NOT NULL AND effective_date IS NOT NULL"
        )
        .withColumn("start", truncate_to_month("effective_date"))
        .select("policy_id", segment, "start")
    )
    # Keep claims without coverage under a null segment so that their months are still reported.
    attributed_df = (
        aggregate_policy_month_totals(claims_df)
        .join(coverage_df, "policy_id", "left")
        .withColumn(segment, F.expr(f"if(start <= month, {segment}, NULL)"))
    )
    totals_df = materialize(
        roll_up(attributed_df, [segment]).select(
            segment, "month", "frequency", "total_amount"
        )
    )

    # The cumulative policy count is a step function; explode each interval into its report months.
    start_window = Window.partitionBy(segment).orderBy("start")
    policy_starts_df = coverage_df.groupBy(segment, "start").agg(
        F.count("*").alias("started")
    )
    exposure_df = (
        policy_starts_df.withColumn("policy_count", F.sum("started").over(start_window))
        .withColumn("next_start", F.lead("start").over(start_window))
        .withColumn("months", totals_df.agg(F.collect_set("month")).scalar())
        .selectExpr(
            segment,
            "explode(filter(months, m -> m >= start AND coalesce(m < next_start, true))) AS month",
            "policy_count",
        )
    )
    return (
        exposure_df.join(totals_df, [segment, "month"], "left")
        .fillna(0)
        .withColumn("total_amount", F.col("total_amount").cast("double"))
        .withColumn("claims_per_policy", safe_divide("frequency", "policy_count"))
        .withColumn("amount_per_policy", safe_divide("total_amount", "policy_count"))
    )


def cost_concentration(
    policy_totals_df: DataFrame, num_buckets: int = 100
) -> DataFrame:
    """Compute cumulative cost share over equal-sized buckets of policies, highest cost first."""
    ranked_df = with_global_position(
        policy_totals_df.select("policy_id", "total_amount"),
        [F.desc("total_amount"), "policy_id"],
    )
    bucket_totals_df = ranked_df.groupBy(
        F.expr(f"{num_buckets} * position DIV row_count + 1 AS bucket")
    ).agg(
        F.expr("count(*) AS policy_count"),
        F.expr("sum(total_amount) AS cost"),
        F.expr("double(min(total_amount)) AS min_total"),
    )
    return bucket_totals_df.select(
        "bucket",
        "policy_count",
        F.expr("double(cost) AS total_amount"),
        "min_total",
        safe_divide("sum(cost) OVER (ORDER BY bucket)", "sum(cost) OVER ()").alias(
            "cumulative_share"
        ),
    )


def explained_variance(
    df: DataFrame, label: str, terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the between-group share of the label's variance (eta squared) for each term."""
    term_structs_sql = ", ".join(
        f"struct('{'*'.join(term)}' AS term, array({', '.join(term)}) AS cell)"
        for term in terms
    )
    cell_stats_df = materialize(
        df.selectExpr(label, f"inline(array({term_structs_sql}))")
        .groupBy("term", "cell")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"avg({label}) AS mean"),
            F.expr(f"var_pop({label}) AS variance"),
            F.expr(f"min({label}) AS low"),
            F.expr(f"max({label}) AS high"),
        )
    )
    overall_mean = cell_stats_df.selectExpr("sum(size * mean) / sum(size)").scalar()
    sums_of_squares_df = (
        cell_stats_df.withColumn("gap", F.col("mean") - overall_mean)
        .groupBy("term")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("sum(size * gap * gap) AS across"),
            F.expr("sum(size * variance) AS inside"),
            F.expr("min(low) < max(high) AS varies"),
        )
    )
    all_terms_df = df.sparkSession.tvf.explode(
        F.lit(["*".join(term) for term in terms])
    )
    return (
        all_terms_df.toDF("term")
        .join(sums_of_squares_df, "term", "left")
        .selectExpr(
            "term",
            "coalesce(cells, 0) AS cells",
            "if(varies, try_divide(across, across + inside), NULL) AS explained",
        )
    )
