"""Lifetime and yearly claim aggregates per policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.attributes import coverage_region
from claimtide.functions.measures import safe_divide, sample_stddev, sum_or_zero
from claimtide.operators.encoding import label_encode, fit_label_encoding
from claimtide.operators.joins import Lookup
from claimtide.operators.ranking import top_n_per_group
from claimtide.workspace import run_in_parallel, materialize


def policy_claim_stats(claims: DataFrame) -> DataFrame:
    """Compute twelve claim metrics per policy, 0 where undefined. Supports batch and streaming."""
    aggregations = {
        "total_claims": F.expr("count(claim_id)"),
        "total_claim_amount": F.expr("double(sum(approved_amount))"),
        "avg_claim_amount": safe_divide(
            "sum(approved_amount)", "count(approved_amount)"
        ),
        "std_claim_amount": sample_stddev("approved_amount"),
        "min_claim": F.expr("double(min(approved_amount))"),
        "max_claim": F.expr("double(max(approved_amount))"),
        "total_hospital_cost": F.expr("double(sum(hospital_cost))"),
        "avg_hospital_cost": safe_divide("sum(hospital_cost)", "count(hospital_cost)"),
        "total_los": F.expr("sum(length_of_stay)"),
        "avg_los": F.expr("avg(length_of_stay)"),
        "inpatient_ratio": F.expr("avg(is_inpatient)"),
        "cashless_ratio": F.expr("avg(is_cashless)"),
    }
    by_policy = claims.filter("policy_id IS NOT NULL").groupBy("policy_id")
    return by_policy.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    ).fillna(0)


def policy_profile(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return every register row with its age, label encodings, coverage region and claim metrics.

    Numeric nulls are filled with 0, so a policy without claims gets zeros.
    """
    encoded_df, stats_lookup = run_in_parallel(
        policies.sparkSession,
        lambda: label_encode(policies, materialize(fit_label_encoding(policies))).drop(
            "has_unseen"
        ),
        lambda: Lookup.of(policy_claim_stats(claims), ["policy_id"]),
    )
    return stats_lookup.attach(
        encoded_df.withColumn("coverage", coverage_region())
    ).fillna(0)


def aggregate_policy_totals(claims: DataFrame) -> DataFrame:
    """Return the ``claim_count`` and exact ``total_amount`` of each policy id that has claims."""
    return (
        claims.filter("policy_id IS NOT NULL")
        .groupBy("policy_id")
        .agg(
            F.count("claim_id").alias("claim_count"),
            sum_or_zero("approved_amount").alias("total_amount"),
        )
    )


def with_policy_totals(current_policies_df: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``claim_count`` and ``total_amount`` to current policies, 0 for those without claims."""
    joined_df = current_policies_df.join(
        aggregate_policy_totals(claims), "policy_id", "left"
    )
    return joined_df.fillna(0, ["claim_count", "total_amount"])


def get_top_cost_policies(
    current_policies_df: DataFrame, claims: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` highest-cost policies in each plan, breaking ties by policy id."""
    totals_df = with_policy_totals(
        current_policies_df.filter("plan_code IS NOT NULL"), claims
    )
    top_n_df = top_n_per_group(
        totals_df, ["plan_code"], [F.desc("total_amount"), "policy_id"], n
    )
    return top_n_df.selectExpr(
        "plan_code",
        "rank",
        "policy_id",
        "domicile",
        "claim_count AS total_claims",
        "double(total_amount) AS total_claim_amount",
    )


def policy_years(
    current_policies_df: DataFrame, claims: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return attributes and prior- and current-year totals per policy and fully covered year."""
    yearly_totals_df = (
        claims.filter("policy_id IS NOT NULL")
        .groupBy("policy_id", "year")
        .agg(
            F.struct(
                F.count("claim_id").alias("claims"),
                F.sum("approved_amount").cast("double").alias("amount"),
                F.sum("is_inpatient").alias("inpatient"),
            ).alias("totals")
        )
    )
    year_filter = f"FILTER (WHERE year BETWEEN {first_year - 1} AND {last_year})"
    totals_map_df = yearly_totals_df.groupBy("policy_id").agg(
        F.expr(
            f"map_from_entries(collect_list(struct(year, totals)) {year_filter}) AS by_year"
        )
    )
    return (
        current_policies_df.join(totals_map_df, "policy_id", "left")
        .withColumn("year", F.expr(f"explode(sequence({first_year}L, {last_year}L))"))
        .filter("effective_date <= make_date(year, 1, 1)")
        .selectExpr(
            "policy_id",
            "year",
            "plan_code",
            "gender",
            "domicile",
            "age",
            "coalesce(by_year[year - 1].claims, 0) AS prior_claim_count",
            "coalesce(by_year[year - 1].amount, 0) AS prior_total_amount",
            "coalesce(by_year[year - 1].inpatient, 0) AS prior_inpatient_rows",
            "coalesce(by_year[year].claims, 0) AS claim_count",
            "coalesce(by_year[year].amount, 0) AS total_amount",
        )
    )
