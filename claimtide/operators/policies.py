"""Parse and deduplicate the policy register, and enrich claims with policy attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.attributes import (
    PLAN_COVERAGE,
    age_band,
    coverage_region,
    cross_categories,
)
from claimtide.functions.dates import age_at_inception, parse_compact_date
from claimtide.operators.joins import Lookup
from claimtide.schema import POLICY_DATE_COLUMNS

# Deduplication keeps each policy's highest row when ordered by these columns; nulls sort lowest.
DEDUP_ORDER_COLUMNS = (
    "effective_date",
    "plan_code",
    "domicile",
    "gender",
    "birth_date",
)

DEMOGRAPHICS = ("gender", "age_band", "domicile")
PLAN_CROSS_COLUMNS = tuple(f"{attribute}_x_plan" for attribute in DEMOGRAPHICS)
AGE_INTERACTION_COLUMNS = {
    plan: f"age_x_{region.lower()}" for plan, region in PLAN_COVERAGE.items()
}


def prepare_policies(policies: DataFrame) -> DataFrame:
    """Parse string date columns and add the policyholder's ``age`` at inception."""
    dtypes = dict(policies.dtypes)
    parsed_dates = {
        name: parse_compact_date(name)
        for name in POLICY_DATE_COLUMNS
        if dtypes[name] == "string"
    }
    return policies.withColumns(parsed_dates).withColumn("age", age_at_inception())


def current_policies(policies: DataFrame) -> DataFrame:
    """Deduplicate prepared policies to one row per policy id, so joins cannot duplicate claims."""
    latest_record = F.expr(f"max(struct({', '.join(DEDUP_ORDER_COLUMNS)})) AS current")
    deduplicated_df = (
        policies.filter("policy_id IS NOT NULL").groupBy("policy_id").agg(latest_record)
    )
    return deduplicated_df.selectExpr("policy_id", "current.*").withColumn(
        "age", age_at_inception()
    )


def build_policy_lookup(current_policies_df: DataFrame) -> Lookup:
    """Build the policy attribute lookup for `enrich_claims`, reusable across claim tables."""
    attributes_df = current_policies_df.selectExpr(
        "policy_id", "true AS has_policy", "plan_code", "gender", "domicile", "age"
    )
    return Lookup.of(attributes_df, ["policy_id"])


def enrich_claims(claims: DataFrame, policy_lookup: Lookup) -> DataFrame:
    """Join current policy attributes onto every claim; ``has_policy`` flags matched claims."""
    enriched_df = policy_lookup.attach(claims)
    return enriched_df.fillna({"has_policy": False}).withColumn(
        "coverage", coverage_region()
    )


def add_interaction_features(df: DataFrame) -> DataFrame:
    """Add the age band, demographic-by-plan feature crosses and age-by-region interactions."""
    plan_crosses = {
        name: cross_categories([attribute, "plan_code"])
        for name, attribute in zip(PLAN_CROSS_COLUMNS, DEMOGRAPHICS, strict=True)
    }
    age_interactions = {
        name: F.expr(f"if(age IS NULL OR plan_code = '{plan}', age, 0D)")
        for plan, name in AGE_INTERACTION_COLUMNS.items()
    }
    return df.withColumn("age_band", age_band()).withColumns(
        {**plan_crosses, **age_interactions}
    )
