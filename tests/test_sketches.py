from collections import Counter

import numpy as np
import pytest

from claimtide.operators.sketches import (
    approx_distinct_claimants,
    approx_frequent_values,
    approx_quantiles,
)
from claimtide.plans import exploration
from claimtide.plans.portfolio import Portfolio
from tests.support import month

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


@pytest.fixture(scope="module")
def many_claims(spark):
    """Return claims whose policy cardinality exceeds every sketch's capacity, with a few heavy hitters."""
    return spark.range(300_000, numPartitions=12).selectExpr(
        "string(if(id % 3 = 0, -int(300000 / (id + 1)), id % 90001)) AS policy_id",
        "add_months(DATE '2024-01-01', int(id % 4 * 5)) AS month",
        "exp(id * 7919 % 10007 / 1000) AS approved_amount",
    )


def assert_claimants_are_close(estimates_df, claims_df):
    dated_claims = (
        claims_df.select("month", "policy_id")
        .where("month IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    rows = estimates_df.collect()
    assert {row.month: row.claim_rows for row in rows} == Counter(dated_claims.month)
    for row in rows:
        for estimate, lookback_months in (
            (row.monthly_policies, 0),
            (row.yearly_policies, 11),
        ):
            in_period = dated_claims.month.between(
                month(-lookback_months, row.month), row.month
            )
            assert estimate == pytest.approx(
                dated_claims.policy_id[in_period].nunique(), rel=0.05
            )


def assert_quantiles_are_close(estimates_df, claims_df):
    non_null_df = claims_df.selectExpr(
        "month", "double(approved_amount) AS amount"
    ).dropna()
    amounts_by_month = non_null_df.toArrow().to_pandas().groupby("month").amount
    rows = estimates_df.collect()
    assert {row.month: row.amounts for row in rows} == amounts_by_month.size().to_dict()
    for row in rows:
        amounts = amounts_by_month.get_group(row.month)
        for name, probability in QUANTILES.items():
            assert (
                np.sum(amounts < row[name]) <= (probability + 0.002) * len(amounts) + 1
            )
            assert (
                np.sum(amounts <= row[name]) >= (probability - 0.002) * len(amounts) - 1
            )


def assert_frequent_policies_are_found(estimates_df, claims_df):
    counts = Counter(claims_df.select("policy_id").dropna().toArrow()[0].to_pylist())
    total = counts.total()
    estimates_by_policy = {row.policy_id: row for row in estimates_df.collect()}
    assert {
        policy for policy, count in counts.items() if count >= total / 1000
    } <= estimates_by_policy.keys()
    for policy, row in estimates_by_policy.items():
        assert counts[policy] >= total / 2000
        assert abs(row.estimated_rows - counts[policy]) <= total / 2000
        assert row.total_rows == total


@pytest.mark.parametrize("tables", ["sample_data", "odd_data"])
def test_sketch_jobs_stay_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims_df = Portfolio(spark, data_dir).claims
    assert_claimants_are_close(exploration.approx_claimants(spark, data_dir), claims_df)
    assert_quantiles_are_close(
        exploration.approx_amount_quantiles(spark, data_dir), claims_df
    )
    assert_frequent_policies_are_found(
        exploration.approx_frequent_claimants(spark, data_dir), claims_df
    )


def test_saturated_sketches_stay_within_error_bounds(many_claims):
    assert_claimants_are_close(approx_distinct_claimants(many_claims), many_claims)
    quantiles_df = approx_quantiles(
        many_claims, "approved_amount", QUANTILES, ["month"]
    )
    assert_quantiles_are_close(quantiles_df, many_claims)
    frequent_df = approx_frequent_values(many_claims, "policy_id", 0.001)
    assert_frequent_policies_are_found(frequent_df, many_claims)
