"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from claimtide.models.trees import Boosting
from claimtide.operators.joins import BROADCAST_LIMIT_CONF_KEY
from claimtide.plans import (
    boosted_forecasts,
    exploration,
    features,
    linear_forecasts,
    maintenance,
    series,
)
from claimtide.plans.portfolio import Portfolio
from tests.support import make_claim, with_row_counter, write_tables


@pytest.fixture
def plan_of(spark, sample_data, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(job):
        job(spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


def operators(plan, operator_name):
    return len(re.findall(rf"[+:]- {operator_name}\b", plan))


def test_series_prunes_columns_and_parses_each_date_once(plan_of):
    plan = plan_of(features.monthly_feature_table)
    assert (
        "struct<claim_id:string,admit_date:string,approved_amount:decimal(18,4)>"
        in plan
    )
    assert plan.count("RLIKE") == 1


def test_feature_table_adds_one_shuffle_after_aggregation(plan_of):
    plan = plan_of(features.policy_feature_table)
    assert [operators(plan, name) for name in ("Exchange", "Sort", "Window")] == [
        2,
        1,
        2,
    ]


def test_recursive_forecast_adds_one_stage_after_aggregation(plan_of):
    plan = plan_of(linear_forecasts.recursive_linear_forecast)
    assert [operators(plan, name) for name in ("Exchange", "MapInArrow")] == [2, 1]


@pytest.mark.parametrize("job", [features.seed_features, features.recursive_features])
def test_features_without_prediction_feedback_use_no_python_udfs(plan_of, job):
    assert not re.search("Arrow|Python", plan_of(job))


def test_claims_are_aggregated_before_policy_join(plan_of):
    join_subplan = plan_of(series.segment_monthly_series).split("Join", 1)[1]
    assert re.search(
        r"HashAggregate\(keys=\[policy_id#\d+, month#\d+\].*partial_", join_subplan
    )


def test_top_policies_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*100, Partial", plan_of(exploration.high_risk_policies)
    )


def test_merged_claims_are_read_without_shuffle_or_join(plan_of, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, 0)
    plan = plan_of(maintenance.merge_claim_updates)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        0,
        0,
    )


def test_policy_forecast_scans_claims_once(spark, odd_data, monkeypatch):
    raw_df = Portfolio(spark, odd_data).table("claims")
    claims_df, rows_read = with_row_counter(raw_df)
    monkeypatch.setattr(Portfolio, "table", lambda *_: claims_df)
    job = boosted_forecasts.policy_forecast_from_saved_models
    assert job(spark, odd_data, horizon=1, settings=Boosting(trees=1)).count() > 0
    assert rows_read.value == raw_df.count()


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_partition_sizing_accounts_for_gap_filled_months(spark, tmp_path):
    claims = [
        make_claim(policy_id=f"P{index}", admit_date="1900-01-15")
        for index in range(3000)
    ]
    data_dir = write_tables(
        tmp_path, claims=[*claims, make_claim(admit_date="2099-12-15")]
    )
    partition_sizes = count_rows_per_partition(
        Portfolio(spark, data_dir).filled_policy_series
    )
    assert sum(partition_sizes) == 3000 * 2400 + 1
    assert max(partition_sizes) < 1_200_000


def test_policy_series_partitions_scale_with_claim_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimtide.operators.series.POINTS_PER_TASK", 100)
    claims = [make_claim(policy_id=f"P{index}") for index in range(2000)]
    partition_sizes = count_rows_per_partition(
        Portfolio(spark, write_tables(tmp_path, claims=claims)).policy_series
    )
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 150
