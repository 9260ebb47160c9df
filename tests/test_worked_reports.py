"""Test audits, reserves and forecast reports on synthetic rows with hand-computed expected results."""

from datetime import date, datetime
from math import e, inf, nan, sqrt

import pytest

from claimtide.operators.forecasts import reconcile_forecasts
from claimtide.plans import audits, backtests, exploration, linear_forecasts
from tests.support import make_claim, month, write_tables

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG, SEP = (
    date(2025, number, 1) for number in range(1, 10)
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, columns, **tables):
        df = job(spark, write_tables(tmp_path, **tables)).select(columns.split())
        return [pytest.approx(tuple(row)) for row in df.orderBy(df.columns).collect()]

    return run_job


def make_policy(policy_id, plan_code="A", effective_date="20200101", **extra_fields):
    return dict(
        policy_id=policy_id,
        plan_code=plan_code,
        effective_date=effective_date,
        **extra_fields,
    )


def make_forecast(forecaster, policy_id, month, total_amount):
    return dict(
        forecaster=forecaster,
        policy_id=policy_id,
        month=month,
        total_amount=total_amount,
    )


DIRTY_TABLES = {
    "policies": [
        make_policy("P1"),
        make_policy("P2"),
        make_policy("P2", "B"),
        make_policy("P2", "C"),
    ],
    "claims": [
        make_claim("C1", "P1", "2025-01-10", 1),
        make_claim("C1", "P1", "2025-01-10", 2, discharge_date="2025-01-09 23:59:59"),
        make_claim("C2", "P2", "2025-02-30", 4),
        make_claim("C3", "p1", "2025-02-01", 8),
        make_claim(None, None, "2025-02-01", 16),
        make_claim("C4", "P1", None, None),
    ],
}


def test_quality_report(run):
    assert run(
        audits.claim_quality_report,
        "rule claim_rows total_amount row_share",
        **DIRTY_TABLES,
    ) == [
        ("negative_stay", 1, 2, 1 / 6),
        ("no_amount", 1, 0, 1 / 6),
        ("no_claim_id", 1, 16, 1 / 6),
        ("no_policy_id", 1, 16, 1 / 6),
        ("repeated_claim_id", 2, 3, 2 / 6),
        ("repeated_policy", 1, 4, 1 / 6),
        ("undated", 2, 4, 2 / 6),
        ("unknown_policy", 1, 8, 1 / 6),
    ]


def test_totals_reconcile(run):
    assert run(
        audits.reconcile_totals, "item claim_count total_amount", **DIRTY_TABLES
    ) == [
        ("monthly_series", 3, 27),
        ("multiplied", 2, 8),
        ("policy_profile", 6, 15),
        ("undated", 2, 4),
        ("unmatched", 1, 24),
    ]


def test_deduplication_keeps_latest_received_record_across_months(run):
    claims = [
        make_claim("C1", "P", JAN, 900, received_at=datetime(2025, 2, 1)),
        make_claim("C1", "P", FEB, 100, received_at=datetime(2025, 3, 1)),
        *(make_claim("C2", "P", FEB, amount) for amount in (None, 20, 50)),
        *[make_claim(None, "P", FEB, 5)] * 2,
    ]
    columns = "month frequency total_amount severity dropped_rows dropped_amount"
    assert run(audits.deduplicated_monthly_series, columns, claims=claims) == [
        (JAN, 0, 0, 0, 1, 900),
        (FEB, 2, 160, 80, 2, 20),
    ]


def test_claim_rates_count_only_in_force_policies(run):
    policies = [
        make_policy("P1"),
        make_policy("P2", "A", "20250228"),
        make_policy("P3", "B", "20250301"),
    ]
    claims = [
        make_claim("C", *row)
        for row in [("P1", JAN, 10), ("P2", JAN, 999), ("P9", MAR, 999)]
    ]
    claims += [make_claim("C", "P2", MAR, 30), make_claim(None, "P2", MAR, 20)]
    columns = (
        "plan_code month policy_count frequency claims_per_policy amount_per_policy"
    )
    assert run(
        exploration.claim_rate_per_policy, columns, policies=policies, claims=claims
    ) == [
        ("A", JAN, 1, 1, 1, 10),
        ("A", MAR, 2, 1, 0.5, 25),
        ("B", MAR, 1, 0, 0, 0),
    ]


def test_cost_concentration(run):
    amounts = [
        ("P1", 50),
        ("P1", 30),
        ("P2", 30),
        ("P3", None),
        ("P4", -10),
        (None, 999),
    ]
    claims = [make_claim("C", policy_id, None, amount) for policy_id, amount in amounts]
    columns = "bucket policy_count total_amount min_total cumulative_share"
    assert run(exploration.cost_concentration, columns, claims=claims) == [
        (1, 1, 80, 80, 0.8),
        (26, 1, 30, 30, 1.1),
        (51, 1, 0, 0, 1.1),
        (76, 1, -10, -10, 1),
    ]


def test_pure_interaction_is_explained_only_by_feature_cross(run):
    policies = [
        make_policy(gender + plan, plan, gender=gender)
        for gender in "FM"
        for plan in "AB"
    ]
    claims = [
        make_claim("C", policy_id, JAN, round(e - 1, 4)) for policy_id in ("FA", "MB")
    ]
    tables = {"policies": policies, "claims": claims}
    assert run(exploration.interaction_signal, "term cells explained", **tables) == [
        ("age_band", 1, 0),
        ("age_band*plan_code", 2, 0),
        ("domicile", 1, 0),
        ("domicile*plan_code", 2, 0),
        ("gender", 2, 0),
        ("gender*plan_code", 4, 1),
        ("plan_code", 2, 0),
    ]


def test_smoothing_search_selects_high_alpha_for_step_and_low_for_constant(run):
    amounts_by_policy = {"constant": [5, 5, 5], "short": [1, 2], "step": [0, 10, 10]}
    claims = [
        make_claim("C", policy_id, month(index), amount)
        for policy_id, amounts in amounts_by_policy.items()
        for index, amount in enumerate(amounts)
    ]
    columns = "policy_id alpha rmse forecast"
    assert run(linear_forecasts.smoothing_factor_search, columns, claims=claims) == [
        ("constant", 0.1, 0, 5),
        ("step", 0.9, sqrt((10**2 + 1**2) / 2), 9.9),
    ]


def test_naive_forecast_errors_on_linear_trend(run):
    claims = [
        make_claim("C", "P", month(index), 10 * (index + 1)) for index in range(14)
    ]
    columns = "method horizon pairs rmse mae"
    assert run(backtests.rolling_origin_backtest, columns, claims=claims) == [
        ("last", 1, 2, 10, 10),
        ("last", 2, 1, 20, 20),
        ("mean_12", 1, 2, 65, 65),
        ("mean_12", 2, 1, 75, 75),
        ("seasonal", 1, 2, 120, 120),
        ("seasonal", 2, 1, 120, 120),
    ]


def test_cost_change_decomposes_into_volume_mix_and_price(run):
    claims_by_month = {
        month(0): [("A", 10), ("A", 10), ("B", 100)],
        JAN: [("B", 120)] * 3 + [("C", 50)],
    }
    claims = [
        make_claim("C", "P", admit_date, amount, icd_code=code)
        for admit_date, rows in (claims_by_month | {FEB: [("A", 1)]}).items()
        for code, amount in rows
    ]
    # Volume: one extra claim at the base mean of 40. Mix: 3 * 100 plus a new code at 40 is 340, versus 160.
    columns = "month total_amount base_amount volume_effect mix_effect price_effect"
    assert run(audits.cost_change_drivers, columns, claims=claims) == [
        (JAN, 410, 120, 40, 180, 70)
    ]


def test_unpaid_claims_reserve_roll_forward_and_aging(run):
    claim_specs = [
        (1, "2025-06-30", 100),
        (1, "soon", 20),
        (1, "2025-04-01", 7),
        (3, "2024-12-01", 1),
    ]
    claims = [
        make_claim(
            "C",
            "P",
            None,
            amount,
            received_at=datetime(2025, received_month, 31),
            paid_date=paid_date,
        )
        for received_month, paid_date, amount in claim_specs
    ]
    columns = (
        "plan_code month received_amount paid_amount open_rows reserve aged_reserve"
    )
    assert run(audits.unpaid_claims_reserve, columns, claims=claims) == [
        ("unknown", JAN, 127, 0, 3, 127, 0),
        ("unknown", MAR, 1, 1, 3, 127, 0),
        ("unknown", APR, 0, 7, 2, 120, 120),
        ("unknown", JUN, 0, 100, 1, 20, 20),
    ]


def test_reconciliation_allocates_proportionally_with_equal_split_fallback(spark):
    schema = "town string, step long, month date, frequency double, total_amount double"
    segments_df = spark.createDataFrame(
        [("a", 1, AUG, 1.0, 0.0), ("b", 1, AUG, 3.0, 0.0)], schema
    )
    total_df = spark.createDataFrame([(None, 1, AUG, 8.0, 60.0)], schema).drop("town")
    assert sorted(
        reconcile_forecasts(segments_df, total_df, ["town"])
        .drop("step", "month")
        .collect()
    ) == [
        ("a", 1, 0, 2, 15, 30),
        ("b", 3, 0, 6, 5, 30),
    ]


def test_reconciled_domicile_forecasts_sum_to_portfolio_forecast(spark, sample_data):
    portfolio_forecast = dict(
        linear_forecasts.log_ridge_forecast(spark, sample_data).collect()
    )
    reconciled_df = linear_forecasts.reconciled_forecast(spark, sample_data)
    monthly_totals = (
        reconciled_df.groupBy("month").sum("frequency", "total_amount").collect()
    )
    assert len(monthly_totals) == 5
    for month_start, *actual in monthly_totals:
        expected = [
            portfolio_forecast[f"{month_start:%Y_%m}_{label}"]
            for label in ("Claim_Frequency", "Total_Claim")
        ]
        assert actual == pytest.approx(expected, abs=0.0051)
