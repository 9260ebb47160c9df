"""Test business rules on a small synthetic portfolio with hand-computed expected results."""

from datetime import date, datetime

import pytest

from claimtide.plans import audits, preparation, series
from tests.support import make_claim, write_tables

POLICIES = [
    ("P1", "M-001", "M", "BETA", "19800101", "20200101"),
    ("P2", "M-003", "F", "ALPHA", "20000229", "20240229"),
    ("P3", "M-009", "F", "BETA", "19900615", "20100615"),
]
CLAIMS = [
    ("C1", "P1", "2025-01-10", 100, "2025-01-13", "C", "IP", "A09", 120),
    ("C2", "P1", "2025-01-31", 300, "2025-02-02", "R", "OP", "N18.5", 300),
    ("C3", "P2", "2025-03-05", 50, "2025-03-05", "C", None, None, 80),
    (None, "P1", "2025-03-20", 200, "2025-03-21", "R", "IP", "J18", 240),
    ("C5", None, "2025-04-02", 70, "2025-04-04", "C", "IP", "K35", 70),
    ("C6", "P1", None, None, None, "R", "OP", "Z00", 60),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    policy_cols = (
        "policy_id",
        "plan_code",
        "gender",
        "domicile",
        "birth_date",
        "effective_date",
    )
    claim_detail_cols = (
        "discharge_date",
        "settlement",
        "care_type",
        "icd_code",
        "hospital_cost",
    )
    return write_tables(
        tmp_path_factory.mktemp("example"),
        policies=[dict(zip(policy_cols, row)) for row in POLICIES],
        claims=[
            make_claim(*row[:4], **dict(zip(claim_detail_cols, row[4:])))
            for row in CLAIMS
        ],
    )


def test_policy_profile(spark, data_dir):
    profile_df = preparation.policy_profile(spark, data_dir).orderBy("policy_id")
    assert profile_df.select(
        "age", "gender_code", "plan_code_code", "coverage"
    ).collect() == [
        (40, 1, 0, "Worldwide"),
        (24, 0, 1, "Domestic"),
        (20, 0, 2, None),
    ]
    amount_cols = ("total_claim_amount", "avg_claim_amount", "std_claim_amount")
    care_cols = ("total_los", "inpatient_ratio", "cashless_ratio")
    assert profile_df.select("total_claims", *amount_cols, *care_cols).collect() == [
        (3, 600, 200, 100, 6, 0.5, 0.25),
        (1, 50, 50, 0, 0, 0, 1),
        (0, 0, 0, 0, 0, 0, 0),
    ]


def test_monthly_series_skips_empty_months_and_counts_non_null_claim_ids(
    spark, data_dir
):
    assert series.monthly_series(spark, data_dir).collect() == [
        (date(2025, 1, 1), 2025, 1, 2, 400, 420, 1, 200),
        (date(2025, 3, 1), 2025, 3, 1, 250, 320, 2, 250),
        (date(2025, 4, 1), 2025, 4, 1, 70, 70, 0, 70),
    ]


def test_length_of_stay_is_elapsed_days_rounded_down(spark, tmp_path):
    before_midnight = "2024-01-01 23:00:00"
    after_midnight = "2024-01-02 01:00:00"
    claims = [
        make_claim(
            "forwards", admit_date=before_midnight, discharge_date=after_midnight
        ),
        make_claim(
            "reversed", admit_date=after_midnight, discharge_date=before_midnight
        ),
    ]
    prepared_df = preparation.prepare_claims(
        spark, write_tables(tmp_path, claims=claims)
    )
    lengths_of_stay = dict(prepared_df.select("claim_id", "length_of_stay").collect())
    assert lengths_of_stay == {"forwards": 0, "reversed": -1}


def make_late_claims():
    claim_counts = {(1, 1): 2, (1, 2): 1, (1, 3): 1, (2, 2): 4, (2, 3): 2, (3, 3): 3}
    return [
        make_claim(
            admit_date=f"2025-0{admit_month}-01",
            received_at=datetime(2025, received_month, 20),
        )
        for (admit_month, received_month), count in claim_counts.items()
        for _ in range(count)
    ]


def test_future_admit_date_does_not_affect_other_months(spark, tmp_path):
    future_claim = make_claim(admit_date="2052-06-10", received_at=datetime(2025, 3, 1))
    data_dir = write_tables(tmp_path, claims=[*make_late_claims(), future_claim])
    for valuation, expected in ((None, [4, 8, 6, 1]), (date(2025, 2, 1), [3, 6])):
        completed_df = audits.completed_monthly_series(
            spark, data_dir, valuation=valuation
        )
        counts = [
            row.expected_frequency for row in completed_df.orderBy("month").collect()
        ]
        assert counts == pytest.approx(expected)


def test_recent_months_are_projected_with_historical_development_factors(
    spark, tmp_path
):
    claims = make_late_claims()
    completed_df = audits.completed_monthly_series(
        spark, write_tables(tmp_path, claims=claims)
    )
    rows = completed_df.orderBy("month").collect()
    assert [row.known_frequency for row in rows] == [4, 6, 3]
    assert [row.expected_frequency for row in rows] == pytest.approx([4, 8, 6])
    assert [row.expected_amount for row in rows] == pytest.approx([400, 800, 600])
