from decimal import Decimal

import numpy as np
import pytest

from claimtide.models.risk import add_claim_features
from claimtide.plans import preparation, risk
from claimtide.plans.portfolio import Portfolio
from tests.by_hand import rmse
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_same_rows, make_claim, write_tables

JOBS = {
    risk.claim_amount_model: ("2025", ["predicted_log", "predicted_amount"]),
    risk.frequency_severity_model: (
        "2024",
        ["predicted_frequency", "predicted_severity"],
    ),
    risk.high_risk_scores: ("2024", ["risk_score"]),
}


def test_claim_amount_model_beats_mean_baseline(spark, sample_data):
    paid_df = Portfolio(spark, sample_data).claims.where("approved_amount > 0")
    train_mean = (
        paid_df.where("year < 2025")
        .selectExpr("avg(log1p(approved_amount))")
        .first()[0]
    )
    scored = risk.claim_amount_model(spark, sample_data).toPandas()
    actual = np.log1p(scored.approved_amount.astype(float))
    assert len(scored) == paid_df.where("year >= 2025").count()
    assert rmse(actual, scored.predicted_log) < 0.6 * rmse(actual, train_mean)
    np.testing.assert_allclose(scored.predicted_amount, np.expm1(scored.predicted_log))


def test_frequency_severity_model_ranks_policies_and_is_calibrated(spark, sample_data):
    scored = risk.frequency_severity_model(spark, sample_data).toPandas()
    policy_years = preparation.policy_year_table(spark, sample_data)
    assert len(scored) == policy_years.where("year = 2024").count()
    assert scored.predicted_frequency.rank().corr(scored.claim_count.rank()) > 0.6
    assert 0.8 < scored.predicted_frequency.sum() / scored.claim_count.sum() < 1.25
    assert 0.5 < scored.predicted_total.sum() / scored.total_amount.sum() < 2
    expected_total = scored.predicted_frequency * scored.predicted_severity
    np.testing.assert_allclose(scored.predicted_total, expected_total)


def test_risk_scores_separate_top_cost_decile(spark, sample_data):
    policy_years = (
        preparation.policy_year_table(spark, sample_data)
        .toPandas()
        .set_index("policy_id")
    )
    threshold = policy_years.total_amount[policy_years.year < 2024].quantile(0.9)
    expected = policy_years.total_amount[policy_years.year == 2024] > threshold
    scored = risk.high_risk_scores(spark, sample_data).toPandas().set_index("policy_id")
    assert scored.is_high_cost.to_dict() == expected.to_dict()
    assert scored.risk_score.between(0, 1).all()
    positive_scores, negative_scores = (
        scored.risk_score[scored.is_high_cost == label].values
        for label in (True, False)
    )
    assert np.mean(positive_scores[:, None] > negative_scores) > 0.8


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_predictions_are_finite_without_target_leakage(
    spark, odd_data, tmp_path, job
):
    scored_year, prediction_cols = JOBS[job]
    tables = generate_edge_case_tables()
    tables["claims"] = [
        (
            {**row, "approved_amount": Decimal(777)}
            if (row["admit_date"] or "").startswith(scored_year)
            and (row["approved_amount"] or 0) > 0
            else row
        )
        for row in tables["claims"]
    ]
    baseline, perturbed = (
        job(spark, data_dir).select("policy_id", *prediction_cols).toArrow()
        for data_dir in (odd_data, write_tables(tmp_path, **tables))
    )
    assert baseline.num_rows > 0
    assert np.isfinite(baseline.select(prediction_cols).to_pandas()).all(axis=None)
    assert_same_rows(perturbed, baseline)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (risk.claim_amount_model, [np.log(101), 100]),
        (risk.frequency_severity_model, [1, 100]),
        (risk.high_risk_scores, [0]),
    ],
)
def test_constant_training_data_predicts_training_label(spark, tmp_path, job, expected):
    claims = [make_claim(admit_date=f"{year}-06-01") for year in range(2020, 2026)]
    policies = [{"policy_id": "P", "effective_date": "20200101"}]
    (row,) = job(
        spark, write_tables(tmp_path, claims=claims, policies=policies)
    ).collect()
    assert [row[name] for name in JOBS[job][1]] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(("seed", "copies"), [(6, 0), (13, 20_000)])
def test_frequency_severity_model_handles_outliers_and_many_duplicates(
    spark, tmp_path, seed, copies
):
    tables = generate_edge_case_tables(seed)
    tables["claims"] += [make_claim("B", "P0", "2022-03-03", 5)] * copies
    rows = risk.frequency_severity_model(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert rows
    for row in rows:
        assert 0 <= row.predicted_frequency <= 2 * len(tables["claims"])
        assert 0 < row.predicted_severity < np.inf


def test_claim_features_preserve_raw_age_and_length_of_stay(spark):
    cases = [
        (18.5, 200),
        (18.5, 90),
        (19.9, 90),
        (110.0, -2),
        (100.0, -2),
        (0.0, 0),
        (None, 0),
    ]
    df = spark.createDataFrame(cases, "age double, length_of_stay long").selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("gender", "plan_code", "domicile", "icd_category")
        ),
        *(f"0 AS {name}" for name in ("is_inpatient", "is_cashless")),
    )
    rows = add_claim_features(df).collect()
    assert (rows[0].age, rows[0].age_band, rows[0].length_of_stay) == (
        18.5,
        "18-29",
        200,
    )
    assert len({tuple(row.features.toArray()) for row in rows}) == len(cases)


def test_predicted_frequency_cap_is_configurable(spark, tmp_path):
    claims = [make_claim(admit_date=f"{year}-06-01") for year in range(2020, 2026)]
    policies = [{"policy_id": "P", "effective_date": "20200101"}]
    data_dir = write_tables(tmp_path, claims=claims, policies=policies)
    for headroom, expected in ((0.5, 0.5), (np.inf, 1)):
        (row,) = risk.frequency_severity_model(
            spark, data_dir, count_headroom=headroom
        ).collect()
        assert row.predicted_frequency == pytest.approx(expected, rel=1e-3)
