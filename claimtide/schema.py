"""Input table schemas and the column names of forecast targets and features."""

MONEY_TYPE = "decimal(18,4)"

POLICIES_SCHEMA = (
    "policy_id string, plan_code string, gender string, domicile string, "
    "birth_date string, effective_date string"
)
CLAIMS_SCHEMA = (
    "claim_id string, policy_id string, admit_date string, discharge_date string, "
    "paid_date string, settlement string, care_type string, icd_code string, "
    f"approved_amount {MONEY_TYPE}, hospital_cost {MONEY_TYPE}, received_at timestamp_ntz"
)
CLAIM_UPDATES_SCHEMA = f"update_id bigint, change_type string, {CLAIMS_SCHEMA}"
EXTERNAL_FORECASTS_SCHEMA = (
    "forecaster string, policy_id string, month date, "
    "frequency double, severity double, total_amount double"
)
SCORER_WEIGHTS_SCHEMA = "target string, feature string, weight double"

TABLE_SCHEMAS = {
    "policies": POLICIES_SCHEMA,
    "claims": CLAIMS_SCHEMA,
    "claim_updates": CLAIM_UPDATES_SCHEMA,
    "outside_forecasts": EXTERNAL_FORECASTS_SCHEMA,
    "scorer_weights": SCORER_WEIGHTS_SCHEMA,
}

POLICY_DATE_COLUMNS = ("birth_date", "effective_date")
STAY_DATE_COLUMNS = ("admit_date", "discharge_date")
CLAIM_DATE_COLUMNS = (*STAY_DATE_COLUMNS, "paid_date")

TARGETS = ("frequency", "severity", "total_amount")
GROWTH_TARGETS = ("frequency", "severity")
LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6, 12)
MONTHS_PER_YEAR = 12

HISTORY_FEATURES = tuple(
    f"{target}_{suffix}"
    for target in TARGETS
    for suffix in (
        *(f"lag_{lag}" for lag in LAGS),
        *(
            f"{statistic}_{window}"
            for window in ROLLING_WINDOWS
            for statistic in ("mean", "std")
        ),
    )
)
GROWTH_FEATURES = tuple(f"{target}_yoy" for target in GROWTH_TARGETS)
FEATURES = (
    "year",
    "month_num",
    *HISTORY_FEATURES,
    "month_sin",
    "month_cos",
    "trend",
    *GROWTH_FEATURES,
)
