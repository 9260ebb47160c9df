"""DuckDB SQL equivalents of the preparation jobs."""

from claimtide.plans.portfolio_sql import CURRENT_POLICIES, TYPED_CLAIMS, TYPED_POLICIES

_MEASURES = {
    "total_claims": "count(claim_id)",
    "total_claim_amount": "sum(approved_amount)::DOUBLE",
    "avg_claim_amount": "avg(approved_amount)",
    "std_claim_amount": "stddev_samp(approved_amount)",
    "min_claim": "min(approved_amount)::DOUBLE",
    "max_claim": "max(approved_amount)::DOUBLE",
    "total_hospital_cost": "sum(hospital_cost)::DOUBLE",
    "avg_hospital_cost": "avg(hospital_cost)",
    "total_los": "sum(length_of_stay)::BIGINT",
    "avg_los": "avg(length_of_stay)",
    "inpatient_ratio": "avg(is_inpatient)",
    "cashless_ratio": "avg(is_cashless)",
}
_CATEGORIES = ("gender", "plan_code", "domicile")
_CATEGORY_CODES = ", ".join(
    f"coalesce(list_position({name}_values, {name}) - 1, len({name}_values), 0)::BIGINT"
    f" AS {name}_code"
    for name in _CATEGORIES
)
_VALUE_LISTS = ", ".join(
    f"list_sort(list_distinct(list({name}))) AS {name}_values" for name in _CATEGORIES
)
_HAS_UNSEEN = " OR ".join(
    f"({name} IS NOT NULL AND list_position({name}_values, {name}) IS NULL)"
    for name in _CATEGORIES
)

PREPARE_CLAIMS = f"""
SELECT * EXCLUDE (settlement, care_type, icd_code, received_at),
    year(month) AS year, month(month) AS month_num
FROM {TYPED_CLAIMS}"""

POLICY_CLAIM_STATS = f"""
SELECT policy_id, {", ".join(f"coalesce({sql}, 0) AS {name}" for name, sql in _MEASURES.items())}
FROM {TYPED_CLAIMS} WHERE policy_id IS NOT NULL GROUP BY policy_id"""

POLICY_PROFILE = f"""
SELECT policy_id, plan_code, gender, domicile, birth_date, effective_date, coalesce(age, 0) AS age,
    {_CATEGORY_CODES}, coverage, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _MEASURES)}
FROM {TYPED_POLICIES} LEFT JOIN ({POLICY_CLAIM_STATS}) USING (policy_id),
    (SELECT {_VALUE_LISTS} FROM policies)"""

ENRICH_CLAIMS = f"""
SELECT claim_id, c.policy_id, month, approved_amount, p.policy_id IS NOT NULL AS has_policy,
    plan_code, gender, domicile, coverage, age
FROM {TYPED_CLAIMS} c LEFT JOIN {CURRENT_POLICIES} p ON c.policy_id = p.policy_id"""

ENCODE_NEW_POLICIES = f"""
SELECT policy_id, gender, plan_code, domicile, {_CATEGORY_CODES}, {_HAS_UNSEEN} AS has_unseen
FROM policies, (SELECT {_VALUE_LISTS} FROM {TYPED_POLICIES} WHERE year(effective_date) < 2025)"""

INTERACTION_FEATURES = f"""
SELECT policy_id, age, age_band,
    coalesce(gender, 'unknown') || plan_suffix AS gender_x_plan,
    age_band || plan_suffix AS age_band_x_plan,
    coalesce(domicile, 'unknown') || plan_suffix AS domicile_x_plan,
    age * (plan_suffix = '|M-001')::INT AS age_x_worldwide,
    age * (plan_suffix = '|M-002')::INT AS age_x_asia,
    age * (plan_suffix = '|M-003')::INT AS age_x_domestic
FROM (SELECT *, '|' || coalesce(plan_code, 'unknown') AS plan_suffix FROM {TYPED_POLICIES})"""

AMOUNT_QUANTILE_BINS = """
WITH sorted AS (
    SELECT list(approved_amount::DECIMAL(30,4) ORDER BY approved_amount) AS v, count(*) - 1 AS n
    FROM claims WHERE approved_amount IS NOT NULL),
deciles AS (
    SELECT list(v[k * n // 10 + 1]
        + (v[(k * n + 9) // 10 + 1] - v[k * n // 10 + 1]) * (k * n % 10) * 0.1) AS edges
    FROM sorted, range(1, 10) tenths(k))
SELECT claim_id, approved_amount,
    CASE WHEN approved_amount IS NOT NULL THEN len(passed) END AS amount_bin,
    list_max(passed)::DOUBLE AS lower_edge
FROM (SELECT *, [e FOR e IN edges IF e <= approved_amount] AS passed FROM claims, deciles)"""

LOG_AMOUNTS = """
SELECT claim_id, approved_amount, hospital_cost,
    CASE WHEN approved_amount > -1 THEN ln(1 + approved_amount) END AS log_approved,
    CASE WHEN hospital_cost > -1 THEN ln(1 + hospital_cost) END AS log_hospital_cost,
    exp(log_approved) - 1 AS restored_approved
FROM claims"""

ROBUST_SCALE_AMOUNTS = """
SELECT claim_id, c.care_type, approved_amount, hospital_cost,
    (approved_amount - a[2]) / coalesce(nullif(a[3] - a[1], 0), 1) AS scaled_approved,
    (hospital_cost - h[2]) / coalesce(nullif(h[3] - h[1], 0), 1) AS scaled_hospital_cost
FROM claims c JOIN (
    SELECT care_type, quantile_cont(approved_amount::DOUBLE, [0.25, 0.5, 0.75]) AS a,
        quantile_cont(hospital_cost::DOUBLE, [0.25, 0.5, 0.75]) AS h
    FROM claims GROUP BY care_type) q ON c.care_type IS NOT DISTINCT FROM q.care_type"""

POLICY_YEAR_TABLE = f"""
SELECT p.policy_id, y AS year, plan_code, gender, domicile, age,
    count(claim_id) FILTER (year(month) = y - 1) AS prior_claim_count,
    coalesce(sum(approved_amount) FILTER (year(month) = y - 1), 0)::DOUBLE AS prior_total_amount,
    count(*) FILTER (year(month) = y - 1 AND care_type = 'IP') AS prior_inpatient_rows,
    count(claim_id) FILTER (year(month) = y) AS claim_count,
    coalesce(sum(approved_amount) FILTER (year(month) = y), 0)::DOUBLE AS total_amount
FROM {CURRENT_POLICIES} p
JOIN range(2021, 2025) years(y) ON make_date(y, 1, 1) >= effective_date
LEFT JOIN {TYPED_CLAIMS} c ON c.policy_id = p.policy_id
GROUP BY ALL"""
