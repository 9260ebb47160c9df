"""DuckDB SQL equivalents of the exact (non-approximate) exploration jobs."""

from claimtide.plans.features_sql import POLICY_FEATURE_TABLE
from claimtide.plans.portfolio_sql import (
    CURRENT_POLICIES,
    DATED_CLAIMS,
    POLICIES_WITH_COST,
    TARGET_MEASURES,
    TOTAL_AMOUNT,
    TYPED_CLAIMS,
    expand_per_target,
)
from claimtide.schema import FEATURES, TARGETS

_ATTRIBUTES = ("gender", "age_band", "domicile", "plan_code")
_TERMS = (*_ATTRIBUTES, "gender*plan_code", "age_band*plan_code", "domicile*plan_code")

AMOUNT_DISTRIBUTION = """
SELECT care_type, count(*) AS amounts, avg(x) AS mean_amount, stddev_samp(x) AS std_amount,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.99) AS p99,
    CASE WHEN min(x) < max(x) THEN avg(gap ** 3) / avg(gap ** 2) ** 1.5 END AS skewness
FROM (
    SELECT care_type, approved_amount::DOUBLE AS x, x - avg(x) OVER (PARTITION BY care_type) AS gap
    FROM claims WHERE approved_amount IS NOT NULL)
GROUP BY care_type"""

DEMOGRAPHIC_PROFILE = f"WITH costs AS {POLICIES_WITH_COST}" + " UNION ALL ".join(f"""
    SELECT '{attribute}' AS dimension, {attribute} AS value, count(*) AS policy_count,
        sum(claim_count)::BIGINT AS claim_count, sum(amount)::DOUBLE AS total_amount,
        avg(claim_count) AS claims_per_policy,
        coalesce(total_amount / nullif(sum(claim_count), 0), 0) AS severity
    FROM costs GROUP BY {attribute}""" for attribute in _ATTRIBUTES)

SEASONAL_PROFILE = f"""
SELECT icd_category, month(month) AS month_num, count(*) AS points,
    {expand_per_target("avg({t}) / nullif(max(usual_{t}), 0) AS {t}_index")}
FROM (
    SELECT *, {expand_per_target("avg({t}) OVER (PARTITION BY icd_category) AS usual_{t}")}
    FROM (SELECT icd_category, month, {TARGET_MEASURES} FROM {DATED_CLAIMS} GROUP BY ALL))
GROUP BY ALL"""

DIAGNOSIS_MIX = f"""
SELECT year(month) AS year, icd_category, {TARGET_MEASURES},
    count(DISTINCT policy_id) AS unique_policies, avg(is_inpatient) AS inpatient_ratio,
    {TOTAL_AMOUNT} / nullif(sum(sum(approved_amount)) OVER (PARTITION BY year(month)), 0) AS amount_share
FROM {DATED_CLAIMS} GROUP BY year(month), icd_category"""

CARE_PROFILE = f"""
SELECT is_inpatient, is_cashless, count(*) AS claim_rows, avg(length_of_stay) AS avg_los,
    count(paid_date) AS paid_rows,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay,
    sum(approved_amount) FILTER (hospital_cost IS NOT NULL)::DOUBLE
        / nullif(sum(hospital_cost) FILTER (approved_amount IS NOT NULL), 0) AS approved_share
FROM (
    SELECT *, floor((epoch(paid_date) - epoch(discharge_date)) / 86400) AS delay
    FROM {TYPED_CLAIMS})
GROUP BY ALL"""

CLAIM_RATE_PER_POLICY = f"""
WITH dated AS {DATED_CLAIMS}
SELECT plan_code, m.month, count(DISTINCT p.policy_id) AS policy_count,
    count(claim_id) AS frequency, {TOTAL_AMOUNT} AS total_amount,
    frequency / policy_count AS claims_per_policy, total_amount / policy_count AS amount_per_policy
FROM {CURRENT_POLICIES} p
JOIN (SELECT DISTINCT month FROM dated) m ON date_trunc('month', effective_date) <= m.month
LEFT JOIN dated c ON c.policy_id = p.policy_id AND c.month = m.month
WHERE plan_code IS NOT NULL GROUP BY plan_code, m.month"""

COST_CONCENTRATION = """
SELECT bucket, count(*) AS policy_count, sum(total)::DOUBLE AS total_amount,
    min(total)::DOUBLE AS min_total,
    (sum(sum(total)) OVER (ORDER BY bucket))::DOUBLE
        / nullif(sum(sum(total)) OVER (), 0) AS cumulative_share
FROM (
    SELECT total,
        100 * (row_number() OVER (ORDER BY total DESC, policy_id) - 1) // count(*) OVER () + 1
            AS bucket
    FROM (
        SELECT policy_id, coalesce(sum(approved_amount), 0) AS total
        FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id))
GROUP BY bucket"""

HIGH_RISK_POLICIES = f"""
SELECT row_number() OVER (PARTITION BY plan_code ORDER BY amount DESC, policy_id) AS rank,
    plan_code, policy_id, domicile, claim_count AS total_claims,
    amount::DOUBLE AS total_claim_amount
FROM {POLICIES_WITH_COST} WHERE plan_code IS NOT NULL QUALIFY rank <= 100"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    UNPIVOT (
        SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (policy_id, month))::DOUBLE
        FROM ({POLICY_FEATURE_TABLE}))
    ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE x),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.x, b.x) AS correlation
    FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)),
names AS (SELECT unnest({[*TARGETS, *FEATURES]}))
SELECT * FROM names a(column_a) JOIN names b(column_b) ON column_a < column_b
LEFT JOIN measured USING (column_a, column_b)"""

INTERACTION_SIGNAL = f"""
WITH labelled AS (SELECT *, ln(1 + greatest(amount, 0)) AS y FROM {POLICIES_WITH_COST})
""" + " UNION ALL ".join(
    f"""
    SELECT '{term}' AS term, count(*) AS cells,
        sum(size * (mean - (SELECT avg(y) FROM labelled)) ** 2)
            / (SELECT count(*) * var_pop(y) FROM labelled HAVING min(y) < max(y)) AS explained
    FROM (
        SELECT count(*) AS size, avg(y) AS mean
        FROM labelled GROUP BY {term.replace("*", ", ")})""" for term in _TERMS
)
