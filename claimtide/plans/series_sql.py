"""DuckDB SQL equivalents of the series jobs."""

from claimtide.plans.portfolio_sql import (
    CURRENT_POLICIES,
    DATED_CLAIMS,
    DOMICILE_SERIES,
    HOSPITAL_COST,
    POLICY_SERIES,
    TARGET_MEASURES,
    expand_per_target,
)

MONTHLY_SERIES = f"""
SELECT month, year(month) AS year, month(month) AS month_num, {TARGET_MEASURES}, {HOSPITAL_COST},
    count(DISTINCT policy_id) AS unique_policies
FROM {DATED_CLAIMS} GROUP BY month ORDER BY month"""

POLICY_MONTHLY_SERIES = f"""
SELECT policy_id, month, {TARGET_MEASURES}, {HOSPITAL_COST}
FROM {DATED_CLAIMS} WHERE policy_id IS NOT NULL GROUP BY policy_id, month"""

SEGMENT_MONTHLY_SERIES = f"""
SELECT domicile, plan_code, month, {TARGET_MEASURES}, {HOSPITAL_COST},
    count(DISTINCT policy_id) AS unique_policies
FROM {DATED_CLAIMS} JOIN {CURRENT_POLICIES} USING (policy_id)
WHERE domicile IS NOT NULL AND plan_code IS NOT NULL GROUP BY domicile, plan_code, month"""

GAP_FILLED_SERIES = f"""
WITH points AS {POLICY_SERIES},
calendar AS (
    SELECT policy_id, unnest(generate_series(
        min(month), (SELECT max(month) FROM points), INTERVAL 1 MONTH))::DATE AS calendar_month
    FROM points GROUP BY policy_id)
SELECT c.policy_id, calendar_month AS month, p.month IS NOT NULL AS observed,
    {expand_per_target("coalesce({t}, 0) AS {t}")}
FROM calendar c LEFT JOIN points p ON c.policy_id = p.policy_id AND calendar_month = p.month"""

RECENT_HISTORY = f"""
SELECT *, row_number() OVER (PARTITION BY domicile ORDER BY month DESC) AS recency
FROM {DOMICILE_SERIES} QUALIFY recency <= 6"""

HOLDOUT_SPLIT = f"""
SELECT *, CASE WHEN split = 'holdout'
    THEN row_number() OVER (PARTITION BY policy_id, split ORDER BY month) END AS step
FROM (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY policy_id ORDER BY month DESC) <= 5
        THEN 'holdout' ELSE 'train' END AS split
    FROM {POLICY_SERIES})"""
