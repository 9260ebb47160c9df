"""DuckDB SQL equivalents of the jobs that process external forecasts."""

from claimtide.plans.portfolio_sql import (
    CURRENT_POLICIES,
    POLICY_SERIES,
    clip_at_zero_sql,
    expand_per_target,
)

_CLIPPED_FORECASTS = f"""(
    SELECT forecaster, policy_id, month, {expand_per_target(clip_at_zero_sql("{t}") + " AS {t}")}
    FROM outside_forecasts)"""

_HISTORICAL_ERRORS = f"""(
    SELECT *, CASE WHEN isfinite(predicted) THEN predicted - actual END AS error
    FROM (
        SELECT forecaster, month, unnest([{expand_per_target("'{t}'")}]) AS target,
            unnest([{expand_per_target("f.{t}")}]) AS predicted,
            unnest([{expand_per_target("coalesce(s.{t}, 0)")}]) AS actual
        FROM outside_forecasts f LEFT JOIN {POLICY_SERIES} s USING (policy_id, month)
        WHERE month < DATE '2025-08-01'))"""

FORECAST_ERRORS = f"""
SELECT forecaster, target, count(error) AS pairs, sqrt(avg(error ** 2)) AS rmse,
    avg(abs(error)) AS mae
FROM {_HISTORICAL_ERRORS} GROUP BY ALL"""

FORECAST_MAPE = f"""
SELECT forecaster, month, target, count(error) FILTER (actual <> 0) AS pairs,
    count(error) FILTER (actual = 0) AS zero_actuals,
    100 * avg(abs(error) / abs(nullif(actual, 0))) AS mape
FROM {_HISTORICAL_ERRORS} GROUP BY ALL"""

BLEND_FORECASTS = f"""
SELECT policy_id, month, count(*) AS forecasters,
    {expand_per_target("sum(weight * {t}) / sum(weight) FILTER ({t} IS NOT NULL) AS {t}")}
FROM (
    SELECT *, CASE forecaster WHEN 'actuary' THEN 4 WHEN 'underwriter' THEN 3
        WHEN 'reinsurer' THEN 2 ELSE 1 END AS weight
    FROM {_CLIPPED_FORECASTS})
GROUP BY policy_id, month"""

BLEND_BY_PAST_ERROR = f"""
WITH usable AS (SELECT * FROM {_CLIPPED_FORECASTS} WHERE total_amount IS NOT NULL),
weights AS (
    SELECT forecaster, policy_id,
        1 / (1 + avg((f.total_amount - coalesce(s.total_amount, 0)) ** 2)) AS weight
    FROM usable f LEFT JOIN {POLICY_SERIES} s USING (policy_id, month)
    WHERE month < DATE '2025-08-01' GROUP BY ALL)
SELECT policy_id, month, count(*) AS forecasters,
    sum(weight * total_amount) / sum(weight) AS total_amount,
    max(weight) / sum(weight) AS top_weight_share
FROM usable JOIN weights USING (forecaster, policy_id)
WHERE month >= DATE '2025-08-01' GROUP BY policy_id, month"""

FORECAST_INTERVALS = f"""
WITH sizes AS (
    SELECT policy_id, sum(frequency) AS size FROM {POLICY_SERIES}
    WHERE date_diff('month', month, (SELECT min(month) FROM outside_forecasts)) BETWEEN 1 AND 3
    GROUP BY policy_id),
positive AS (
    SELECT *, CASE WHEN size >= 15 THEN 3 WHEN size >= 9 THEN 2 WHEN size >= 3 THEN 1 ELSE 0 END
        AS size_class
    FROM {_CLIPPED_FORECASTS} LEFT JOIN sizes USING (policy_id) WHERE total_amount > 0),
record AS (
    SELECT forecaster, size_class,
        quantile_cont(coalesce(s.total_amount, 0) / f.total_amount, [0.1, 0.9]) AS q
    FROM positive f LEFT JOIN {POLICY_SERIES} s USING (policy_id, month)
    WHERE month < DATE '2025-08-01' GROUP BY ALL)
SELECT forecaster, policy_id, month, size_class, total_amount,
    total_amount * q[1] AS low, total_amount * q[2] AS high
FROM positive LEFT JOIN record USING (forecaster, size_class) WHERE month >= DATE '2025-08-01'
"""

FREQUENCY_SEVERITY_TOTAL = f"""
SELECT forecaster, policy_id, month, frequency * severity AS product_total,
    total_amount AS direct_total, product_total - direct_total AS gap,
    gap / nullif(direct_total, 0) AS relative_gap
FROM {_CLIPPED_FORECASTS}"""

RESERVE_ESTIMATE = f"""
SELECT *, sum(total_amount) OVER (PARTITION BY forecaster, plan_code ORDER BY month) AS reserve
FROM (
    SELECT forecaster, coalesce(plan_code, 'unknown') AS plan_code, month,
        count(*) AS policy_count, sum(total_amount) AS total_amount
    FROM {_CLIPPED_FORECASTS} LEFT JOIN {CURRENT_POLICIES} USING (policy_id)
    WHERE month >= DATE '2025-08-01' AND total_amount IS NOT NULL GROUP BY ALL)"""

ACTUALS_WITH_FORECAST = f"""
SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY month) - 1 AS trend
FROM (
    SELECT *, 'actual' AS kind FROM {POLICY_SERIES} WHERE month < DATE '2025-08-01'
    UNION ALL BY NAME
    SELECT * EXCLUDE (forecaster), 'forecast' AS kind FROM {_CLIPPED_FORECASTS}
    WHERE forecaster = 'actuary' AND month >= DATE '2025-08-01')"""

FORECAST_LONG_EXPORT = f"""
SELECT forecaster, policy_id,
    strftime(month, '%Y_%m_') || unnest(['Claim_Frequency', 'Claim_Severity', 'Total_Claim']) AS id,
    unnest([{expand_per_target("round_even({t} * 100, 0) / 100")}]) AS value
FROM {_CLIPPED_FORECASTS}"""

FORECAST_SUMMARY = f"""
WITH hundredths AS (
    SELECT forecaster, month, count(*) FILTER (is_usable) AS policy_count,
        coalesce(sum(round_even(frequency * 100, 0)::HUGEINT) FILTER (is_usable), 0) AS frequency,
        coalesce(sum(round_even(total_amount * 100, 0)::HUGEINT) FILTER (is_usable), 0)
            AS total_amount
    FROM (SELECT *, frequency + total_amount IS NOT NULL AS is_usable FROM {_CLIPPED_FORECASTS})
    GROUP BY forecaster, month),
divided AS (
    SELECT *, (200 * total_amount + frequency) // nullif(2 * frequency, 0) AS half_up,
        (200 * total_amount + frequency) % nullif(2 * frequency, 0) = 0 AS is_tie,
        coalesce(half_up - if(is_tie, half_up % 2, 0), 0) AS severity
    FROM hundredths)
SELECT forecaster, strftime(month, '%Y-%m') AS month_label, policy_count,
    {expand_per_target("printf('%,d.%02d', ({t} // 100)::BIGINT, ({t} % 100)::BIGINT) AS {t}_text")}
FROM divided"""
