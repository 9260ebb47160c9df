"""DuckDB SQL reference implementations of the audit jobs."""

from claimtide.plans.portfolio_sql import (
    CURRENT_POLICIES,
    DATED_CLAIMS,
    TARGET_MEASURES,
    TOTAL_AMOUNT,
    TOTAL_SERIES,
    TYPED_CLAIMS,
    claim_date,
    policy_date,
)
from claimtide.schema import CLAIM_DATE_COLUMNS, POLICY_DATE_COLUMNS

_CLAIMS_WITH_QUALITY_CHECKS = f"""(
    SELECT *, (SELECT count(*) FROM policies p WHERE p.policy_id = c.policy_id) AS listings,
        count(claim_id) OVER (PARTITION BY claim_id) AS filings
    FROM {TYPED_CLAIMS} c)"""

_QUALITY_RULES = {
    "no_claim_id": "claim_id IS NULL",
    "no_policy_id": "policy_id IS NULL",
    "repeated_claim_id": "filings > 1",
    "unknown_policy": "policy_id IS NOT NULL AND listings = 0",
    "repeated_policy": "listings > 1",
    "undated": "month IS NULL",
    "negative_stay": "length_of_stay < 0",
    "no_amount": "approved_amount IS NULL",
}
_RECONCILIATION_SOURCES = {
    "monthly_series": "checked WHERE month IS NOT NULL",
    "undated": "checked WHERE month IS NULL",
    "unmatched": "checked WHERE listings = 0",
    "multiplied": "(SELECT *, unnest(range(1, listings)) FROM checked)",
    "policy_profile": "claims JOIN policies USING (policy_id)",
}

DATASET_SUMMARY = f"""
SELECT (SELECT count(*) FROM policies) AS policy_rows, count(*) AS claim_rows,
    count(month) AS dated_claim_rows, min(month) AS first_month, max(month) AS last_month,
    count(DISTINCT month) AS months
FROM {TYPED_CLAIMS}"""

UNREADABLE_DATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
        count(*) AS occurrences, {column != "paid_date"} AS is_strict
    FROM {table} WHERE {column} IS NOT NULL AND {parse_date(column)} IS NULL GROUP BY {column}"""
    for table, columns, parse_date in (
        ("policies", POLICY_DATE_COLUMNS, policy_date),
        ("claims", CLAIM_DATE_COLUMNS, claim_date),
    )
    for column in columns
)

CLAIM_QUALITY_REPORT = f"WITH checked AS {_CLAIMS_WITH_QUALITY_CHECKS}" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(*) AS claim_rows, {TOTAL_AMOUNT} AS total_amount,
        count(*) / (SELECT greatest(count(*), 1) FROM claims) AS row_share
    FROM checked WHERE {violation_condition}"""
    for rule, violation_condition in _QUALITY_RULES.items()
)

RECONCILE_TOTALS = f"WITH checked AS {_CLAIMS_WITH_QUALITY_CHECKS}" + " UNION ALL ".join(
    f" SELECT '{item}' AS item, count(claim_id) AS claim_count, {TOTAL_AMOUNT} AS total_amount FROM {source}"
    for item, source in _RECONCILIATION_SOURCES.items()
)

DEDUPLICATED_MONTHLY_SERIES = f"""
SELECT month, count(claim_id) FILTER (is_kept) AS frequency,
    coalesce(sum(approved_amount) FILTER (is_kept), 0)::DOUBLE AS total_amount,
    coalesce(total_amount / nullif(frequency, 0), 0) AS severity,
    count(*) FILTER (NOT is_kept) AS dropped_rows,
    coalesce(sum(approved_amount) FILTER (NOT is_kept), 0)::DOUBLE AS dropped_amount
FROM (
    SELECT *, claim_id IS NULL OR row_number() OVER (PARTITION BY claim_id
        ORDER BY received_at DESC, approved_amount DESC NULLS LAST, admit_date DESC) = 1 AS is_kept
    FROM {DATED_CLAIMS})
GROUP BY month"""

LATE_CLAIM_DEVELOPMENT = f"""
SELECT month, months_late, frequency, amount::DOUBLE AS total_amount,
    (sum(frequency) OVER so_far)::BIGINT AS known_frequency,
    (sum(amount) OVER so_far)::DOUBLE AS known_amount,
    known_frequency / nullif(sum(frequency) OVER (PARTITION BY month), 0) AS known_share
FROM (
    SELECT month, greatest(date_diff('month', month, received_at), 0) AS months_late,
        count(claim_id) AS frequency, coalesce(sum(approved_amount), 0) AS amount
    FROM {DATED_CLAIMS} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY month ORDER BY months_late)"""

COMPLETED_MONTHLY_SERIES = f"""
WITH cells AS (
    SELECT *, date_diff('month', month, (SELECT max(received_at) FROM claims)) AS age
    FROM ({LATE_CLAIM_DEVELOPMENT})),
steps AS (
    SELECT delay,
        sum(frequency) / nullif(sum(frequency) FILTER (months_late < delay), 0) AS count_growth,
        sum(total_amount) / nullif(sum(total_amount) FILTER (months_late < delay), 0)
            AS amount_growth
    FROM (SELECT *, unnest(generate_series(months_late, age)) AS delay FROM cells) GROUP BY delay)
SELECT month, known_frequency, known_amount,
    known_frequency * coalesce(product(count_growth), 1) AS expected_frequency,
    known_amount * coalesce(product(amount_growth), 1) AS expected_amount
FROM (SELECT * FROM cells QUALIFY months_late = max(months_late) OVER (PARTITION BY month))
LEFT JOIN steps ON delay > age AND age >= 0 GROUP BY month, known_frequency, known_amount"""

UNPAID_CLAIMS_RESERVE = f"""
WITH spells AS (
    SELECT coalesce(plan_code, 'unknown') AS plan_code, coalesce(approved_amount, 0) AS amount,
        date_trunc('month', received_at)::DATE AS opened,
        if(paid_date IS NULL, NULL, greatest(date_trunc('month', paid_date)::DATE, opened))
            AS closed
    FROM {TYPED_CLAIMS} LEFT JOIN {CURRENT_POLICIES} USING (policy_id)),
months AS (SELECT DISTINCT plan_code, unnest([opened, closed]) AS month FROM spells),
stands AS (
    SELECT *, closed IS NULL OR closed > month AS is_open
    FROM months JOIN spells USING (plan_code) WHERE opened <= month)
SELECT plan_code, month, sum(if(opened = month, amount, 0))::DOUBLE AS received_amount,
    sum(if(closed = month, amount, 0))::DOUBLE AS paid_amount,
    count(*) FILTER (is_open) AS open_rows, sum(if(is_open, amount, 0))::DOUBLE AS reserve,
    sum(if(is_open AND date_diff('month', opened, month) >= 3, amount, 0))::DOUBLE AS aged_reserve
FROM stands GROUP BY ALL"""

COST_CHANGE_DRIVERS = f"""
WITH cells AS (
    SELECT month, is_inpatient, icd_category, {TARGET_MEASURES} FROM {DATED_CLAIMS} GROUP BY ALL),
months AS (
    SELECT now.month, now.frequency, now.total_amount, base.frequency AS base_frequency,
        base.total_amount AS base_amount, base.severity AS base_severity
    FROM {TOTAL_SERIES} now JOIN {TOTAL_SERIES} base ON now.month = base.month + INTERVAL 1 YEAR
    WHERE base.frequency > 0),
costs AS (
    SELECT now.month, sum(now.frequency * coalesce(base.severity, base_severity)) AS repriced
    FROM cells now JOIN months USING (month) LEFT JOIN cells base
        ON now.month = base.month + INTERVAL 1 YEAR AND base.frequency > 0
        AND (now.is_inpatient, now.icd_category) = (base.is_inpatient, base.icd_category)
    GROUP BY ALL)
SELECT month, total_amount, base_amount,
    (frequency - base_frequency) * base_severity AS volume_effect,
    repriced - frequency * base_severity AS mix_effect, total_amount - repriced AS price_effect
FROM months JOIN costs USING (month)"""
