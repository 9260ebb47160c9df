"""DuckDB SQL fragments shared by the jobs' SQL definitions."""

from claimtide.schema import TARGETS


def claim_date(column: str) -> str:
    """Build SQL that parses a claim timestamp, or gives null unless it round-trips in 1900-2099."""
    parsed = f"TRY_CAST({column} AS TIMESTAMP)"
    formatted = (
        f"strftime({parsed}, '%Y-%m-%d'), strftime({parsed}, '%Y-%m-%d %H:%M:%S')"
    )
    round_trips = f"{column} IN ({formatted})"
    return f"CASE WHEN year({parsed}) BETWEEN 1900 AND 2099 AND {round_trips} THEN {parsed} END"


def policy_date(column: str) -> str:
    """Build SQL that parses a policy date, or gives null unless it round-trips in 1900-2099."""
    parsed = f"try_strptime({column}, '%Y%m%d')::DATE"
    round_trips = f"strftime({parsed}, '%Y%m%d') = {column}"
    return f"CASE WHEN year({parsed}) BETWEEN 1900 AND 2099 AND {round_trips} THEN {parsed} END"


def expand_per_target(template: str) -> str:
    """Substitute each target for ``{t}`` in the template and join the results with commas."""
    return ", ".join(template.format(t=target) for target in TARGETS)


def clip_at_zero_sql(column: str) -> str:
    """Build SQL that clips a forecast value at zero, or gives null if missing or non-finite."""
    return f"CASE WHEN isfinite({column}) THEN greatest({column}, 0) END"


TOTAL_AMOUNT = "coalesce(sum(approved_amount), 0)::DOUBLE"
HOSPITAL_COST = "coalesce(sum(hospital_cost), 0)::DOUBLE AS total_hospital_cost"
TARGET_MEASURES = f"""
    count(claim_id) AS frequency,
    coalesce({TOTAL_AMOUNT} / nullif(count(claim_id), 0), 0) AS severity,
    {TOTAL_AMOUNT} AS total_amount"""

TYPED_CLAIMS = f"""(
    SELECT *, date_trunc('month', admit_date)::DATE AS month,
        floor((epoch(discharge_date) - epoch(admit_date)) / 86400)::BIGINT AS length_of_stay,
        coalesce(settlement = 'C', false)::BIGINT AS is_cashless,
        coalesce(care_type = 'IP', false)::BIGINT AS is_inpatient,
        CASE WHEN icd_code <> '' THEN icd_code[1] ELSE 'n' END AS icd_category
    FROM (
        SELECT * REPLACE (
            {claim_date("admit_date")} AS admit_date,
            {claim_date("discharge_date")} AS discharge_date,
            {claim_date("paid_date")} AS paid_date)
        FROM claims))"""

DATED_CLAIMS = f"(SELECT * FROM {TYPED_CLAIMS} WHERE month IS NOT NULL)"

TYPED_POLICIES = f"""(
    SELECT *, (effective_date - birth_date) / 365.25::DOUBLE AS age,
        CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN '0-17'
            WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            ELSE '60+' END AS age_band,
        CASE plan_code WHEN 'M-001' THEN 'Worldwide' WHEN 'M-002' THEN 'Asia'
            WHEN 'M-003' THEN 'Domestic' END AS coverage
    FROM (
        SELECT * REPLACE (
            {policy_date("birth_date")} AS birth_date,
            {policy_date("effective_date")} AS effective_date)
        FROM policies))"""

CURRENT_POLICIES = f"""(
    SELECT * FROM {TYPED_POLICIES} WHERE policy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY policy_id
        ORDER BY effective_date DESC NULLS LAST, plan_code DESC NULLS LAST,
            domicile DESC NULLS LAST, gender DESC NULLS LAST, birth_date DESC NULLS LAST) = 1)"""

POLICIES_WITH_COST = f"""(
    SELECT p.*, coalesce(claim_count, 0) AS claim_count, coalesce(amount, 0) AS amount
    FROM {CURRENT_POLICIES} p LEFT JOIN (
        SELECT policy_id, count(claim_id) AS claim_count, sum(approved_amount) AS amount
        FROM claims GROUP BY policy_id) USING (policy_id))"""

TOTAL_SERIES = f"(SELECT month, {TARGET_MEASURES} FROM {DATED_CLAIMS} GROUP BY month)"

POLICY_SERIES = f"""(
    SELECT policy_id, month, {TARGET_MEASURES}
    FROM {DATED_CLAIMS} WHERE policy_id IS NOT NULL GROUP BY policy_id, month)"""

DOMICILE_SERIES = f"""(
    SELECT domicile, month, {TARGET_MEASURES}
    FROM {DATED_CLAIMS} JOIN {CURRENT_POLICIES} USING (policy_id)
    WHERE domicile IS NOT NULL GROUP BY domicile, month)"""
