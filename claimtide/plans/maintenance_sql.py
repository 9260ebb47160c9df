"""DuckDB SQL equivalents of the maintenance jobs."""

from claimtide.plans.portfolio_sql import HOSPITAL_COST, TARGET_MEASURES, claim_date

LATEST_CLAIM_UPDATES = """(
    SELECT * FROM claim_updates
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY update_id DESC) = 1)"""

_UPSERTED_CLAIMS = f"""
SELECT * EXCLUDE (update_id, change_type) FROM {LATEST_CLAIM_UPDATES} WHERE change_type <> 'delete'"""
_ADMIT_MONTH = f"date_trunc('month', {claim_date('admit_date')})::DATE"

MERGE_CLAIM_UPDATES = f"""
SELECT * FROM claims ANTI JOIN claim_updates USING (claim_id) UNION ALL {_UPSERTED_CLAIMS}"""

REFRESH_MONTHLY_SERIES = f"""
WITH moved AS (SELECT * FROM claims SEMI JOIN claim_updates USING (claim_id) UNION ALL {_UPSERTED_CLAIMS})
SELECT month, {TARGET_MEASURES}, {HOSPITAL_COST}, count(DISTINCT policy_id) AS unique_policies,
    coalesce(month IN (SELECT {_ADMIT_MONTH} FROM moved), false) AS refreshed
FROM (SELECT *, {_ADMIT_MONTH} AS month FROM ({MERGE_CLAIM_UPDATES}))
WHERE month IS NOT NULL GROUP BY month"""
