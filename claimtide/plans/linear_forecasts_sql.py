"""DuckDB SQL equivalents of the fixed-weight linear model and exponential smoothing jobs."""

from claimtide.plans.features_sql import (
    FIRST_STEP_FEATURES,
    LATER_STEP_FEATURES,
    POLICY_FEATURE_TABLE,
    POLICY_HISTORIES,
)
from claimtide.plans.portfolio_sql import POLICY_SERIES, expand_per_target
from claimtide.schema import FEATURES

_TERMS = ["intercept", *FEATURES]
_WEIGHT_LISTS = expand_per_target(
    "(SELECT list(coalesce(weight, 0) ORDER BY position) FROM terms"
    " LEFT JOIN scorer_weights ON feature = term AND target = '{t}') AS w_{t}"
)
_SCORER_CTES = f"""
terms AS (SELECT unnest({_TERMS}) AS term, unnest(range({len(_TERMS)})) AS position),
rules AS MATERIALIZED (SELECT {_WEIGHT_LISTS})"""
_SCORE = f"greatest(list_dot_product([1, {', '.join(FEATURES)}]::DOUBLE[], w_{{t}}), 0)"


def _forecast_step_sql(step: int) -> str:
    """Build the CTE that appends the predictions for ``step`` to the ``f_<target>`` lists."""
    return f"""
after_{step} AS MATERIALIZED (
    SELECT policy_id, n, {expand_per_target(f"h_{{t}}, list_append(f_{{t}}, {_SCORE}) AS f_{{t}}")}
    FROM rules, (
        SELECT *, {FIRST_STEP_FEATURES if step == 1 else LATER_STEP_FEATURES}
        FROM (SELECT *, {step} AS step, make_date(2025, {7 + step}, 1) AS month
            FROM after_{step - 1})))"""


SCORE_FEATURE_ROWS = f"""
WITH {_SCORER_CTES}
SELECT policy_id, month, {expand_per_target(_SCORE + " AS predicted_{t}")}
FROM ({POLICY_FEATURE_TABLE}), rules"""

RECURSIVE_LINEAR_FORECAST = f"""
WITH {_SCORER_CTES},
after_0 AS (SELECT *, {expand_per_target("[]::DOUBLE[] AS f_{t}")} FROM {POLICY_HISTORIES}),
{",".join(_forecast_step_sql(step) for step in range(1, 6))}
SELECT policy_id, step, make_date(2025, 7 + step, 1) AS month, {expand_per_target("f_{t}[step] AS {t}")}
FROM after_5, range(1, 6) steps(step)"""

EXPONENTIAL_SMOOTHING = f"""
SELECT policy_id, count(*) AS points, max(month) AS last_month,
    {expand_per_target("sum({t} * pow(0.7, age) * if(is_first, 1, 0.3)) AS {t}")}
FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY month DESC) - 1 AS age,
        month = min(month) OVER (PARTITION BY policy_id) AS is_first
    FROM {POLICY_SERIES})
GROUP BY policy_id"""

SMOOTHING_FACTOR_SEARCH = f"""
WITH RECURSIVE walk AS (
    SELECT policy_id, h_total_amount AS x, tenths / 10 AS alpha, 1 AS seen, x[1] AS level,
        0::DOUBLE AS squares
    FROM {POLICY_HISTORIES}, range(1, 10) factors(tenths)
    UNION ALL
    SELECT policy_id, x, alpha, seen + 1, level + alpha * (x[seen + 1] - level),
        squares + (x[seen + 1] - level) ** 2
    FROM walk WHERE seen < len(x)),
tied AS (
    SELECT policy_id, alpha, sqrt(squares / (seen - 1)) AS rmse, level AS forecast
    FROM walk WHERE seen = len(x)
    QUALIFY rmse <= min(rmse) OVER (PARTITION BY policy_id) * (1 + 1e-9))
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY alpha) = 1"""
