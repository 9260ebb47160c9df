"""DuckDB SQL equivalents of the feature engineering jobs."""

from claimtide.plans.portfolio_sql import (
    DOMICILE_SERIES,
    POLICY_SERIES,
    TOTAL_SERIES,
    clip_at_zero_sql,
    expand_per_target,
)
from claimtide.schema import (
    GROWTH_FEATURES,
    GROWTH_TARGETS,
    HISTORY_FEATURES,
    LAGS,
    ROLLING_WINDOWS,
)

_CALENDAR_COLUMNS = """year(month) AS year, month(month) AS month_num,
    sin(2 * pi() * month(month) / 12) AS month_sin,
    cos(2 * pi() * month(month) / 12) AS month_cos"""
_LAG_COLUMNS = ", ".join(
    expand_per_target(f"lag({{t}}::DOUBLE, {k}) OVER w AS {{t}}_lag_{k}") for k in LAGS
)
_ROLLING_COLUMNS = ", ".join(
    expand_per_target(
        f"{agg_func}({{t}}) OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        f" AS {{t}}_{stat_name}_{window_size}"
    )
    for window_size in ROLLING_WINDOWS
    for stat_name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
)
_IMPUTED_FEATURES = (*HISTORY_FEATURES, *GROWTH_FEATURES)


def _window_clause(partition_key: str) -> str:
    return f"WINDOW w AS (PARTITION BY {partition_key} ORDER BY month)"


def _yoy_growth_sql(offset: int) -> str:
    return ", ".join(
        f"lag({t}, {offset}) OVER w / nullif(lag({t}, {offset + 12}) OVER w, 0) - 1 AS {t}_yoy"
        for t in GROWTH_TARGETS
    )


def _raw_features_sql(series: str, partition_key: str, yoy_offset: int = 0) -> str:
    return f"""(
    SELECT *, {_CALENDAR_COLUMNS}, {_LAG_COLUMNS}, {_ROLLING_COLUMNS}, row_number() OVER w - 1 AS trend, {_yoy_growth_sql(yoy_offset)}
    FROM {series} {_window_clause(partition_key)})"""


def _imputed_features_sql(series: str, partition_key: str, causal: bool = False) -> str:
    following_frame = "(w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    backward_fill = "first_value({0} IGNORE NULLS) OVER " + following_frame
    forward_fill = "last_value({0} IGNORE NULLS) OVER w"
    fill_template = (
        f"coalesce({'NULL' if causal else backward_fill}, {forward_fill}, 0) AS {{0}}"
    )
    return f"""
SELECT * REPLACE ({", ".join(fill_template.format(name) for name in _IMPUTED_FEATURES)})
FROM {_raw_features_sql(series, partition_key, int(causal))} {_window_clause(partition_key)}"""


def _rolling_stats_sql(list_expr: str, window_size: int, stddev_func: str) -> str:
    return expand_per_target(
        f"list_avg({list_expr}) AS {{t}}_mean_{window_size}, {stddev_func}({list_expr}) AS {{t}}_std_{window_size}"
    )


# The h_<target> lists hold each policy's n observations; f_<target> lists hold prior predictions.
POLICY_HISTORIES = f"""(
    SELECT policy_id, count(*) AS n, {expand_per_target("list({t}::DOUBLE ORDER BY month) AS h_{t}")}
    FROM {POLICY_SERIES} GROUP BY policy_id HAVING n >= 3)"""

_ZERO_GROWTH_COLUMNS = "0::DOUBLE AS frequency_yoy, 0::DOUBLE AS severity_yoy"

FIRST_STEP_FEATURES = ", ".join(
    [
        _CALENDAR_COLUMNS,
        *(
            expand_per_target(f"h_{{t}}[if(n < {k}, -1, -{k})] AS {{t}}_lag_{k}")
            for k in LAGS
        ),
        *(
            _rolling_stats_sql(
                f"list_reverse(h_{{t}})[1:{slice_end}]", window_size, "list_stddev_samp"
            )
            for window_size, slice_end in (
                (3, "3"),
                (6, "if(n < 6, 3, 6)"),
                (12, "if(n < 12, 6, 12)"),
            )
        ),
        f"n AS trend, {_ZERO_GROWTH_COLUMNS}",
    ]
)

LATER_STEP_FEATURES = ", ".join(
    [
        _CALENDAR_COLUMNS,
        *(
            expand_per_target(
                f"coalesce(f_{{t}}[-{k}], h_{{t}}[-{k}]) AS {{t}}_lag_{k}"
            )
            for k in (1, 2, 3)
        ),
        *(
            expand_per_target(
                f"coalesce((h_{{t}} || f_{{t}})[-{k}], h_{{t}}[1]) AS {{t}}_lag_{k}"
            )
            for k in (6, 12)
        ),
        *(
            _rolling_stats_sql(
                f"list_reverse(h_{{t}} || f_{{t}})[1:{window_size}]",
                window_size,
                "list_stddev_pop",
            )
            for window_size in ROLLING_WINDOWS
        ),
        f"n + step - 1 AS trend, {_ZERO_GROWTH_COLUMNS}",
    ]
)

LAG_FEATURES = (
    f"SELECT *, {_LAG_COLUMNS} FROM {POLICY_SERIES} {_window_clause('policy_id')}"
)

ROLLING_FEATURES = f"""
SELECT policy_id, month, {_ROLLING_COLUMNS} FROM {POLICY_SERIES} {_window_clause("policy_id")}"""

YOY_GROWTH = f"""
SELECT domicile, month, frequency, severity, row_number() OVER w - 1 AS trend,
    lag(month, 12) OVER w AS base_month, {_yoy_growth_sql(0)}
FROM {DOMICILE_SERIES} {_window_clause("domicile")}"""

MONTHLY_FEATURE_TABLE = _imputed_features_sql(TOTAL_SERIES, "true")

POLICY_FEATURE_TABLE = _imputed_features_sql(POLICY_SERIES, "policy_id")

CAUSAL_FEATURE_TABLE = _imputed_features_sql(DOMICILE_SERIES, "domicile", causal=True)

COMPLETE_TRAINING_ROWS = f"""
SELECT * FROM {_raw_features_sql(POLICY_SERIES, "policy_id")} WHERE COLUMNS(*) IS NOT NULL"""

FUTURE_CALENDAR = f"""
SELECT *, {_CALENDAR_COLUMNS} FROM (
    SELECT policy_id, step, (latest + to_months(step::INT))::DATE AS month, n + step - 1 AS trend
    FROM (SELECT policy_id, count(*) AS n, max(month) AS latest FROM {POLICY_SERIES} GROUP BY ALL),
        range(1, 6) steps(step)
    WHERE n >= 3)"""

SEED_FEATURES = f"""
SELECT policy_id, {FIRST_STEP_FEATURES}
FROM (SELECT *, DATE '2025-08-01' AS month FROM {POLICY_HISTORIES})"""

_PREDICTION_LISTS = expand_per_target(
    f"list(coalesce({clip_at_zero_sql('{t}')}, 0) ORDER BY done) AS f_{{t}}"
)

RECURSIVE_FEATURES = f"""
WITH so_far AS (
    SELECT p.forecaster, p.policy_id, step, {_PREDICTION_LISTS}
    FROM (SELECT DISTINCT forecaster, policy_id FROM outside_forecasts) p
    CROSS JOIN (SELECT step, unnest(range(1, step)) AS done FROM range(2, 6) steps(step))
    LEFT JOIN outside_forecasts o ON o.forecaster = p.forecaster AND o.policy_id = p.policy_id
        AND o.month = make_date(2025, 7 + done, 1)
    GROUP BY ALL)
SELECT forecaster, policy_id, step, month, {LATER_STEP_FEATURES}
FROM (SELECT *, make_date(2025, 7 + step, 1) AS month FROM so_far)
JOIN {POLICY_HISTORIES} USING (policy_id)"""
