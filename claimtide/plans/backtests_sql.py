"""DuckDB SQL reference implementation of the naive forecast backtest."""

from claimtide.plans.series_sql import GAP_FILLED_SERIES

ROLLING_ORIGIN_BACKTEST = f"""
WITH origins AS (
    SELECT x, unnest(range(12, len(x))) AS origin
    FROM (
        SELECT list(total_amount ORDER BY month) AS x
        FROM ({GAP_FILLED_SERIES}) GROUP BY policy_id)),
errors AS (
    SELECT unnest(['last', 'mean_12', 'seasonal']) AS method, horizon,
        unnest([x[origin], list_avg(x[origin - 11:origin]), x[origin + horizon - 12]])
            - x[origin + horizon] AS error
    FROM origins, range(1, 6) horizons(horizon) WHERE origin + horizon <= len(x))
SELECT method, horizon, count(*) AS pairs, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM errors GROUP BY ALL"""
