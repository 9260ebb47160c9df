"""Evaluate forecasts against actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.measures import finite_or_null
from claimtide.operators.series import series_window
from claimtide.periods import HORIZON
from claimtide.schema import MONTHS_PER_YEAR, TARGETS


def join_actuals(
    forecasts_df: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rename each forecast target to ``predicted_<target>`` and join the actual as ``<target>``.

    A month missing from the series had no claims, so its actuals are filled with 0.
    """
    predicted_df = forecasts_df.withColumnsRenamed(
        {name: f"predicted_{name}" for name in TARGETS}
    )
    actuals_df = series_df.selectExpr(*keys, "month", *TARGETS)
    return predicted_df.join(actuals_df, [*keys, "month"], "left").fillna(
        0, list(TARGETS)
    )


def unpivot_targets(scored_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot actuals and predictions into one ``(target, actual, predicted)`` row per target."""
    stack_args = ", ".join(
        f"'{name}', double({name}), predicted_{name}" for name in TARGETS
    )
    return scored_df.selectExpr(
        *id_cols, f"stack({len(TARGETS)}, {stack_args}) AS (target, actual, predicted)"
    )


def compute_error_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute RMSE, MAE and MAPE of ``predicted`` against ``actual`` per group.

    ``pairs`` counts the non-missing predictions. Those with an actual value of 0 are excluded from
    MAPE and counted in ``zero_actuals``.
    """
    errors_df = scored_df.withColumn(
        "error", finite_or_null("predicted") - F.col("actual")
    )
    return errors_df.groupBy(*keys).agg(
        F.expr("count(error) AS pairs"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("count(error) FILTER (WHERE actual = 0) AS zero_actuals"),
        F.expr("100 * avg(abs(try_divide(error, actual))) AS mape"),
    )


def evaluate_naive_forecasts(
    gap_filled_df: DataFrame, keys: Sequence[str], column: str, horizon: int = HORIZON
) -> DataFrame:
    """Backtest three naive baselines from every forecast origin with a year of history.

    ``gap_filled_df`` must have a row for every calendar month. Errors are aggregated in wide
    format, so only the single row of totals is exploded into a row per method and horizon.
    """
    window = series_window(keys)
    steps = range(1, horizon + 1)
    origins_df = gap_filled_df.withColumns(
        {
            "position": F.row_number().over(window),
            "year_mean": F.avg(column).over(window.rowsBetween(1 - MONTHS_PER_YEAR, 0)),
            **{f"actual_{step}": F.lead(column, step).over(window) for step in steps},
            **{
                f"seasonal_{step}": F.lag(column, -step % MONTHS_PER_YEAR).over(window)
                for step in steps
            },
        }
    ).filter(f"position >= {MONTHS_PER_YEAR}")

    score_exprs = []
    for step in steps:
        prediction_cols = {
            "last": column,
            "mean_12": "year_mean",
            "seasonal": f"seasonal_{step}",
        }
        for method, prediction_col in prediction_cols.items():
            error_sql = f"({prediction_col} - actual_{step})"
            score_exprs.append(
                f"struct('{method}' AS method, {step}L AS horizon, count(actual_{step}) AS pairs, "
                f"sum({error_sql} * {error_sql}) AS squares, sum(abs({error_sql})) AS misses)"
            )
    return (
        origins_df.selectExpr(f"array({', '.join(score_exprs)}) AS scores")
        .selectExpr("inline(scores)")
        .filter("pairs > 0")
        .selectExpr(
            "method",
            "horizon",
            "pairs",
            "sqrt(squares / pairs) AS rmse",
            "misses / pairs AS mae",
        )
    )
