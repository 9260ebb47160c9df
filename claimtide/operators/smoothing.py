"""Simple exponential smoothing, implemented as an array aggregation over each series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.series import collect_histories
from claimtide.periods import HORIZON, MIN_POINTS
from claimtide.schema import TARGETS

DEFAULT_SMOOTHING_FACTOR = 0.3
CANDIDATE_SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))

# Errors within this relative tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9


def fit_exponential_smoothing(
    series: DataFrame, keys: Sequence[str], alpha: float = DEFAULT_SMOOTHING_FACTOR
) -> DataFrame:
    """Return one row per series with ``points``, ``last_month`` and each target's final level."""
    levels = {
        target: _smooth_array(target, F.lit(alpha))["level"] for target in TARGETS
    }
    return collect_histories(series, keys, TARGETS).withColumns(levels)


def forecast_with_smoothing(
    series: DataFrame,
    keys: Sequence[str],
    start: date,
    horizon: int = HORIZON,
    alpha: float = DEFAULT_SMOOTHING_FACTOR,
) -> DataFrame:
    """Forecast each step as the final level, floored at 0, using the recursive forecast schema."""
    levels = fit_exponential_smoothing(series, keys, alpha).filter(
        f"points >= {MIN_POINTS}"
    )
    return levels.withColumn(
        "step", F.expr(f"explode(sequence(1L, {horizon}L))")
    ).selectExpr(
        *keys,
        "step",
        f"add_months(DATE '{start}', step - 1) AS month",
        *(f"greatest({target}, 0D) AS {target}" for target in TARGETS),
    )


def select_best_alpha(
    series: DataFrame,
    keys: Sequence[str],
    column: str,
    alphas: Sequence[float] = CANDIDATE_SMOOTHING_FACTORS,
) -> DataFrame:
    """Return each series' ``alpha`` with the lowest one-step-ahead ``rmse``, and its ``forecast``.

    Ties are broken by the smallest alpha. Series with fewer than three points are excluded.
    """

    def evaluate_alpha(alpha: Column) -> Column:
        return F.struct(alpha.alias("alpha"), _smooth_array(column, alpha).alias("fit"))

    trials_df = (
        collect_histories(series, keys, [column])
        .filter(f"points >= {MIN_POINTS}")
        .withColumn("trials", F.transform(F.lit(sorted(alphas)), evaluate_alpha))
        .withColumn("lowest", F.expr("sqrt(array_min(trials.fit.squared_error))"))
    )
    within_tolerance = f"sqrt(t.fit.squared_error) - lowest <= {TIE_TOLERANCE} * lowest"
    return trials_df.withColumn(
        "best", F.expr(f"filter(trials, t -> {within_tolerance})[0]")
    ).selectExpr(
        *keys,
        "best.alpha",
        "sqrt(best.fit.squared_error / (points - 1)) AS rmse",
        "best.fit.level AS forecast",
    )


def _smooth_array(array_column: str, alpha: Column) -> Column:
    """Smooth an array column, returning its final ``level`` and summed one-step ``squared_error``."""

    def update(acc: Column, value: Column) -> Column:
        error = value - acc["level"]
        return F.struct(
            (acc["level"] + alpha * error).alias("level"),
            (acc["squared_error"] + error * error).alias("squared_error"),
        )

    return F.aggregate(
        array_column,
        F.expr(f"struct({array_column}[0] AS level, 0D AS squared_error)"),
        update,
    )
