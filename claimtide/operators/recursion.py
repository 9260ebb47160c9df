"""Recursive forecasting: predict a month, append it to the history, and predict the next.

A window function cannot read its own output, so each series is aggregated into one row and every
task iterates over the horizon on Arrow batches of thousands of series. This takes a single stage
for any horizon; unrolling the steps as column expressions is several times slower.
MLlib models can only score DataFrames, so `stepwise_forecast` runs one stage per month for them.
When no predictions are fed back, as in `build_seed_features`, features are column expressions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.dates import calendar_parts, cyclical_month
from claimtide.operators.forecast_state import (
    MAX_WARMUP_LAG,
    RECENT_POINTS,
    ForecastState,
)
from claimtide.operators.forecasts import floor_forecasts
from claimtide.operators.series import collect_histories
from claimtide.periods import HORIZON, MIN_POINTS
from claimtide.schema import (
    FEATURES,
    GROWTH_FEATURES,
    GROWTH_TARGETS,
    LAGS,
    MONTHS_PER_YEAR,
    TARGETS,
    ROLLING_WINDOWS,
)
from claimtide.workspace import materialize

# Maps a matrix with a column per feature to a matrix with a column per target.
Predictor = Callable[[np.ndarray], np.ndarray]


def build_future_calendar(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Generate the months following each forecastable series, with calendar and trend features."""
    series_ends_df = series.groupBy(*keys).agg(
        F.expr("count(*) AS points"), F.expr("max(month) AS month")
    )
    return (
        series_ends_df.filter(f"points >= {MIN_POINTS}")
        .withColumn("step", F.expr(f"explode(sequence(1L, {horizon}L, 1L))"))
        .selectExpr(*keys, "step", "add_months(month, step) AS month", "points")
        .withColumns(
            {
                **calendar_parts(),
                **cyclical_month(),
                "trend": F.expr("points + step - 1"),
            }
        )
        .drop("points")
    )


def recursive_forecast(
    series: DataFrame,
    keys: Sequence[str],
    predictor: Predictor,
    start: date | None = None,
    horizon: int = HORIZON,
    causal: bool = False,
) -> DataFrame:
    """Forecast the three targets for each series with at least three points, one row per ``step``.

    Forecasts begin at ``start``, or by default the month after each series ends. All targets for a
    month are predicted from the same features and floored at 0 before any of them is fed back.
    """

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            state = ForecastState(batch)
            while state.step <= horizon:
                predictions = np.maximum(predictor(state.features(causal)), 0)
                period_arrays = [
                    np.full(len(batch), state.step),
                    state.month.astype("datetime64[D]"),
                ]
                arrays = [*(batch[key] for key in keys), *period_arrays, *predictions.T]
                yield pa.record_batch(arrays, names=[*keys, "step", "month", *TARGETS])
                state.append_predictions(predictions)

    dtypes = dict(series.dtypes)
    fields = [*(f"{key} {dtypes[key]}" for key in keys), "step bigint", "month date"]
    schema = ", ".join([*fields, *(f"{target} double" for target in TARGETS)])
    return _build_seeds(series, keys, start).mapInArrow(forecast_partition, schema)


def stepwise_forecast(
    series: DataFrame,
    keys: Sequence[str],
    score: Callable[[DataFrame], DataFrame],
    start: date | None = None,
    horizon: int = HORIZON,
    causal: bool = False,
) -> DataFrame:
    """Forecast like `recursive_forecast`, using a ``score`` that adds ``predicted_<target>``.

    The state has one row per series, holding its recent history and earlier predictions. Each step
    scores the state once, without a shuffle, and materialises the result.
    """
    state_df = _build_seeds(series, keys, start)
    step_structs = []
    for step in range(1, horizon + 1):
        floored_exprs = (
            f"greatest(predicted_{name}, 0D) AS {name}_{step}" for name in TARGETS
        )
        scored_df = score(_add_step_features(state_df, step, causal))
        state_df = materialize(scored_df.selectExpr(*state_df.columns, *floored_exprs))
        target_fields = ", ".join(f"{name}_{step} AS {name}" for name in TARGETS)
        step_structs.append(
            f"struct({step}L AS step, add_months(month, {step - 1}) AS month, {target_fields})"
        )
    return state_df.selectExpr(*keys, f"inline(array({', '.join(step_structs)}))")


def build_seed_features(
    series: DataFrame, keys: Sequence[str], start: date | None = None
) -> DataFrame:
    """Build the first forecast month's default features for series with at least three points."""
    history_exprs = {}
    for target in TARGETS:
        for lag in LAGS:
            history_exprs[f"{target}_lag_{lag}"] = (
                f"coalesce(get({target}, {lag - 1}), {target}[0])"
            )
        for fallback_width, width in pairwise([ROLLING_WINDOWS[0], *ROLLING_WINDOWS]):
            window = (
                f"slice({target}, 1, if(points < {width}, {fallback_width}, {width}))"
            )
            history_exprs |= _window_feature_exprs(
                target, width, window, is_sample=True
            )
    seeds_df = _build_seeds(series, keys, start).withColumn("step", F.lit(1))
    return _add_default_features(seeds_df, history_exprs).select(*keys, *FEATURES)


def build_recursive_features(
    series: DataFrame,
    keys: Sequence[str],
    predictions: DataFrame,
    source_column: str,
    start: date,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build the default features for step 2 onwards from externally generated predictions.

    ``predictions`` has one row per ``source_column`` value, series and month. Absent, null and
    negative predictions are treated as 0.
    """
    months = [f"add_months(DATE '{start}', {offset})" for offset in range(horizon)]
    prediction_arrays = []
    prior_predictions = {}
    history_exprs = {}
    for target in TARGETS:
        monthly_values = (
            f"coalesce(max({target}) FILTER (WHERE month = {month}), 0D)"
            for month in months
        )
        prediction_column = f"predicted_{target}"
        prediction_arrays.append(
            F.expr(f"array({', '.join(monthly_values)}) AS {prediction_column}")
        )
        prior_predictions[prediction_column] = F.expr(
            f"reverse(slice({prediction_column}, 1, step - 1))"
        )
        extended_history = f"concat({prediction_column}, {target})"
        for lag in LAGS:
            warmup_lag = f"coalesce(get({prediction_column}, {lag - 1}), get({target}, {lag - 1}))"
            sliding_lag = f"coalesce(get({extended_history}, {lag - 1}), element_at({target}, -1))"
            history_exprs[f"{target}_lag_{lag}"] = (
                warmup_lag if lag <= MAX_WARMUP_LAG else sliding_lag
            )
        for width in ROLLING_WINDOWS:
            window = f"slice({extended_history}, 1, {width})"
            history_exprs |= _window_feature_exprs(
                target, width, window, is_sample=False
            )

    prediction_arrays_df = (
        floor_forecasts(predictions)
        .groupBy(source_column, *keys)
        .agg(*prediction_arrays)
    )
    steps_df = (
        prediction_arrays_df.join(_build_seeds(series, keys, start), list(keys))
        .withColumn("step", F.expr(f"explode(sequence(1L, {horizon}L, 1L))"))
        .filter("step > 1")
        .withColumns(
            {**prior_predictions, "month": F.expr("add_months(month, step - 1)")}
        )
    )
    return _add_default_features(steps_df, history_exprs).select(
        source_column, *keys, "step", "month", *FEATURES
    )


def _window_feature_exprs(
    target: str, width: int, window: str, is_sample: bool
) -> dict[str, str]:
    """Return SQL expressions for the mean and standard deviation of the ``window`` array.

    Values are shifted by the first element, so a constant array has a deviation of exactly 0.
    """
    merge_expr = "struct(s.base, s.total + (x - s.base) AS total, s.square + pow(x - s.base, 2) AS square)"
    variance = f"(s.square - s.total * s.total / size({window})) / (size({window}) - {is_sample:d})"
    return {
        f"{target}_mean_{width}": f"aggregate({window}, 0D, (s, x) -> s + x) / size({window})",
        f"{target}_std_{width}": (
            f"aggregate({window}, struct({window}[0] AS base, 0D AS total, 0D AS square), "
            f"(s, x) -> {merge_expr}, s -> sqrt(greatest({variance}, 0D)))"
        ),
    }


def _add_default_features(
    seeds_df: DataFrame, history_exprs: Mapping[str, str]
) -> DataFrame:
    """Add the ``history_exprs`` features, calendar and trend features, and zero growth features."""
    trend_and_growth_exprs = {
        "trend": "points + step - 1",
        **dict.fromkeys(GROWTH_FEATURES, "0D"),
    }
    columns = {
        name: F.expr(expr)
        for name, expr in {**history_exprs, **trend_and_growth_exprs}.items()
    }
    return seeds_df.withColumns({**columns, **calendar_parts(), **cyclical_month()})


def _build_seeds(
    series: DataFrame, keys: Sequence[str], start: date | None
) -> DataFrame:
    """Build the initial state of each forecastable series.

    It holds the recent values, newest first, and the latest non-null year-over-year growth, or 0.
    """

    def latest_growth_expr(column: str) -> str:
        shifted_values = f"slice({column}, {MONTHS_PER_YEAR + 1}, size({column}))"
        growth_lambda = "(value, base) -> try_divide(value, base) - 1"
        non_null_rates = (
            f"array_compact(zip_with({shifted_values}, {column}, {growth_lambda}))"
        )
        return f"coalesce(try_element_at({non_null_rates}, -1), 0D) AS {column}_growth"

    forecastable_df = collect_histories(series, keys, TARGETS).filter(
        f"points >= {MIN_POINTS}"
    )
    return forecastable_df.selectExpr(
        *keys,
        "points",
        f"DATE '{start}' AS month" if start else "add_months(last_month, 1) AS month",
        *(f"slice(reverse({name}), 1, {RECENT_POINTS}) AS {name}" for name in TARGETS),
        *map(latest_growth_expr, GROWTH_TARGETS),
    )


def _append_external_predictions(state: ForecastState, batch: pa.RecordBatch) -> None:
    """Advance the state by one step using the predictions in the ``<target>_<step>`` columns."""
    state.append_predictions(
        np.column_stack([batch[f"{name}_{state.step}"] for name in TARGETS])
    )


def _add_step_features(state_df: DataFrame, step: int, causal: bool) -> DataFrame:
    """Add the features for ``step`` to state rows that hold the predictions of all earlier steps."""

    def add_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            state = ForecastState(batch)
            while state.step < step:
                _append_external_predictions(state, batch)
            arrays = [*batch.columns, *state.features(causal).T]
            yield pa.record_batch(arrays, names=[*batch.column_names, *FEATURES])

    fields = [*state_df.dtypes, *((name, "double") for name in FEATURES)]
    return state_df.mapInArrow(
        add_partition_features, ", ".join(f"{name} {dtype}" for name, dtype in fields)
    )
