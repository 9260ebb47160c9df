"""Build the 40 training features for a monthly series.

Lags and windows count rows, not calendar months; call `fill_gaps` first if the two must match.
All windows share the same partitioning and ordering, so a feature table costs one shuffle, one sort
and two window passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.dates import calendar_parts, cyclical_month
from claimtide.schema import (
    FEATURES,
    GROWTH_FEATURES,
    GROWTH_TARGETS,
    LAGS,
    MONTHS_PER_YEAR,
    TARGETS,
    ROLLING_WINDOWS,
)

# Fill directions: backward fill takes values from later rows, forward fill from earlier rows.
BACKWARD, FORWARD = "lead", "lag"


def add_lag_features(
    series_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = TARGETS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the value k rows earlier, or null if there is no such row."""
    return _with_sql_columns(series_df, _lag_exprs(keys, columns, lags))


def add_rolling_features(
    series_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = TARGETS,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add ``<column>_mean_<w>`` and ``<column>_std_<w>`` over up to w preceding rows."""
    return _with_sql_columns(series_df, _rolling_exprs(keys, columns, window_sizes))


def add_trend_index(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``trend``, the row's zero-based index within its series."""
    return _with_sql_columns(series_df, _trend_exprs(keys))


def add_yoy_growth(
    series_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = GROWTH_TARGETS,
    delay: int = 0,
) -> DataFrame:
    """Add ``<column>_yoy``, the growth rate over 12 rows, lagged by ``delay`` rows.

    The result is null if the base value is missing or 0.
    """
    return _with_sql_columns(series_df, _growth_exprs(keys, columns, delay))


def fill_missing(
    series_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    directions: Sequence[str],
) -> DataFrame:
    """Fill nulls with the nearest non-null value in the series, trying ``directions`` in order."""
    return _with_sql_columns(series_df, _fill_exprs(keys, columns, directions))


def build_feature_table(
    series_df: DataFrame, keys: Sequence[str] = (), causal: bool = False
) -> DataFrame:
    """Return the targets and 40 features for every row, with missing features imputed.

    By default, growth includes the current row and warm-up rows are backfilled, which maximizes
    the training data in a short series. A ``causal`` table uses only past values; use it whenever
    evaluating a model, to avoid leakage. Any remaining null features are filled with 0.
    """
    if causal:
        first_pass_exprs, directions, fallback_exprs = (
            _growth_exprs(keys, delay=1),
            [FORWARD],
            {},
        )
    else:
        first_pass_exprs = _growth_exprs(keys) | _initial_value_exprs(keys)
        directions = [BACKWARD, FORWARD]
        fallback_exprs = _backfill_exprs()
    feature_exprs = (
        _lag_exprs(keys)
        | _rolling_exprs(keys)
        | _fill_exprs(keys, GROWTH_FEATURES, directions)
    )
    feature_exprs |= {
        name: f"coalesce({feature_exprs[name]}, {sql})"
        for name, sql in fallback_exprs.items()
    }
    return _select_features(
        _with_sql_columns(
            _with_sql_columns(series_df, first_pass_exprs),
            feature_exprs | _trend_exprs(keys),
        ),
        keys,
    )


def get_complete_feature_rows(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of the default feature table that need no imputation.

    Growth has the longest lookback, so a row with non-null growth has every other feature too.
    """
    features_df = _with_sql_columns(
        series_df,
        _lag_exprs(keys)
        | _rolling_exprs(keys)
        | _trend_exprs(keys)
        | _growth_exprs(keys),
    )
    return _select_features(features_df.dropna(subset=GROWTH_FEATURES), keys)


def _with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def _select_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_calendar_df = df.withColumns(calendar_parts() | cyclical_month())
    zero_fill_exprs = (f"coalesce({name}, 0) AS {name}" for name in FEATURES)
    return with_calendar_df.selectExpr(*keys, "month", *TARGETS, *zero_fill_exprs)


def _over_clause(keys: Sequence[str], rows_between: str = "") -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame = f"ROWS BETWEEN {rows_between}" if rows_between else ""
    return f"OVER ({partition} ORDER BY month {frame})"


def _lag_exprs(
    keys: Sequence[str], columns: Sequence[str] = TARGETS, lags: Sequence[int] = LAGS
) -> dict[str, str]:
    return {
        f"{column}_lag_{lag}": f"lag(double({column}), {lag}) {_over_clause(keys)}"
        for column in columns
        for lag in lags
    }


def _rolling_exprs(
    keys: Sequence[str],
    columns: Sequence[str] = TARGETS,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
) -> dict[str, str]:
    frames = {
        size: _over_clause(keys, f"{size} PRECEDING AND 1 PRECEDING")
        for size in window_sizes
    }
    return {
        f"{column}_{stat}_{size}": f"{agg_func}(double({column})) {frame}"
        for column in columns
        for size, frame in frames.items()
        for stat, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    }


def _trend_exprs(keys: Sequence[str]) -> dict[str, str]:
    return {"trend": f"row_number() {_over_clause(keys)} - 1L"}


def _growth_exprs(
    keys: Sequence[str], columns: Sequence[str] = GROWTH_TARGETS, delay: int = 0
) -> dict[str, str]:
    def lag_sql(column: str, offset: int) -> str:
        return f"lag({column}, {delay + offset}) {_over_clause(keys)}"

    return {
        f"{column}_yoy": f"try_divide({lag_sql(column, 0)}, {lag_sql(column, MONTHS_PER_YEAR)}) - 1"
        for column in columns
    }


def _fill_exprs(
    keys: Sequence[str], columns: Sequence[str], directions: Sequence[str]
) -> dict[str, str]:
    """Build expressions that fill nulls with the nearest non-null value.

    ``lead`` finds the next value in one pass; ``first`` over following rows would be quadratic.
    """

    def nearest_non_null_sql(column: str) -> str:
        return ", ".join(
            f"{offset_func}({column}) IGNORE NULLS {_over_clause(keys)}"
            for offset_func in directions
        )

    return {
        column: f"coalesce({column}, {nearest_non_null_sql(column)})"
        for column in columns
    }


def _initial_value_exprs(keys: Sequence[str]) -> dict[str, str]:
    """Build expressions for the series length and each target's first rolling mean and stddev.

    The mean and stddev default to 0 if the series is too short.
    """
    unbounded_window = _over_clause(keys, "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
    count_sql = f"count(*) {unbounded_window}"
    exprs = {"points": count_sql}
    for target in TARGETS:
        first, second = (
            f"nth_value({target}, {position}) {unbounded_window}" for position in (1, 2)
        )
        exprs[f"{target}_first_mean"] = f"if({count_sql} > 1, {first}, 0D)"
        exprs[f"{target}_first_std"] = (
            f"if({count_sql} > 2, abs({second} - {first}) / sqrt(2), 0D)"
        )
    return exprs


def _backfill_exprs() -> dict[str, str]:
    """Build expressions for the backfill value of each lag and rolling feature.

    These features are null only at the start of a series, so its initial values are sufficient.
    This avoids an extra window frame per feature, which would double the cost of the table.
    """
    exprs = {}
    for target in TARGETS:
        for lag in LAGS:
            exprs[f"{target}_lag_{lag}"] = (
                f"if(points > {lag}, {target}_first_mean, 0D)"
            )
        for size in ROLLING_WINDOWS:
            exprs[f"{target}_mean_{size}"] = f"{target}_first_mean"
            exprs[f"{target}_std_{size}"] = f"{target}_first_std"
    return exprs
