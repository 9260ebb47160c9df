"""Forecast post-processing: blending, intervals, reconciliation, reserves and timelines."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.measures import claim_severity, clamp_non_negative, safe_divide
from claimtide.operators.evaluation import join_actuals
from claimtide.operators.features import add_trend_index
from claimtide.operators.joins import Lookup
from claimtide.operators.quantiles import exact_quantiles
from claimtide.operators.series import series_window
from claimtide.schema import TARGETS
from claimtide.workspace import materialize

# Series are binned by claim count over SIZE_MONTHS; each edge is a size class's lower bound.
SIZE_MONTHS = 3
SIZE_CLASS_EDGES = (3, 9, 15)


def floor_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Floor the three targets at 0, and replace NaN and infinite values with null."""
    return forecasts_df.withColumns(
        {target: clamp_non_negative(target) for target in TARGETS}
    )


def blend_forecasts(
    forecasts_df: DataFrame,
    keys: Sequence[str],
    source_col: str = "forecaster",
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the weighted mean of the sources' floored forecasts per series and month.

    Sources not in ``weights`` have a weight of 1. Null values and their weights are excluded.
    """
    weight = F.lit(1.0)
    for name, value in (weights or {}).items():
        weight = F.when(F.col(source_col) == name, float(value)).otherwise(weight)
    weighted_means = [
        safe_divide(
            f"sum(weight * {name})", f"sum(weight) FILTER (WHERE {name} IS NOT NULL)"
        ).alias(name)
        for name in TARGETS
    ]
    weighted_df = floor_forecasts(forecasts_df).withColumn("weight", weight)
    return weighted_df.groupBy(*keys, "month").agg(
        F.count("*").alias("forecasters"), *weighted_means
    )


def blend_by_past_error(
    forecasts_df: DataFrame, series_df: DataFrame, keys: Sequence[str], start: date
) -> DataFrame:
    """Blend total amounts from ``start`` onward, weighting forecasters by past error per series.

    Each weight is 1 / (1 + MSE before ``start``). A forecaster is excluded from any series for
    which it has no earlier forecasts.
    """
    valid_df = floor_forecasts(forecasts_df).filter("total_amount IS NOT NULL")
    is_past = F.col("month") < start
    scored_df = join_actuals(valid_df, series_df.filter(is_past), keys)
    squared_error = F.when(
        is_past, F.expr("pow(predicted_total_amount - total_amount, 2)")
    )
    mse = F.avg(squared_error).over(Window.partitionBy(*keys, "forecaster"))
    return (
        scored_df.withColumn("weight", 1 / (1 + mse))
        .filter(~is_past & F.col("weight").isNotNull())
        .groupBy(*keys, "month")
        .agg(
            F.count("*").alias("forecasters"),
            safe_divide("sum(weight * predicted_total_amount)", "sum(weight)").alias(
                "total_amount"
            ),
            safe_divide("max(weight)", "sum(weight)").alias("top_weight_share"),
        )
    )


def add_prediction_intervals(
    forecasts_df: DataFrame,
    series_df: DataFrame,
    keys: Sequence[str],
    start: date,
    coverage: float,
) -> DataFrame:
    """Add ``low`` and ``high`` bounds to each positive total forecast from ``start`` onward.

    The bounds scale the forecast by the quantiles enclosing the central ``coverage`` of past
    actual-to-forecast ratios for the same forecaster and ``size_class``. They are null if there
    are no past ratios. Zero-claim months are common in small series and rare in large ones, so
    series are binned by claim count in the `SIZE_MONTHS` before the first forecast month.
    """
    first_month = F.lit(forecasts_df.selectExpr("min(month)").first()[0]).cast("date")
    lookback_df = series_df.filter(
        F.col("month").between(F.add_months(first_month, -SIZE_MONTHS), first_month - 1)
    )
    size_class_sql = " + ".join(
        f"int(sum(frequency) >= {edge})" for edge in SIZE_CLASS_EDGES
    )
    size_classes_df = lookback_df.groupBy(*keys).agg(
        F.expr(f"{size_class_sql} AS size_class")
    )
    positive_df = floor_forecasts(forecasts_df).filter("total_amount > 0")
    positive_df = positive_df.join(size_classes_df, list(keys), "left").fillna(
        {"size_class": 0}
    )
    group_keys = ["forecaster", "size_class"]
    is_past = F.col("month") < start
    ratios_df = join_actuals(positive_df.filter(is_past), series_df, keys).select(
        *group_keys,
        safe_divide("total_amount", "predicted_total_amount").alias("outcome"),
    )
    quantile_levels = {"low": (1 - coverage) / 2, "high": (1 + coverage) / 2}
    quantiles_df = exact_quantiles(
        materialize(ratios_df), "outcome", quantile_levels, group_keys
    )
    joined_df = Lookup.of(quantiles_df, group_keys).attach(positive_df.filter(~is_past))
    bound_exprs = (f"total_amount * {bound} AS {bound}" for bound in quantile_levels)
    return joined_df.selectExpr(
        "forecaster", *keys, "month", "size_class", "total_amount", *bound_exprs
    )


def reconcile_forecasts(
    base_df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate each month's aggregate frequency and total in proportion to the base forecasts.

    The base forecasts are kept as ``base_<target>``. If they sum to 0, the allocation is equal.
    """
    additive_targets = ("frequency", "total_amount")
    base_df = base_df.selectExpr(
        *keys, "step", "month", *(f"{t} AS base_{t}" for t in additive_targets)
    )
    base_df = materialize(base_df)
    monthly_sums_df = base_df.groupBy("month").agg(
        F.count("*").alias("parts"),
        *(F.sum(f"base_{t}").alias(f"sum_{t}") for t in additive_targets),
    )
    allocation_exprs = (
        f"{t} * coalesce(try_divide(base_{t}, sum_{t}), 1 / parts) AS {t}"
        for t in additive_targets
    )
    joined_df = base_df.join(
        F.broadcast(monthly_sums_df.join(aggregate_df.drop("step"), "month")), "month"
    )
    reconciled_df = joined_df.selectExpr(
        *base_df.columns, *allocation_exprs
    ).withColumn("severity", claim_severity())
    return reconciled_df.select(*base_df.columns, *TARGETS)


def compare_total_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Replace the targets with frequency times severity, the direct total, and their difference."""
    gap_sql = "frequency * severity - total_amount"
    comparison_cols = {
        "product_total": F.expr("frequency * severity"),
        "direct_total": F.expr("total_amount"),
        "gap": F.expr(gap_sql),
        "relative_gap": safe_divide(gap_sql, "total_amount"),
    }
    return floor_forecasts(forecasts_df).withColumns(comparison_cols).drop(*TARGETS)


def estimate_reserves(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum forecast totals per group and month; ``reserve`` is their undiscounted running total."""
    monthly_df = (
        floor_forecasts(forecasts_df)
        .filter("total_amount IS NOT NULL")
        .groupBy(*keys, "month")
        .agg(
            F.count("*").alias("policy_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    return monthly_df.withColumn(
        "reserve", F.sum("total_amount").over(series_window(keys))
    )


def build_timeline(
    series_df: DataFrame, forecasts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union actuals and forecasts, adding each row's ``kind`` and ``trend`` index."""
    target_exprs = [f"double({target}) AS {target}" for target in TARGETS]
    actuals_df = series_df.selectExpr(*keys, "month", "'actual' AS kind", *target_exprs)
    predicted_df = floor_forecasts(forecasts_df).selectExpr(
        *keys, "month", "'forecast' AS kind", *target_exprs
    )
    timeline_df = add_trend_index(actuals_df.unionByName(predicted_df), keys)
    return timeline_df.selectExpr(*keys, "month", "kind", "trend", *TARGETS)
