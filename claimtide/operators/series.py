"""Monthly time series of claim frequency, severity and total amount.

``keys`` are the grouping columns that identify a series: empty for the whole portfolio,
``["policy_id"]`` for one series per policy, and so on. Parseable dates span 200 years, so a series
has at most 2,400 points regardless of claim volume. This bound makes per-series windows and arrays
memory-safe.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtide.functions.dates import elapsed_months
from claimtide.functions.measures import claim_severity, sum_or_zero
from claimtide.schema import TARGETS

ADDITIVE_MEASURES = ("frequency", "total_amount", "total_hospital_cost")

# Window functions sort every point in a partition, so this limit bounds memory use per task.
POINTS_PER_TASK = 1_000_000


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending month."""
    return Window.partitionBy(*keys).orderBy("month")


def aggregate_monthly_totals(claims: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate prepared claims to exact totals and ``unique_policies`` by key and admission month.

    Claims with a null month are dropped after the aggregation; filtering them out first would make
    Spark parse every date twice.
    """
    totals = claims.groupBy(*keys, "month").agg(
        F.expr("count(month) AS dated_rows"),
        F.expr("count(claim_id) AS frequency"),
        sum_or_zero("approved_amount").alias("total_amount"),
        sum_or_zero("hospital_cost").alias("total_hospital_cost"),
        F.expr("count(DISTINCT policy_id) AS unique_policies"),
    )
    return totals.filter("dated_rows > 0").drop("dated_rows")


def aggregate_policy_month_totals(claims: DataFrame) -> DataFrame:
    """Aggregate claims to exact totals by policy id and month to remove skew, keeping null ids."""
    return aggregate_monthly_totals(claims, ["policy_id"]).drop("unique_policies")


def roll_up(policy_month_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up policy-month totals to coarser keys.

    The input has one row per policy and month, so a plain count gives the distinct policies.
    """
    sum_exprs = [
        F.expr(f"sum({measure}) AS {measure}") for measure in ADDITIVE_MEASURES
    ]
    return policy_month_totals.groupBy(*keys, "month").agg(
        *sum_exprs, F.expr("count(policy_id) AS unique_policies")
    )


def totals_to_series(totals: DataFrame) -> DataFrame:
    """Cast the exact monetary totals to double and add ``severity``."""
    return totals.withColumns(
        {
            "total_amount": F.expr("double(total_amount)"),
            "total_hospital_cost": F.expr("double(total_hospital_cost)"),
            "severity": claim_severity(),
        }
    )


def monthly_series(claims: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build one series per non-null key from prepared claims, omitting months without claims."""
    return totals_to_series(
        aggregate_monthly_totals(_drop_null_keys(claims, keys), keys)
    )


def build_segment_series(
    claims: DataFrame, current_policies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build one series per combination of policy attributes, excluding unmatched claims.

    Claims are pre-aggregated by policy and month to avoid skew on the join key.
    """
    segments = _drop_null_keys(current_policies, keys).select("policy_id", *keys)
    return totals_to_series(
        roll_up(aggregate_policy_month_totals(claims).join(segments, "policy_id"), keys)
    )


def repartition_by_series(
    series: DataFrame, keys: Sequence[str], points: int = 0
) -> DataFrame:
    """Repartition by ``keys`` so that downstream windows and aggregations reuse one shuffle.

    By default Spark would size partitions from these narrow rows, although gap filling and feature
    generation grow the data roughly 40x. ``points`` is an upper bound on the total row count after
    gap filling; the result has at least one partition per `POINTS_PER_TASK` points.
    """
    spark = series.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    min_partitions = math.ceil(points / POINTS_PER_TASK)
    return series.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism, min_partitions),
        *keys,
    )


def get_gap_filled_extent(series: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return the latest month of any series and the total row count after gap filling up to it."""
    date_ranges = series.groupBy(*keys).agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    )
    epoch = "DATE '1970-01-01'"
    end_offset_sum = F.count("*") * (elapsed_months(epoch, "max(last)") + 1)
    start_offset_sum = sum_or_zero(elapsed_months(epoch, "first"))
    latest_epoch_day, points = date_ranges.agg(
        F.expr("unix_date(max(last))"), end_offset_sum - start_offset_sum
    ).first()
    return F.date_from_unix_date(F.lit(latest_epoch_day)), points or 0


def fill_gaps(series: DataFrame, keys: Sequence[str], end_month: Column) -> DataFrame:
    """Fill the missing months of each series from its first point through ``end_month``.

    Added rows have ``observed`` set to false and zero targets. Each row is exploded into the
    missing months that follow it, which avoids a join with a calendar table.
    """
    gap_end = F.add_months(F.lead("month").over(series_window(keys)), -1)
    date_ranges = series.withColumn(
        "through", F.coalesce(gap_end, F.greatest(end_month, "month"))
    )
    return date_ranges.selectExpr(
        *keys,
        "month",
        *TARGETS,
        "explode(sequence(0, int(months_between(through, month)))) AS offset",
    ).selectExpr(
        *keys,
        "add_months(month, offset) AS month",
        "offset = 0 AS observed",
        *(f"if(offset = 0, {target}, 0) AS {target}" for target in TARGETS),
    )


def get_recent_history(
    series: DataFrame, keys: Sequence[str], points: int
) -> DataFrame:
    """Return the latest ``points`` rows of each series, ranked by ``recency`` (1 is the newest)."""
    recency = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("month")))
    recent_df = series.withColumn("recency", recency).filter(F.col("recency") <= points)
    return recent_df.selectExpr(*keys, "month", "bigint(recency) AS recency", *TARGETS)


def holdout_split(series: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    """Label the latest ``points`` rows of each series as holdout, numbered by ``step`` from 1."""
    unbounded_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    training_points = F.greatest(F.count("*").over(unbounded_window) - points, F.lit(0))
    numbered_df = series.withColumn(
        "step", F.row_number().over(series_window(keys)) - training_points
    )
    return numbered_df.selectExpr(
        *series.columns,
        "if(step > 0, 'holdout', 'train') AS split",
        "if(step > 0, step, NULL) AS step",
    )


def collect_histories(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per series with ``points``, ``last_month`` and each column as an array.

    Array elements are ordered by ascending month.
    """
    struct_fields = ", ".join(f"double({column}) AS {column}" for column in columns)
    histories = series.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list(struct(month, {struct_fields}))) AS history"),
        F.expr("count(*) AS points"),
        F.expr("max(month) AS last_month"),
    )
    return histories.filter("points > 0").selectExpr(
        *keys,
        "points",
        "last_month",
        *(f"history.{column} AS {column}" for column in columns),
    )


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys, using a filter that (unlike ``dropna``) pushes down to Parquet."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys) or "true")
