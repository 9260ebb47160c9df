"""Single-pass, fixed-memory approximations for monitoring metrics that otherwise need a large shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.schema import MONTHS_PER_YEAR

# 2^14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# Partial sketches are first merged into this many groups, so no single task receives all of them.
SKETCH_MERGE_GROUPS = 512


def approx_distinct_claimants(claims: DataFrame) -> DataFrame:
    """Estimate distinct policies per month and over the trailing twelve calendar months.

    A single scan builds one HyperLogLog sketch per month. The yearly estimates merge those sketches.
    """
    policy_hash = "if(policy_id IS NULL, NULL, xxhash64(policy_id))"
    monthly_sketches = claims.groupBy("month").agg(
        F.expr("count(month) AS claim_rows"),
        F.expr(f"hll_sketch_agg({policy_hash}, {HLL_LG_CONFIG_K}) AS sketch"),
    )
    trailing_year_window = (
        "ORDER BY 12 * year(month) + month(month) "
        f"RANGE BETWEEN {MONTHS_PER_YEAR - 1} PRECEDING AND CURRENT ROW"
    )
    return monthly_sketches.filter("claim_rows > 0").selectExpr(
        "month",
        "claim_rows",
        "hll_sketch_estimate(sketch) AS monthly_policies",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({trailing_year_window})) AS yearly_policies",
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return each group's non-null count (``amounts``) and approximate quantiles.

    ``relative_error`` bounds the error in each quantile's rank, not in its value.
    """
    estimates = F.percentile_approx(
        F.col(column).cast("double"),
        list(probabilities.values()),
        round(1 / relative_error),
    )
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("amounts"), estimates.alias("estimates"))
        .selectExpr(
            *keys,
            "amounts",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(probabilities)
            ),
        )
    )


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values occurring in at least ``min_share`` of non-null rows, with estimated counts.

    The sketch never undercounts, and overcounts by at most 0.35 * ``min_share`` of those rows. There
    are therefore no false negatives, and no false positives with a share below 0.65 * ``min_share``.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(10 / min_share)
    partial_sketches = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS total"),
        )
    )
    # Group by a constant because Spark 4.1 fails to combine the sketches of an empty partition.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
        )
        .filter(f"count >= {min_share}BD * total")
        .selectExpr(
            f"item AS {column}", "count AS estimated_rows", "total AS total_rows"
        )
    )
