"""Ranking operators that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.workspace import materialize


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based ``position`` under ``order_by``, and the total ``row_count``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. The offsets table has one row per partition at any input size.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = numbered_df.groupBy("_part").agg(
        F.count("*").alias("size"), F.min("_id").alias("first")
    )
    preceding_row_count = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    offsets_df = partition_stats_df.select(
        "_part",
        (preceding_row_count - F.col("first")).alias("_offset"),
        F.sum("size").over(Window.partitionBy()).alias("row_count"),
    )
    return numbered_df.join(F.broadcast(offsets_df), "_part").selectExpr(
        *df.columns, "_id + _offset AS position", "row_count"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their one-based ``rank``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    This optimisation applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_n_df = df.withColumn("rank", rank).filter(F.col("rank") <= n)
    return top_n_df.withColumn("rank", F.col("rank").cast("bigint"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest ``version_column`` per key, using map-side aggregation."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), version_column).alias("_newest")
    )
    return latest_df.selectExpr(*keys, "_newest.*").selectExpr(*df.columns)
