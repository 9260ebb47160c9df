"""Rescaling and binning of skewed amounts."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import Lookup
from claimtide.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def log_transform(df: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
    """Add ``ln(1 + x)`` of each input column as its mapped output column; null for ``x <= -1``."""
    return df.withColumns(
        {name: F.log1p(column) for column, name in output_columns.items()}
    )


def invert_log_transform(df: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
    """Add ``e^x - 1`` of each input column as its mapped output column."""
    return df.withColumns(
        {name: F.expm1(column) for column, name in output_columns.items()}
    )


def compute_quantile_edges(
    df: DataFrame, column: str, num_bins: int
) -> list[Decimal | float]:
    """Return the ``num_bins - 1`` exact quantiles that split a column into equal-frequency bins."""
    probabilities = {f"edge_{index}": index / num_bins for index in range(1, num_bins)}
    return list(exact_quantiles(df, column, probabilities).first() or ())


def bin_continuous(
    df: DataFrame, column: str, edges: Sequence[Decimal | float], output_column: str
) -> DataFrame:
    """Add each value's left-closed bin index as ``output_column``, and the bin's ``lower_edge``.

    Duplicate edges are allowed, and decimal edges are compared with a decimal column exactly.
    """
    value = F.col(column)
    bin_index = F.when(value.isNotNull(), 0)
    for index, edge in enumerate(sorted(edges), start=1):
        bin_index = F.when(value >= F.lit(edge), index).otherwise(bin_index)
    lower_edges = F.lit([None, *map(float, sorted(edges))]).cast("array<double>")
    binned_df = df.withColumn(output_column, bin_index.cast("bigint"))
    return binned_df.withColumn("lower_edge", lower_edges[F.col(output_column)])


def robust_scale(
    df: DataFrame, output_columns: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``(x - median) / IQR`` of each input column, using exact per-group quartiles.

    An IQR of 0 is replaced with 1. The quartiles of all columns are computed in the same passes.
    """
    group_keys = [*keys, "_all"]
    keyed_df = df.withColumn("_all", F.lit(True))
    unpivoted_df = keyed_df.unpivot(
        group_keys, list(output_columns), "_column", "_amount"
    )
    quartiles = exact_quantiles(
        unpivoted_df, "_amount", QUARTILES, [*group_keys, "_column"]
    )
    scaling_stats = (
        quartiles.groupBy(*group_keys)
        .pivot("_column", list(output_columns))
        .agg(
            F.expr("max(double(median)) AS centre"),
            F.expr("max(if(q3 = q1, 1D, double(q3 - q1))) AS range"),
        )
    )
    scaled_exprs = [
        f"({column} - {column}_centre) / {column}_range AS {name}"
        for column, name in output_columns.items()
    ]
    return (
        Lookup.of(scaling_stats, group_keys)
        .attach(keyed_df)
        .selectExpr(*df.columns, *scaled_exprs)
    )
