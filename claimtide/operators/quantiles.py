"""Exact quantiles for groups that are too large to fit in a single task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module uses
a histogram to locate the narrow cell (bin) containing each target rank, then refines only that
cell. Each pass reads two or three columns and shuffles only counts.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.operators.joins import Lookup

# Cells per unit of ln(1 + |value|) in successive histograms. Amounts below 10^14 fill at most
# 17,000 cells of the first, and each cell splits into at most 262,144 cells of the next.
RESOLUTIONS = (2**8, 2**26, 2**44)

MAX_ROWS_PER_CELL = 2_000_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    max_rows_per_cell: int = MAX_ROWS_PER_CELL,
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named probability.

    Quantile p is interpolated at zero-based position p * (n - 1) of the n non-null values. The
    position is an exact fraction, and the quantiles of a decimal column stay decimal.
    """
    values_df = df.selectExpr(*keys, f"{column} AS _value").filter("_value IS NOT NULL")
    fractions = [Fraction(p).limit_denominator() for p in probabilities.values()]
    initial_resolution, *finer_resolutions = RESOLUTIONS
    cell = _cell_index(initial_resolution)
    target_cells = _locate_target_cells(
        _build_initial_histogram(values_df, keys, cell, fractions), keys
    )
    for resolution in finer_resolutions:
        if target_cells.rows.filter(F.col("_rows") > max_rows_per_cell).isEmpty():
            break
        target_cells = _locate_target_cells(
            _refine_histogram(
                values_df, keys, target_cells, cell, _cell_index(resolution)
            ),
            keys,
        )
        cell = _cell_index(resolution)
    value_counts_df = _refine_histogram(
        values_df, keys, target_cells, cell, F.col("_value")
    )
    target_values_df = _filter_cells_with_target_ranks(value_counts_df).selectExpr(
        *keys, "_cell", "inline(_wanted)"
    )
    quantile_exprs = []
    for index, (name, probability) in enumerate(
        zip(probabilities, fractions, strict=True)
    ):
        lower, upper, remainder = (
            f"{aggregate} FILTER (WHERE _quantile = {index})"
            for aggregate in ("min(_cell)", "max(_cell)", "max(_remainder)")
        )
        interpolation_term = (
            f"({upper} - {lower}) * {remainder} / {probability.denominator}"
        )
        quantile_exprs.append(F.expr(f"{lower} + {interpolation_term} AS {name}"))
    return (
        target_values_df.groupBy(*keys)
        .agg(*quantile_exprs)
        .dropna(subset=list(probabilities))
    )


def _cell_index(resolution: int) -> Column:
    """Return a monotonically non-decreasing cell index, log-scaled to suit skewed amounts."""
    return F.expr(f"floor(signum(_value) * log1p(abs(double(_value))) * {resolution}D)")


def _build_initial_histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    cell: Column,
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Count each group's values per cell, and list the two ranks that bracket each quantile."""
    counts_df = values_df.groupBy(*keys, cell.alias("_cell")).agg(
        F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*keys)
    histogram_df = counts_df.withColumns(
        {
            "_size": F.sum("_rows").over(group_window),
            "_below": F.sum("_rows").over(group_window.orderBy("_cell"))
            - F.col("_rows"),
        }
    )
    target_ranks = ", ".join(
        f"struct({index} AS _quantile, "
        f"(_size - 1) * {p.numerator} DIV {p.denominator} + {offset} AS _rank, "
        f"int((_size - 1) * {p.numerator} % {p.denominator}) AS _remainder)"
        for index, p in enumerate(probabilities)
        for offset in (0, 1)
    )
    return histogram_df.withColumn("_wanted", F.expr(f"array({target_ranks})"))


def _refine_histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    target_cells: Lookup,
    cell: Column,
    finer_cell: Column,
) -> DataFrame:
    """Build a finer-grained histogram of the values that fall in the target cells."""
    matched_df = target_cells.attach(values_df.withColumn("_cell", cell), "inner")
    counts_df = matched_df.groupBy(
        *keys, "_below", "_wanted", finer_cell.alias("_cell")
    ).agg(F.count("*").alias("_rows"))
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_below").orderBy("_cell")
    )
    return counts_df.withColumn(
        "_below", F.col("_below") + cumulative_count - F.col("_rows")
    )


def _filter_cells_with_target_ranks(histogram_df: DataFrame) -> DataFrame:
    ranks_in_cell = F.expr(
        "filter(_wanted, w -> w._rank >= _below AND w._rank < _below + _rows)"
    )
    return histogram_df.withColumn("_wanted", ranks_in_cell).filter("size(_wanted) > 0")


def _locate_target_cells(histogram_df: DataFrame, keys: Sequence[str]) -> Lookup:
    return Lookup.of(
        _filter_cells_with_target_ranks(histogram_df).drop("_size"), [*keys, "_cell"]
    )
