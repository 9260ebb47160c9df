"""Numeric column expressions for claim counts, monetary amounts and forecast values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, defaulting to 0. Amounts stay decimal, so row order cannot affect the sum."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide in double precision, returning null where the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def claim_severity(total: str = "total_amount", count: str = "frequency") -> Column:
    """Return the total approved amount divided by the claim count, or 0 if the count is 0.

    This is not the mean amount: a row without a claim id adds to the total but not to the count.
    """
    return F.coalesce(safe_divide(total, count), F.lit(0.0))


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, exactly 0 for equal values under any partitioning."""
    all_equal = f"count({column}) > 1 AND min({column}) = max({column})"
    return F.expr(f"if({all_equal}, 0D, stddev_samp({column}))")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({column}) < double('infinity'), {column}, NULL)")


def clamp_non_negative(column: str) -> Column:
    """Clamp a forecast value to a minimum of 0. Null and non-finite values return null."""
    return F.expr(
        f"if(abs({column}) < double('infinity'), greatest({column}, 0D), NULL)"
    )


def to_hundredths(value: Column) -> Column:
    """Convert a value to a whole number of hundredths, rounding half to even."""
    return F.rint(value * 100)


def round_to_hundredths(value: Column) -> Column:
    """Round half to even at two decimal places, so that 0.125 becomes 0.12."""
    return to_hundredths(value) / 100


def clamped_log1p(column: str) -> Column:
    """Return ``ln(1 + value)``, treating negative and null values as 0."""
    return F.expr(f"log1p(greatest(double({column}), 0D))")
