"""Categories and flags derived from the raw attributes of policies and claims."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Coverage region by plan code.
PLAN_COVERAGE = {"M-001": "Worldwide", "M-002": "Asia", "M-003": "Domestic"}

# Codes for direct settlement with the hospital and for inpatient care.
CASHLESS = "C"
INPATIENT = "IP"

# Sentinel category for claims without a diagnosis. Real categories are upper-case letters.
NO_DIAGNOSIS = "n"

# Age band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-17", 18: "18-29", 30: "30-44", 45: "45-59", 60: "60+"}


def map_lookup(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up values in a small static mapping; unmapped values become null."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), column)


def coverage_region(plan_col: str = "plan_code") -> Column:
    """Return the plan's coverage region, or null for an unmapped plan."""
    return map_lookup(plan_col, PLAN_COVERAGE)


def indicator_flag(column: str, value: str) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise, including for nulls."""
    return F.col(column).eqNullSafe(value).cast("bigint")


def diagnosis_category(icd_code_col: str = "icd_code") -> Column:
    """Return the first character of the ICD code as is, or ``NO_DIAGNOSIS`` if null or empty."""
    return F.expr(f"coalesce(nullif(left({icd_code_col}, 1), ''), '{NO_DIAGNOSIS}')")


def age_band(age_col: str = "age") -> Column:
    """Bucket ages into left-closed bands; null and negative ages map to ``UNKNOWN``."""
    age, band = F.col(age_col), F.lit(UNKNOWN)
    for lower_bound, label in AGE_BANDS.items():
        band = F.when(age >= lower_bound, label).otherwise(band)
    return band


def cross_categories(columns: Sequence[str]) -> Column:
    """Combine categorical columns into a feature cross, such as ``F|M-002``."""
    return F.concat_ws("|", *(F.coalesce(column, F.lit(UNKNOWN)) for column in columns))
