"""Parse raw claims and derive the columns that downstream steps depend on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.attributes import (
    CASHLESS,
    INPATIENT,
    diagnosis_category,
    indicator_flag,
)
from claimtide.functions.dates import (
    calendar_parts,
    elapsed_days,
    truncate_to_month,
    parse_timestamp,
)
from claimtide.schema import CLAIM_DATE_COLUMNS

# Config key for the Spark datetime pattern of claim dates in all jobs and streams. Defaults to ISO.
DATE_FORMAT_CONF_KEY = "spark.claimtide.claimDateFormat"


def resolve_claim_date_format(
    spark: SparkSession, date_format: str | None = None
) -> str | None:
    """Return ``date_format`` if provided, otherwise the session's claim date format."""
    return date_format or spark.conf.get(DATE_FORMAT_CONF_KEY, None)


def prepare_claims(claims_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Add admission month, length of stay, care flags and diagnosis category to every claim.

    Dates may be strings or timestamps; unparseable strings become null. Supports batch and
    streaming DataFrames. Spark prunes any derived columns that a job does not use.
    """
    date_format = resolve_claim_date_format(claims_df.sparkSession, date_format)
    string_date_cols = (
        name
        for name, dtype in claims_df.dtypes
        if name in CLAIM_DATE_COLUMNS and dtype == "string"
    )
    parsed_cols = {
        name: parse_timestamp(name, date_format) for name in string_date_cols
    }
    derived_cols = {
        "month": truncate_to_month("admit_date"),
        **calendar_parts("admit_date"),
        "length_of_stay": elapsed_days("admit_date", "discharge_date"),
        "is_cashless": indicator_flag("settlement", CASHLESS),
        "is_inpatient": indicator_flag("care_type", INPATIENT),
        "icd_category": diagnosis_category(),
    }
    return claims_df.withColumns(parsed_cols).withColumns(derived_cols)


def filter_by_admission_date(
    raw_claims_df: DataFrame, first: date = date.min, end_exclusive: date = date.max
) -> DataFrame:
    """Filter raw claims to admission dates in ``[first, end_exclusive)``.

    Some claims with unparseable dates may also pass. ISO dates sort lexicographically, so for them
    the predicate is pushed down to the scan and skips other months' files.
    """
    if date_format := resolve_claim_date_format(raw_claims_df.sparkSession):
        admit_date = parse_timestamp("admit_date", date_format).cast("date")
        return raw_claims_df.filter(
            (admit_date >= str(first)) & (admit_date < str(end_exclusive))
        )
    return raw_claims_df.filter(
        f"admit_date >= '{first}' AND admit_date < '{end_exclusive}'"
    )
