"""Date parsing and date arithmetic. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: yyyyMMdd in policies; yyyy-MM-dd with an optional time in claims.
COMPACT_DATE_PATTERN = r"^(19|20)\d{6}\z"
ISO_TIMESTAMP_PATTERN = r"^(19|20)\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86400


def parse_compact_date(column: str) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null unless it is a valid date in 1900-2099."""
    iso_date = (
        f"concat_ws('-', left({column}, 4), substr({column}, 5, 2), right({column}, 2))"
    )
    return F.expr(
        f"if({column} RLIKE r'{COMPACT_DATE_PATTERN}', try_cast({iso_date} AS date), NULL)"
    )


def parse_timestamp(column: str, date_format: str | None = None) -> Column:
    """Parse ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss``, or use ``date_format`` if given.

    Invalid input returns null. The regex check runs first because a cast alone also accepts
    padding, partial dates and time zones.
    """
    if date_format:
        return _parse_with_format(column, date_format)
    return F.expr(
        f"if({column} RLIKE r'{ISO_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def _parse_with_format(column: str, date_format: str) -> Column:
    """Read a time of 1900-2099 by a Spark datetime pattern, such as ``d/M/yyyy[ HH:mm]``.

    The text is read as UTC, where no clock time is skipped, and then loses its zone.
    """
    utc_ts = F.try_to_timestamp(
        F.concat(column, F.lit(" +0000")), F.lit(f"{date_format} Z")
    )
    naive_ts = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=F.unix_seconds(utc_ts)
    )
    return F.when(F.year(naive_ts).between(1900, 2099), naive_ts)


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")


def elapsed_days(start_col: str, end_col: str) -> Column:
    """Return the days between two timestamps, floored: 23:00 to 01:00 is 0, the reverse is -1."""
    return F.expr(f"floor(CAST({end_col} - {start_col} AS bigint) / {SECONDS_PER_DAY})")


def elapsed_months(start_col: str, end_col: str) -> Column:
    """Return the calendar months from ``start_col`` to ``end_col``, ignoring the day of month."""
    return F.expr(
        f"12L * (year({end_col}) - year({start_col})) + month({end_col}) - month({start_col})"
    )


def age_at_inception(
    birth_col: str = "birth_date", effective_col: str = "effective_date"
) -> Column:
    """Return the policyholder's age in fractional years on the policy's effective date."""
    return F.expr(f"datediff({effective_col}, {birth_col}) / {DAYS_PER_YEAR}D")


def calendar_parts(month_col: str = "month") -> dict[str, Column]:
    """Extract ``year`` and ``month_num`` columns from a date."""
    return {
        "year": F.expr(f"bigint(year({month_col}))"),
        "month_num": F.expr(f"bigint(month({month_col}))"),
    }


def cyclical_month(month_col: str = "month") -> dict[str, Column]:
    """Encode the month as sine and cosine features, so that December is adjacent to January."""
    angle = f"2 * pi() * month({month_col}) / 12"
    return {"month_sin": F.expr(f"sin({angle})"), "month_cos": F.expr(f"cos({angle})")}
