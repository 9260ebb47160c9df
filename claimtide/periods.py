"""Default planning dates. Every job that uses one of them accepts an override."""

from collections.abc import Iterator
from datetime import date

# Forecast horizon in months, and the minimum number of observed months needed to forecast a series.
HORIZON = 5
MIN_POINTS = 3

FORECAST_START = date(2025, 8, 1)
HOLDOUT_START = date(2025, 3, 1)
GO_LIVE = date(2025, 5, 1)
CURRENT_YEAR_START = date(2025, 1, 1)
FIRST_MODEL_YEAR = 2021
LAST_COMPLETE_YEAR = 2024


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def iter_month_starts(start: date, before: date) -> Iterator[date]:
    """Yield the first day of each month, from the month of ``start`` up to ``before`` (exclusive)."""
    month = start.replace(day=1)
    while month < before:
        yield month
        month = next_month(month)
