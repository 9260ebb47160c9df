"""Claims with day-first dates must produce the same results as claims with ISO dates."""

from datetime import date

import pytest

from claimtide.operators.claims import DATE_FORMAT_CONF_KEY
from claimtide.plans import audits, series
from claimtide.plans.portfolio import Portfolio
from claimtide.streaming.running_series import stream_monthly_series
from tests.support import assert_same_rows, make_claim, month, write_tables


def spring_series(spark, data_dir):
    return (
        Portfolio(spark, data_dir)
        .between(date(2024, 3, 1), date(2024, 6, 1))
        .total_series
    )


def streamed_series(spark, data_dir):
    return stream_monthly_series(
        spark, f"{data_dir}/claims.*", output=f"{data_dir}/out"
    ).result()


@pytest.mark.parametrize(
    "job",
    [series.monthly_series, audits.unreadable_dates, spring_series, streamed_series],
)
def test_custom_date_format_matches_iso_result(spark, configure, tmp_path, job):
    def write_claims(dir_name, date_template):
        days = (month(index).replace(day=1 + index % 2 * 12) for index in range(14))
        claims = [
            make_claim(admit_date=date_template.format(day), paid_date="pending")
            for day in days
        ]
        return write_tables(tmp_path / dir_name, claims=claims)

    expected = job(spark, write_claims("iso", "{0}")).toArrow()
    configure(DATE_FORMAT_CONF_KEY, "d/M/yyyy")
    assert expected.num_rows > 0
    assert_same_rows(
        job(spark, write_claims("other", "{0.day}/{0.month}/{0.year}")), expected
    )
