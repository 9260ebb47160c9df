"""Base DataFrames shared by the jobs, built from a directory of input tables."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimtide.operators.claims import filter_by_admission_date, prepare_claims
from claimtide.operators.policies import current_policies, prepare_policies
from claimtide.operators.profiles import policy_years
from claimtide.operators.series import (
    fill_gaps,
    get_gap_filled_extent,
    monthly_series,
    build_segment_series,
    repartition_by_series,
)
from claimtide.schema import TARGETS
from claimtide.sources.tables import read_table
from claimtide.workspace import materialize

POLICY_KEYS = ("policy_id",)
DOMICILE_KEYS = ("domicile",)


@dataclass(frozen=True)
class Portfolio:
    """DataFrames over a directory of input tables, each built lazily on first access."""

    spark: SparkSession
    data_dir: str
    period: tuple[date, date] | None = None

    def between(self, start: date = date.min, before: date = date.max) -> "Portfolio":
        """Return a copy with claims filtered to admission dates in ``[start, before)``."""
        return replace(self, period=(start, before))

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def claims(self) -> DataFrame:
        """Claims with parsed types and derived columns."""
        raw_claims = self.table("claims")
        return prepare_claims(
            filter_by_admission_date(raw_claims, *self.period)
            if self.period
            else raw_claims
        )

    @cached_property
    def policies(self) -> DataFrame:
        """All policy records with parsed types, before deduplication."""
        return prepare_policies(self.table("policies"))

    @cached_property
    def current_policies(self) -> DataFrame:
        """Policies deduplicated to the latest record per policy ID."""
        return current_policies(self.policies)

    @cached_property
    def total_series(self) -> DataFrame:
        """Monthly targets aggregated over the whole portfolio."""
        return monthly_series(self.claims).selectExpr("month", *TARGETS)

    @cached_property
    def policy_months(self) -> DataFrame:
        """Monthly targets per policy ID in the claims, for joins on policy and month."""
        return monthly_series(self.claims, POLICY_KEYS).selectExpr(
            *POLICY_KEYS, "month", *TARGETS
        )

    @cached_property
    def policy_series(self) -> DataFrame:
        """``policy_months`` repartitioned by policy, for per-series operations.

        The claim count is an upper bound on the row count and needs no Parquet column reads.
        """
        return repartition_by_series(
            self.policy_months, POLICY_KEYS, self.table("claims").count()
        )

    @cached_property
    def filled_policy_series(self) -> DataFrame:
        """Policy series gap-filled up to the latest month across all policies.

        The policy-months are materialised first, so reusing the result does not rescan the claims.
        """
        monthly_df = materialize(self.policy_months)
        latest_month, row_count = get_gap_filled_extent(monthly_df, POLICY_KEYS)
        return fill_gaps(
            repartition_by_series(monthly_df, POLICY_KEYS, row_count),
            POLICY_KEYS,
            latest_month,
        )

    @cached_property
    def domicile_series(self) -> DataFrame:
        """Monthly targets per domicile."""
        series = build_segment_series(self.claims, self.current_policies, DOMICILE_KEYS)
        return series.selectExpr(*DOMICILE_KEYS, "month", *TARGETS)

    def policy_years(self, first_year: int, last_year: int) -> DataFrame:
        """Build modelling rows for the given years, which also require the prior year's claims."""
        claims = self.between(
            date(first_year - 1, 1, 1), date(last_year + 1, 1, 1)
        ).claims
        return policy_years(self.current_policies, claims, first_year, last_year)
