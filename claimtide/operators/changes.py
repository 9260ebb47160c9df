"""Change data capture for corrections, withdrawals and late-arriving claims after the extract."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.claims import filter_by_admission_date, prepare_claims
from claimtide.operators.joins import Lookup
from claimtide.operators.ranking import latest_per_key
from claimtide.operators.series import monthly_series
from claimtide.sources.keyed_table import DELETED_COLUMN
from claimtide.sources.tables import create_local_table
from claimtide.workspace import materialize


def get_latest_changes(updates_df: DataFrame) -> DataFrame:
    """Return the latest change for each claim by ``update_id``, with deletes flagged."""
    latest_df = latest_per_key(updates_df, ["claim_id"], "update_id")
    flagged_df = latest_df.withColumn(DELETED_COLUMN, F.col("change_type") == "delete")
    return flagged_df.drop("update_id", "change_type")


def recompute_affected_months(
    claims_df: DataFrame, changes_df: DataFrame, previously_affected_df: DataFrame
) -> DataFrame:
    """Recompute series rows only for months where ``changes_df`` adds or removes a raw claim.

    Months in ``previously_affected_df`` are also recomputed, because the change that affected them
    may since have been superseded. A month with no remaining claims is flagged as deleted.
    """
    changes_df = materialize(changes_df)
    changed_ids = Lookup.of(changes_df.select("claim_id"), ["claim_id"])
    upserts_df = changes_df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
    affected_claims_df = prepare_claims(
        changed_ids.attach(claims_df, "semi").unionByName(upserts_df)
    )
    (months,) = (
        affected_claims_df.select("month")
        .union(previously_affected_df)
        .agg(F.collect_set("month"))
        .first()
    )

    recent_df = filter_by_admission_date(claims_df, first=min(months, default=date.max))
    merged_df = prepare_claims(
        changed_ids.attach(recent_df, "anti").unionByName(upserts_df)
    )
    months_df = create_local_table(
        claims_df.sparkSession, [(month,) for month in months], "month date"
    )
    recomputed_df = monthly_series(
        merged_df.join(F.broadcast(months_df), "month", "semi")
    )
    return months_df.join(recomputed_df, "month", "left").withColumn(
        DELETED_COLUMN, F.isnull("frequency")
    )
