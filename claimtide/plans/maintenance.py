"""Jobs that incrementally update stored tables from the claims change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators.changes import get_latest_changes, recompute_affected_months
from claimtide.operators.series import monthly_series
from claimtide.plans.portfolio import Portfolio
from claimtide.schema import CLAIMS_SCHEMA
from claimtide.sources import files
from claimtide.sources.keyed_table import KeyedTable
from claimtide.sources.tables import create_local_table
from claimtide.workspace import resolve_output_dir


def merge_claim_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge updates, deletes and late-arriving claims into the keyed table ``claims``.

    The first run initialises the table from the extract. The merge is idempotent, shuffles only
    claims that may have changed, and writes a new snapshot so that reads are plain scans.
    """
    portfolio = Portfolio(spark, data_dir)
    claims_table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output)}/claims",
        ["claim_id"],
        CLAIMS_SCHEMA,
    )
    if claims_table.last_commit() is None:
        claims_table.replace(portfolio.table("claims"))
    claims_table.merge(get_latest_changes(portfolio.table("claim_updates")))
    return claims_table.read()


def refresh_monthly_series(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert only the months affected by claim changes into the keyed table ``monthly_series``.

    The first run initialises the table from the extract. ``refreshed`` flags recomputed months.
    The change feed may grow between runs, but must retain all changes since the extract.
    """
    portfolio = Portfolio(spark, data_dir)
    series_table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/monthly_series", ["month"]
    )
    if series_table.last_commit() is None:
        series_table.replace(
            monthly_series(portfolio.claims).withColumn("refreshed", F.lit(False))
        )
    changes = get_latest_changes(portfolio.table("claim_updates"))
    previously_refreshed = series_table.read().filter("refreshed").select("month")
    recomputed_df = recompute_affected_months(
        portfolio.table("claims"), changes, previously_refreshed
    )
    series_table.upsert(recomputed_df.withColumn("refreshed", F.lit(True)))
    return series_table.read()


def superseded_folders(spark: SparkSession, output: str) -> DataFrame:
    """List the replaced tables and old commits under ``output`` that a retention job may expire."""
    replaced_dir = f"{output}/{files.REPLACED_DIR}"
    folders = [
        f"{replaced_dir}/{name}" for name in files.list_directory(spark, replaced_dir)
    ]
    for name in files.list_directory(spark, output):
        folders += KeyedTable(spark, f"{output}/{name}", ()).superseded()
    return create_local_table(spark, [(folder,) for folder in folders], "folder string")
