"""Streaming jobs that incrementally update monthly series.

None uses a watermark: claims can arrive years after admission and must still be counted.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.attributes import UNKNOWN, coverage_region
from claimtide.functions.measures import claim_severity, sum_or_zero
from claimtide.operators.claims import resolve_claim_date_format, prepare_claims
from claimtide.operators.joins import Lookup
from claimtide.operators.policies import current_policies, prepare_policies
from claimtide.operators.series import (
    ADDITIVE_MEASURES,
    totals_to_series,
    aggregate_monthly_totals,
    aggregate_policy_month_totals,
)
from claimtide.schema import TARGETS
from claimtide.sources.deliveries import LoadResult, claim_layout, classify_lines
from claimtide.sources.keyed_table import KeyedTable
from claimtide.sources.tables import publish_table, read_table
from claimtide.streaming.runner import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_CONF,
    StreamOptions,
    RunningStream,
    start,
)

# Accumulate amounts as exact decimals, so that totals do not depend on batch boundaries.
RUNNING_TOTALS_SCHEMA = (
    "month date, frequency bigint, total_amount decimal(38,4), total_hospital_cost decimal(38,4), "
    "severity double"
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
MONTHLY_SERIES_SCHEMA = (
    "month date, frequency bigint, total_amount double, total_hospital_cost double, "
    "unique_policies bigint, severity double, last_received_at timestamp_ntz"
)


def stream_monthly_series(
    spark: SparkSession,
    claim_folder: str,
    *,
    output: str,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Update the portfolio's ``monthly_series`` as Parquet claim files arrive.

    The state holds each month's running totals, plus one entry per month and policy for an exact
    distinct policy count. Unlike ``dropDuplicates``, an aggregation combines a high-volume
    policy's rows before the shuffle.
    """
    table = KeyedTable(
        spark, f"{output}/monthly_series", ["month"], MONTHLY_SERIES_SCHEMA
    )
    claims_df = pace.claims(spark, claim_folder)
    running_totals_df = (
        claims_df.filter("month IS NOT NULL")
        # In a streaming query this is the micro-batch start time, which is unchanged on replay.
        .withColumn("batch_time", F.current_timestamp())
        .groupingSets([["month"], ["month", "policy_id"]], "month", "policy_id")
        .agg(
            F.expr("grouping(policy_id) = 1 AS is_month_total"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
            F.expr("count(claim_id) AS frequency"),
            sum_or_zero("approved_amount").alias("total_amount"),
            sum_or_zero("hospital_cost").alias("total_hospital_cost"),
            F.expr("max(received_at) AS last_received_at"),
        )
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        series_df = _aggregate_changed_months(batch_df)
        if batch_id > 0:
            series_df = _merge_with_previous(series_df, table.read(as_of=batch_id - 1))
        table.replace(series_df, batch_id)

    return RunningStream(
        start(running_totals_df, commit_batch, table, pace, ROCKSDB_STATE_CONF),
        table.read,
    )


def stream_coverage_series(
    spark: SparkSession,
    claim_folder: str,
    data_dir: str,
    *,
    output: str,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Update ``coverage_series``, a monthly series per coverage region, as claims arrive.

    The policies table is read once, when the stream starts.
    """
    schema = f"coverage string, {RUNNING_TOTALS_SCHEMA}"
    table = KeyedTable(
        spark, f"{output}/coverage_series", ["coverage", "month"], schema
    )
    policies_df = current_policies(
        prepare_policies(read_table(spark, data_dir, "policies"))
    )
    region_lookup = Lookup.of(
        policies_df.select("policy_id", coverage_region().alias("coverage")).dropna(),
        ["policy_id"],
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = region_lookup.attach_to_batch(
            aggregate_policy_month_totals(batch_df)
        )
        _commit_batch_totals(table, totals_df.fillna({"coverage": UNKNOWN}), batch_id)

    claims_df = pace.claims(spark, claim_folder)
    projected_df = claims_df.select(
        "claim_id", "policy_id", "month", "approved_amount", "hospital_cost"
    )
    return RunningStream(
        start(projected_df, commit_batch, table, pace),
        lambda: totals_to_series(table.read()).select(*table.keys, *TARGETS),
    )


def stream_claim_files(
    spark: SparkSession,
    claim_files: str,
    *,
    output: str,
    date_format: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Ingest each claim CSV file once as it arrives, and update ``delivered_series``.

    Records are appended to the table ``delivered_claims``, partitioned by ``batch`` and ``status``;
    rejected records include a rejection reason. Files must appear atomically, through a move or an
    atomic upload.
    """
    table = KeyedTable(
        spark, f"{output}/delivered_series", ["month"], RUNNING_TOTALS_SCHEMA
    )
    layout = claim_layout(resolve_claim_date_format(spark, date_format))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Collect at most `pace.files_per_batch` paths, escaping glob characters in each.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        lines_df = classify_lines(batch_df.sparkSession, paths, layout)
        published_df = publish_table(
            lines_df, f"{output}/delivered_claims", f"batch={batch_id}", ["status"]
        )
        accepted_df = prepare_claims(LoadResult(layout, published_df).accepted)
        _commit_batch_totals(table, aggregate_monthly_totals(accepted_df), batch_id)

    paths_df = (
        pace.reader(spark)
        .load(claim_files, "binaryFile", BINARY_FILE_SCHEMA)
        .select("path")
    )
    return RunningStream(
        start(paths_df, commit_batch, table, pace),
        lambda: totals_to_series(table.read()),
    )


def _commit_batch_totals(
    table: KeyedTable, totals_df: DataFrame, batch_id: int
) -> None:
    """Add the batch's monthly totals to the previous version of the series and commit the result."""
    columns = [*table.keys, *ADDITIVE_MEASURES]
    combined_df = totals_df.selectExpr(*columns).union(
        table.read(as_of=batch_id - 1).selectExpr(*columns)
    )
    summed_df = combined_df.groupBy(*table.keys).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES)
    )
    table.replace(summed_df.withColumn("severity", claim_severity()), batch_id)


def _aggregate_changed_months(changed_df: DataFrame) -> DataFrame:
    """Return the updated totals for the months in a batch.

    ``unique_policies`` counts only the policies not previously seen for that month.
    """
    monthly_df = changed_df.groupBy("month").agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE is_month_total) AS {name}")
            for name in (*ADDITIVE_MEASURES, "last_received_at")
        ),
        F.expr("count(policy_id) FILTER (WHERE is_new) AS unique_policies"),
    )
    return totals_to_series(monthly_df).selectExpr(
        "month", *ADDITIVE_MEASURES, "unique_policies", "severity", "last_received_at"
    )


def _merge_with_previous(changed_df: DataFrame, before: DataFrame) -> DataFrame:
    """Upsert the changed months into the previous series, summing their distinct policy counts."""
    merge_exprs = {
        name: f"coalesce(new.{name}, old.{name})" for name in changed_df.columns
    }
    merge_exprs["unique_policies"] = (
        "zeroifnull(new.unique_policies) + zeroifnull(old.unique_policies)"
    )
    joined_df = changed_df.alias("new").join(
        before.alias("old"), F.expr("new.month = old.month"), "full"
    )
    return joined_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in merge_exprs.items())
    )
