"""Streaming jobs that monitor individual policies and claims.

Each job is a stateful aggregation that upserts only the changed rows, so the cost of a micro-batch
is proportional to its size. The table is rewritten only when a batch compacts the accumulated
changes into a snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.measures import clamp_non_negative, sum_or_zero
from claimtide.operators.joins import Lookup
from claimtide.operators.profiles import policy_claim_stats
from claimtide.operators.ranking import latest_per_key
from claimtide.schema import CLAIM_UPDATES_SCHEMA
from claimtide.sources.keyed_table import DELETED_COLUMN, KeyedTable
from claimtide.sources.tables import read_table
from claimtide.streaming.runner import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_CONF,
    StreamOptions,
    RunningStream,
    start,
)

OVERRUNS_SCHEMA = "policy_id string, month date, forecast_amount double, actual_amount double, excess double"


def stream_policy_stats(
    spark: SparkSession,
    claim_folder: str,
    *,
    output: str,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Upsert each policy's twelve claim measures into ``policy_stats`` as claims arrive."""
    stats_df = policy_claim_stats(pace.claims(spark, claim_folder))
    table = KeyedTable(spark, f"{output}/policy_stats", ["policy_id"], stats_df.schema)
    return RunningStream(
        start(stats_df, table.upsert, table, pace, ROCKSDB_STATE_CONF), table.read
    )


def stream_claim_updates(
    spark: SparkSession,
    update_folder: str,
    *,
    output: str,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Upsert each claim's latest state from a change feed into ``changed_claims``.

    The feed may contain duplicate and out-of-order updates. A deleted claim is kept as a
    tombstone, so that an older update cannot restore it.
    """
    feed_df = pace.reader(spark).schema(CLAIM_UPDATES_SCHEMA).parquet(update_folder)
    changes_df = feed_df.selectExpr(
        "claim_id",
        "update_id",
        "change_type = 'delete' AS is_deleted",
        "policy_id",
        "admit_date",
        "paid_date",
        "approved_amount",
        "hospital_cost",
    )
    table = KeyedTable(
        spark, f"{output}/changed_claims", ["claim_id"], changes_df.schema
    )
    latest_df = latest_per_key(changes_df, table.keys, "update_id")
    return RunningStream(
        start(latest_df, table.upsert, table, pace, ROCKSDB_STATE_CONF), table.read
    )


def stream_forecast_overruns(
    spark: SparkSession,
    claim_folder: str,
    data_dir: str,
    *,
    output: str,
    pace: StreamOptions = AVAILABLE_NOW,
) -> RunningStream:
    """Maintain ``overruns``: the policy-months whose approved total exceeds their highest forecast.

    An overrun is deleted when a reversal brings the total back within the forecast.
    """
    table = KeyedTable(
        spark, f"{output}/overruns", ["policy_id", "month"], OVERRUNS_SCHEMA
    )
    max_forecast = F.max(clamp_non_negative("total_amount")).alias("forecast_amount")
    forecasts_df = read_table(spark, data_dir, "outside_forecasts")
    forecast_lookup = Lookup.of(
        forecasts_df.groupBy(*table.keys).agg(max_forecast).dropna(), table.keys
    )
    forecast_months = forecast_lookup.rows.agg(F.collect_set("month")).first()[0]

    claims_df = pace.claims(spark, claim_folder)
    running_totals_df = (
        claims_df.filter(
            F.col("month").isin(forecast_months) & F.col("policy_id").isNotNull()
        )
        .groupBy(*table.keys)
        .agg(sum_or_zero("approved_amount").cast("double").alias("actual_amount"))
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        comparison_df = forecast_lookup.attach_to_batch(batch_df, "inner").selectExpr(
            *table.keys,
            "forecast_amount",
            "actual_amount",
            "actual_amount - forecast_amount AS excess",
            f"actual_amount <= forecast_amount AS {DELETED_COLUMN}",
        )
        table.upsert(comparison_df, batch_id)

    return RunningStream(
        start(running_totals_df, commit_batch, table, pace, ROCKSDB_STATE_CONF),
        table.read,
    )
