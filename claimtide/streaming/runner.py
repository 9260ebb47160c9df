"""Helpers for starting streaming queries that commit their micro-batches to a keyed table.

Commits are idempotent: each uses its batch ID, and a completed commit is never rewritten. Spark
replays an interrupted batch with the same ID, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from claimtide.operators.claims import prepare_claims
from claimtide.schema import CLAIMS_SCHEMA
from claimtide.sources.keyed_table import KeyedTable

# Per-policy or per-claim state grows too large for the JVM heap, so use the RocksDB state store.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a file stream.

    Without a trigger ``interval``, such as "5 minutes", the query processes the available files
    and stops. ``state_partitions`` defaults to the number of shuffle partitions and cannot change
    after the query's first run.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that discovers new files recursively."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            # By default, Spark ignores files modified more than a week before the newest file.
            maxFileAge="36500d",
        )

    def claims(self, spark: SparkSession, path: str) -> DataFrame:
        """Return a stream of prepared claims from the Parquet files under ``path``."""
        return prepare_claims(self.reader(spark).schema(CLAIMS_SCHEMA).parquet(path))


AVAILABLE_NOW = StreamOptions()


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    commit_batch: Callable[[DataFrame, int], None],
    table: KeyedTable,
    options: StreamOptions,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``commit_batch``.

    The checkpoint is stored inside the table's directory. ``default_conf`` holds Spark settings
    for this query, applied only where the session does not already set them.
    """
    spark = stream_df.sparkSession
    settings = {
        key: spark.conf.get(key, value) for key, value in (default_conf or {}).items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _temporary_session_conf(spark, settings):
        return writer.option("checkpointLocation", f"{table.path}/progress").start()


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the original values on exit.

    A streaming query copies the session conf on start, so it is safe to restore it right away.
    """
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
