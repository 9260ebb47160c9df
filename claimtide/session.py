"""SparkSession factory and default Spark configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column doubles the time to build the wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, locally on ``local_cores`` threads or as set by ``spark-submit``.

    Jobs produce the same results in any session; none of these settings affect correctness.
    """
    builder = SparkSession.builder.appName("claimtide")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config("spark.ui.showConsoleProgress", "false")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
