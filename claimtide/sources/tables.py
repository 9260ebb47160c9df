"""Read input tables and publish job results as Parquet."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtide.schema import TABLE_SCHEMAS
from claimtide.sources.files import reserve_output_path, write_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``output_dir``, replacing any previous run's table.

    The previous table stays in place until the new one is complete. Returns the table read back
    from storage, so that downstream steps do not recompute it.
    """
    path = reserve_output_path(df.sparkSession, output_dir, name)
    write_folder(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)
    published_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return published_df.selectExpr(*(f"`{column}`" for column in df.columns))


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local relation for small data such as model parameters.

    The rows are embedded in the query plan, so reading them requires no Spark task.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
