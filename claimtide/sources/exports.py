"""Export forecasts as ``id,value`` CSV files for downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.sources.files import reserve_output_path, write_folder, write_single_file

# Standard CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_forecasts(long_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write multi-series forecasts in parallel, replacing any previous export, and read them back."""
    path = reserve_output_path(long_df.sparkSession, output_dir, name)
    write_folder(
        long_df.sparkSession,
        path,
        _format_values(long_df).write.options(**CSV_OPTIONS).csv,
    )
    return _read_export(long_df, path)


def write_forecast_file(
    long_df: DataFrame, output_dir: str, name: str = "forecast.csv"
) -> DataFrame:
    """Write a small single-series forecast as one CSV file, sorted by id, and read it back."""
    path = reserve_output_path(long_df.sparkSession, output_dir, name)
    sorted_df = _format_values(long_df).repartition(1).sortWithinPartitions("id")
    write_single_file(
        long_df.sparkSession, path, sorted_df.write.options(**CSV_OPTIONS).csv
    )
    return _read_export(long_df, path)


def _format_values(long_df: DataFrame) -> DataFrame:
    """Format values with two decimal places to avoid scientific notation such as 1.5E10."""
    formatted_value = F.expr(
        "coalesce(string(try_cast(value AS decimal(38,2))), string(value))"
    )
    return long_df.withColumn("value", formatted_value)


def _read_export(long_df: DataFrame, path: str) -> DataFrame:
    """Read an export back. A sentinel ``nullValue`` keeps quoted empty strings distinct from nulls."""
    reader = long_df.sparkSession.read.schema(long_df.schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue="\0", mode="FAILFAST")
