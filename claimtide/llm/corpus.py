"""Helpers for reading and sampling corpus tables and joining operator results back to full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

ROW_KEY_TYPE = "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    doc_id = F.col(id_col).cast("bigint")
    return docs.select(doc_id.alias("doc_id"), null_to_empty(text_col).alias("text"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    doc_id = F.col(id_col).cast("bigint")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64(null_to_empty(text_col)).alias("text_hash"),
    ).alias("row_key")


def pack_rows_with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid column name collisions, and add its ``row_key``.

    The key's fields are nullable, matching keys read from Arrow or Parquet. Otherwise a join would
    partition on a cast of the key, and a subsequent group-by would shuffle all texts again.
    """
    key = row_key(id_col, text_col).cast(ROW_KEY_TYPE).alias("row_key")
    return docs.select(F.struct("*").alias("row"), key)


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df``."""
    matched = pack_rows_with_key(docs, id_col, text_col).join(
        keys_df.select("row_key"), "row_key", "semi"
    )
    return matched.dropDuplicates(["row_key"]).select("row.*")


def deterministic_uniform(*columns: Column | str, seed: int) -> Column:
    """Return a hash-based pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12) / 2.0**52


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by content hash, independent of row order.

    Rows are pre-filtered, because otherwise every task would emit its own top ``max_rows`` rows.
    """
    sample_key = deterministic_uniform(*df.columns, seed=seed)
    candidates = df.filter(sample_key < 1.5 * max_rows / max(df.count(), 1))
    return candidates.distinct().orderBy(sample_key).limit(max_rows)
