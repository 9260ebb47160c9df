"""Sort-based exact deduplication, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.corpus import (
    WHITESPACE_PATTERN,
    filter_by_row_keys,
    row_key,
    select_texts,
)
from claimtide.llm.ranges import Ranges
from claimtide.workspace import materialize

# Range boundaries store only a text prefix, so their size is independent of document length.
PREFIX_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    The normalised bytes are range-partitioned on sampled boundaries, each range is sorted, and each
    row is compared in full with the previous row. To avoid skew, a large group is split across
    several ranges and merged afterwards by comparing its first row in each.

    Each group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Null, empty and blank texts form one group. Identical rows all count towards the group size, and
    exactly one row per group is marked ``kept``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the normalised
    text, and ``row_key``.
    """
    texts = select_texts(docs, id_col, text_col)
    content = F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary")
    ranges = Ranges.sample(texts, _range_key(_content_sort_key(content), row_key()))

    # The row with the smallest rank key in each group is kept.
    rank_key = F.struct((-F.length("text")).alias("shortness"), row_key())
    normalised = texts.select(content.alias("content"), rank_key.alias("claim"))
    normalised = normalised.withColumn("place", _content_sort_key(F.col("content")))
    partition_key = _range_key(F.col("place"), F.col("claim.row_key"))
    runs = materialize(
        _group_within_ranges(
            normalised.withColumn("range", ranges.locate(partition_key)), ranges
        )
    )

    grouped = runs.join(
        F.broadcast(_merge_boundary_groups(runs)), ["range", "run"], "left"
    )
    best_rank_key = F.coalesce("group_best", "run_best")
    return grouped.select(
        "claim.row_key.doc_id",
        best_rank_key["row_key"]["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("starts_run") & (F.col("claim") == best_rank_key)).alias("kept"),
        "text_sha256",
        "claim.row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns."""
    return filter_by_row_keys(
        docs,
        find_exact_duplicates(docs, id_col, text_col).filter("kept"),
        id_col,
        text_col,
    )


def _content_sort_key(content: Column) -> Column:
    """Build a sort key from a text's prefix and hash. The hash separates texts sharing a prefix."""
    prefix = F.substring(content, 1, PREFIX_BYTES)
    return F.concat(F.hex(prefix), F.lit("-"), F.hex(F.xxhash64(content)), F.lit("-"))


def _range_key(sort_key: Column, doc_key: Column) -> Column:
    """Salt the sort key with a hash of the row key, so that identical texts can span ranges."""
    return F.concat(sort_key, F.hex(F.xxhash64(doc_key)))


def _group_within_ranges(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Sort each range and assign an id to each run of identical texts.

    Only the first row of a run that touches a range boundary retains its text, as ``cut_content``.
    """
    content_window = Window.partitionBy("range").orderBy("content", "claim")
    starts_run = ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
    lower_bound, upper_bound = (
        ranges.start(F.col("range") + offset) for offset in (0, 1)
    )
    on_boundary = lower_bound.startswith(F.col("place")) | upper_bound.startswith(
        F.col("place")
    )
    flagged = ranges.partition(df, "range").select(
        "range",
        "claim",
        F.row_number().over(content_window).alias("position"),
        starts_run.alias("starts_run"),
        F.when(starts_run & on_boundary, F.col("content")).alias("cut_content"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    run_id = F.count_if("starts_run").over(
        Window.partitionBy("range").orderBy("position")
    )
    run_window = Window.partitionBy("range", "run")
    return flagged.withColumn("run", run_id).withColumns(
        {
            "run_best": F.min("claim").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    """Compute group aggregates for runs that touch a range boundary: two narrow rows per range."""
    content_window = Window.partitionBy("cut_content")
    return runs.filter("cut_content IS NOT NULL").select(
        "range",
        "run",
        F.min("run_best").over(content_window).alias("group_best"),
        F.sum("run_size").over(content_window).alias("group_size"),
    )
