import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from claimtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import make_documents, sorted_rows, with_conflicting_columns

LONG_TEXT = "word " * 400_000

EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, " a\t\r\n\x0b\x0cb"),
    (3, "a\u00a0b"),
    (4, "A b"),
    (6, None),
    (5, ""),
    (7, "twice"),
    (7, "twice"),
    (None, "tie"),
    (9, "tie"),
    (8, "tie"),
    (10, "é𝐊"),
    (10, "same id"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
]


def test_find_exact_duplicates_handles_edge_cases(spark):
    groups_df = find_exact_duplicates(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert sorted_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == sorted_rows(
        [
            *[(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)],
            *[(5, 5, 2, True), (6, 5, 2, False), (7, 7, 2, True), (7, 7, 2, False)],
            *[(8, 8, 3, True), (9, 8, 3, False), (None, 8, 3, False)],
            *[
                (10, 10, 1, True),
                (10, 10, 1, True),
                (11, 11, 1, True),
                (12, 12, 1, True),
            ],
        ]
    )
    assert (
        groups_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_group(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        2,
        3,
        4,
        5,
        7,
        8,
        10,
        10,
        11,
        12,
    ]
    assert deduplicated_df.exceptAll(docs).isEmpty()


def test_skewed_group_is_split_across_partitions_and_counted_correctly(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    rng = random.Random(1)
    prefix = "the same long opening words " * 3
    rows = [
        (n, prefix + ("hot" if n % 2 else str(rng.randrange(900)))) for n in range(6000)
    ]
    group_sizes = Counter(text for _, text in rows)
    first_ids = {text: n for n, text in reversed(rows)}

    groups_df = find_exact_duplicates(make_documents(spark, rows))
    assert sorted_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == sorted_rows(
        (n, first_ids[text], group_sizes[text], n == first_ids[text])
        for n, text in rows
    )
    partition_sizes_df = groups_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 8
