import random
import re

import pytest

from claimtide.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    make_documents,
    sorted_rows,
    unique_words,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, window):
    """Yield the expected rows by mapping every n-gram to the lowest doc_id that contains it."""
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0d]+", text or "")) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized:
        ngrams = (tuple(words[pos : pos + window]) for pos in range(len(words)))
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(ngrams)
            if min_doc_ids.get(ngram, doc_id) < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_words = (
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, " ".join(remaining_words), len(words), len(removed_positions)


@pytest.mark.parametrize(("window", "first_length"), [(50, 13), (7, 1), (1, 13)])
def test_overlapping_excerpts_match_brute_force(spark, configure, window, first_length):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(window)
    source_words = rng.choices(unique_words("w", 6), k=3000) + ["again"] * 200

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.randint(0, 2 * window + 10)] + [
            str(rng.random())
        ]

    texts = (
        rng.choice(" \n\t").join(sample_excerpt() + sample_excerpt() + sample_excerpt())
        for _ in range(120)
    )
    rows = [(rng.randrange(-50, 200), text) for text in texts]
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows), window, first_length
    )
    assert sorted_rows(deduped_df.drop("removed")) == sorted_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_handles_edge_case_rows_and_reports_removed_spans(spark):
    passage, other_text, long_text = map(
        " ".join, map(unique_words, "pol", (50, 50, 300_000))
    )
    short_text = passage.removesuffix(" p49")
    rows = [
        *[
            (None, other_text),
            (None, passage),
            (1, None),
            (2, " \n"),
            (3, passage),
            (3, passage),
        ],
        *[
            (4, short_text),
            (5, f"a\u00a0b\t{passage} c {passage}"),
            (6, f"{other_text} {other_text}"),
        ],
        *[(7, long_text), (8, f"{long_text} end"), (9, passage), (10, passage)],
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, rows)).coalesce(1)
    )
    actual = [(*row[:4], list(map(tuple, row.removed))) for row in deduped_df.collect()]
    assert sorted_rows(actual) == sorted_rows(
        [
            *[
                (None, other_text, 50, 0, []),
                (None, passage, 50, 0, []),
                (1, "", 0, 0, []),
            ],
            *[(2, "", 0, 0, []), (3, passage, 50, 0, []), (3, passage, 50, 0, [])],
            *[
                (4, short_text, 49, 0, []),
                (5, "a\u00a0b c", 102, 100, [(1, 51), (52, 102)]),
            ],
            *[
                (6, f"{other_text} {other_text}", 100, 0, []),
                (7, long_text, 300_000, 0, []),
            ],
            (8, "end", 300_001, 300_000, [(0, 300_000)]),
            *[(9, "", 50, 50, [(0, 50)]), (10, "", 50, 50, [(0, 50)])],
        ]
    )


def test_text_shuffle_is_reused_across_levels(spark, sample_data, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan")[0]
    assert final_plan.count("FileScan") == 2
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#", final_plan)) == 2
