import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimtide.llm import jaccard_join as join_module
from claimtide.llm.components import connected_components
from claimtide.llm.jaccard_join import drop_near_duplicates, jaccard_join
from claimtide.llm.lsh_forest import LshForest
from claimtide.llm.words import Words
from claimtide.operators.joins import BROADCAST_LIMIT_CONF_KEY
from claimtide.sources.tables import create_local_table
from tests.llm.support import (
    make_documents,
    sorted_rows,
    unique_words,
    with_conflicting_columns,
)

LONG_TEXT = unique_words("long", 300_000)

EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "two words"),
        (5, "two\twords "),
        (6, "two words on"),
    ],
    *[
        (7, "twice"),
        (7, "twice"),
        (None, "has a twin"),
        (8, "has a twin"),
        (None, "alone"),
    ],
    # A Jaccard similarity of 4/5 shingles is exactly at the threshold; 4/6 is below it.
    *[(10 + extra, " ".join(unique_words("edge", 8 + extra))) for extra in (0, 1)],
    *[(20 + extra, " ".join(unique_words("below", 8 + extra))) for extra in (0, 2)],
    *[
        (30, " ".join(LONG_TEXT)),
        (31, " ".join(LONG_TEXT[20_000:])),
        (32, " ".join(LONG_TEXT[:100_000])),
    ],
]


def brute_force_jaccard_join(rows):
    """Return each document's cluster ID and link count by comparing all pairs."""
    shingles = {n: set(zip(*(text.split()[k:] for k in range(5)))) for n, text in rows}
    cluster_ids, link_counts = {n: n for n in shingles}, dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                n: min_id if label == max_id else label
                for n, label in cluster_ids.items()
            }
    return [(n, cluster_ids[n], link_counts[n]) for n in shingles]


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_on_dense_clusters_chains_and_boilerplate(
    spark, configure, count_links
):
    configure(BROADCAST_LIMIT_CONF_KEY, 0)
    rng = random.Random(3)
    cluster_docs = [unique_words("crowd", 150) for _ in range(120)]
    for i, words in enumerate(cluster_docs):
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = f"edit{i}"
    chain_docs = [
        unique_words("chain", 500)[8 * step : 8 * step + 100] for step in range(40)
    ]
    boilerplate_docs = [
        unique_words("notice", 60) + unique_words(f"own{n}-", n % 20) for n in range(60)
    ]
    texts = [" ".join(words) for words in cluster_docs + chain_docs + boilerplate_docs]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    joined_df = jaccard_join(
        make_documents(spark, rows), block_texts=16, count_links=count_links
    )
    expected = [
        row if count_links else row[:2] for row in brute_force_jaccard_join(rows)
    ]
    assert sorted(joined_df.drop("kept", "row_key").collect()) == expected


@pytest.mark.parametrize(("length", "count_links"), [(150, True), (60, False)])
def test_variants_of_one_text_skip_pairwise_tile_comparison(
    spark, monkeypatch, length, count_links
):
    def fail_if_called(*_):
        raise AssertionError("Members of a core were compared with each other.")

    monkeypatch.setattr(join_module, "_tile_links", fail_if_called)
    original = unique_words("crowd", length)
    variants = (
        [*original[: n % length], f"x{n}", *original[n % length + 1 :]]
        for n in range(3000)
    )
    rows = enumerate(map(" ".join, [*variants, original, original]))
    joined_df = jaccard_join(make_documents(spark, rows), count_links=count_links)
    actual = joined_df.drop("doc_id", "kept", "row_key").collect()
    assert actual == [(0, 3001) if count_links else (0,)] * 3002


@pytest.mark.parametrize("block_texts", [256, 1])
def test_jaccard_join_handles_edge_cases(spark, block_texts):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    joined_df = jaccard_join(docs, block_texts=block_texts)
    assert sorted_rows(
        joined_df.select("doc_id", "class_id", "n_links")
    ) == sorted_rows(
        [
            *[(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 0)],
            *[(7, 7, 1), (7, 7, 1), (None, 8, 1), (8, 8, 1), (None, None, 0)],
            *[(10, 10, 1), (11, 10, 1), (20, 20, 0), (22, 22, 0)],
            *[(30, 30, 1), (31, 30, 1), (32, 32, 0)],
        ]
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS[:-3]))
    deduplicated_df = drop_near_duplicates(docs).orderBy("doc_id")
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row.doc_id for row in deduplicated_df.collect()] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        20,
        22,
    ]


def test_drop_near_duplicates_does_not_shuffle_after_semi_join(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_near_duplicates(make_documents(spark, EDGE_CASE_ROWS[:-3])).explain()
    plan_after_join, _ = capsys.readouterr().out.split("LeftSemi")
    assert "Exchange" not in plan_after_join


@pytest.mark.parametrize("forest", [LshForest(), LshForest(recall=0.9, trees=8)])
def test_lsh_meets_target_recall_at_threshold(forest):
    pairs = [
        (words[:-5], words[5:])
        for words in (unique_words(f"{n}-", 54) for n in range(4000))
    ]
    texts = pa.array([" ".join(words) for pair in pairs for words in pair])
    shingles, offsets = Words.of(texts).shingles(5)
    labels = forest.labels(shingles, offsets[:-1])
    collisions = labels[0::2] == labels[1::2]
    assert collisions.mean() == pytest.approx(0.8**forest.digits, rel=0.03)
    assert collisions.any(axis=1).mean() >= forest.recall - 0.001


def test_larger_lsh_buckets_use_shorter_prefixes(spark):
    bucket_labels = np.repeat([2, 10, 100], [2, 10, 100]).tolist()
    leaves = [
        (node, [label]) for node, label in enumerate([*bucket_labels, 0, 50, 999])
    ]
    nodes_df = create_local_table(spark, leaves, "node long, labels array<long>")
    matches_by_node = {
        row.node: row[1:] for row in LshForest().matches(nodes_df).collect()
    }
    assert [matches_by_node[node] for node in (1, 5, 50)] == [
        (6, 0, 1),
        (5, 2, 9),
        (4, 12, 99),
    ]
    assert 113 not in matches_by_node


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        LshForest(threshold=0.1, trees=4)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_table(spark, edges, "a int, b int"), "a", "b"
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert sorted(components_df.collect()) == sorted(expected.items())
