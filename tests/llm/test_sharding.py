import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimtide.llm import jobs
from claimtide.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import make_documents, with_conflicting_columns

NUM_KEYS = 40_000
SHARDS = (
    *(Shard("east", "a", 0, 1), Shard("east", "a", 1, 3), Shard("east", "b", 2, 2)),
    *(Shard("west", "c", 3, 1), Shard("west", "d", 4, 1), Shard("north", "e", 5, 2)),
)


def count_shard_moves(spark, old_shards, new_shards):
    """Count the keys for each (old shard, new shard) pair, including keys that do not move."""
    shard_cols = [
        ShardTree(shards).shard_of(F.col("id")) for shards in (old_shards, new_shards)
    ]
    return Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_cols).collect()))


def test_keys_are_distributed_in_proportion_to_shard_weight(spark):
    counts = count_shard_moves(spark, SHARDS, SHARDS[::-1])
    expected = {
        (shard.number, shard.number): NUM_KEYS * shard.weight / 10 for shard in SHARDS
    }
    assert counts == pytest.approx(expected, rel=0.05)


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    reweighted = (
        SHARDS[0]._replace(weight=2),
        SHARDS[1]._replace(weight=2),
        *SHARDS[2:],
    )
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, SHARDS, reweighted).items()
        if pair[0] != pair[1]
    }
    assert moved == pytest.approx({(1, 0): NUM_KEYS / 10}, rel=0.05)


def test_adding_shard_moves_keys_only_to_shards_in_its_region(spark):
    expanded = (*SHARDS, Shard("west", "d", 6, 2))
    assert {
        new for old, new in count_shard_moves(spark, SHARDS, expanded) if old != new
    } == {3, 4, 6}


def test_manifest_has_contiguous_slots_and_rebalances_only_to_new_shard(
    spark, sample_data
):
    texts = dict(
        spark.read.parquet(f"{sample_data}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    manifest = jobs.shard_manifest(spark, sample_data).orderBy("doc_id").collect()
    slots_by_shard = defaultdict(list)
    for row in manifest:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        slots_by_shard[row.shard].append(row.slot)
    assert len(manifest) == len(texts)
    assert slots_by_shard == {
        shard: list(range(len(slots_by_shard[shard]))) for shard in range(40)
    }
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {40}


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [(None, "no id"), (None, None), (1, "x" * 2_000_000), *[(2, "")] * 300]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    written_df = write_shards(docs, ShardTree.uniform(3), str(tmp_path))
    assert written_df.drop("shard", "slot").exceptAll(docs.drop("slot")).isEmpty()
    assert written_df.select("shard", "slot").distinct().count() == len(rows)
    assert written_df.select("doc_id", "shard").distinct().count() == 3
    assert assign_shards(docs.limit(0), ShardTree.uniform(3)).collect() == []


@pytest.mark.parametrize("shards", [(), SHARDS * 2, (Shard("east", "a", 0, 0),)])
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
