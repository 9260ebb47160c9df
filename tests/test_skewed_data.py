"""Operators must return exact results and keep partitions balanced under key skew."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtide.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    Lookup,
    split_by_bloom_filter,
)
from claimtide.operators.quantiles import exact_quantiles
from claimtide.operators.ranking import with_global_position
from tests.support import assert_same_rows, with_row_counter

PROBABILITIES = {"lowest": 0, "tenth": 0.1, "median": 0.5, "p99": 0.99, "highest": 1}


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_LIMIT_CONF_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)


@pytest.fixture
def facts(spark):
    """Return a fact table where a third of the rows share one hot key and another third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(30_000, numPartitions=40).selectExpr(key_expr)


@pytest.fixture
def attributes(spark):
    return spark.range(300).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS attribute"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(no_broadcasts, facts, attributes, how):
    lookup = Lookup.of(attributes, ["key"])
    assert not lookup.is_small
    assert_same_rows(lookup.attach(facts, how), facts.join(attributes, "key", how))


def test_salted_lookup_spreads_hot_and_null_keys(no_broadcasts, facts, attributes):
    joined_df = Lookup.of(attributes, ["key"]).attach(facts)
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 6


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    build_df = probe_df.filter("key IS NULL OR key % 10 = 0")
    candidates_df, unmatched_df = split_by_bloom_filter(probe_df, build_df, ["key"])
    assert build_df.exceptAll(candidates_df).isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 10_050


def test_batch_join_evaluates_batch_once_and_filters_lookup_before_shuffle(
    spark, no_broadcasts, capsys
):
    lookup = Lookup.of(spark.range(50_000).selectExpr("id", "-id AS attribute"), ["id"])
    batch_df, rows_read = with_row_counter(spark.range(49_998, 50_001))
    joined_df = lookup.attach_to_batch(batch_df)
    assert sorted(joined_df.collect()) == [
        (49_998, -49_998),
        (49_999, -49_999),
        (50_000, None),
    ]
    assert rows_read.value == 3
    joined_df.explain()
    lookup_subplan = capsys.readouterr().out.rsplit("Exchange hashpartitioning", 1)[1]
    assert re.search(r"Filter .*_bits.*attribute", lookup_subplan, re.DOTALL)


def test_broadcast_limit_accounts_for_string_length(spark, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, 10_000)
    short_df, long_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {n}) AS t") for n in (1, 5000)
    )
    assert Lookup.of(short_df, ["id"]).is_small
    assert not Lookup.of(long_df, ["id"]).is_small


def test_global_positions_are_contiguous_across_partitions(spark, no_broadcasts):
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, 0, id * 7919 % 1000) AS score"
    )
    ranked = with_global_position(df, [F.desc("score"), "id"]).collect()
    ranked.sort(key=lambda row: (-row.score, row.id))
    assert [(row.position, row.row_count) for row in ranked] == [
        (i, 5000) for i in range(5000)
    ]


@pytest.mark.parametrize("max_rows_per_cell", [5, 1_000_000])
def test_exact_quantiles_match_numpy_across_distributions(spark, max_rows_per_cell):
    rng = np.random.default_rng(1)
    groups = {
        "skewed": rng.lognormal(10, 3, 3000),
        "signed": rng.normal(0, 0.01, 1001),
        "crowded": 1e12 + rng.integers(0, 10**6, 2000) / 100,
        "copies": np.where(rng.random(2000) < 0.6, 42.0, rng.random(2000) * 100),
        "pair": np.array([-1.0, 1e9]),
        None: np.array([7.5]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("pair", None), ("void", None)], "name string, x double"
    )
    actual = exact_quantiles(
        df, "x", PROBABILITIES, ["name"], max_rows_per_cell
    ).collect()
    assert {row.name for row in actual} == groups.keys()
    for name, *quantiles in actual:
        expected = np.quantile(groups[name], list(PROBABILITIES.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-12)
