"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from the hash of the key
and the child's name, with a rate equal to its weight, and the lowest score is selected (Weil et
al., "CRUSH", 2006). Each child therefore receives keys in proportion to its weight, and reweighting
never moves a key between two children whose weights are unchanged.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.ranking import with_global_position
from claimtide.sources.tables import publish_table
from claimtide.workspace import materialize

TOPOLOGY_LEVELS = ("region", "rack", "number")


class Shard(NamedTuple):
    """A shard's location in the topology and its weight relative to the other shards."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be distinct.")
        if not self.shards or any(shard.weight <= 0 for shard in self.shards):
            raise ValueError("A tree needs at least one shard, and positive weights.")

    @classmethod
    def uniform(
        cls, num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order.

        Adding a shard in a new region moves rows only to that shard. Adding one to an existing
        region also moves rows to that region's other shards.
        """
        locations = (
            (i // shards_per_rack // racks_per_region, i // shards_per_rack, i)
            for i in range(num_shards)
        )
        return cls(
            tuple(
                Shard(f"region-{region}", f"rack-{rack}", i)
                for region, rack, i in locations
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Null is treated as a regular key."""
        children_type = "int"
        for _ in TOPOLOGY_LEVELS:
            children_type = (
                f"array<struct<name: string, weight: double, below: {children_type}>>"
            )
        subtree = F.from_json(
            F.lit(json.dumps(_build_shard_tree(self.shards, TOPOLOGY_LEVELS))),
            children_type,
        )
        for level in TOPOLOGY_LEVELS:
            subtree = _rendezvous_select(subtree, key, level)
        return subtree


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, the 0-based position in that shard in key order.

    The shard depends only on the key and the tree. Rows with the same key, including null, share a
    shard and get consecutive slots. Existing ``shard`` or ``slot`` columns are overwritten. Slots
    come from a range-partitioned sort, so a shard may be far larger than one task can hold.
    """
    keyed_df = df.select(F.struct("*").alias("row"), F.col(key_col).alias("key"))
    sharded_df = keyed_df.withColumn("shard", tree.shard_of(F.col("key")))
    # A unique tiebreaker lets the range sort split a hot key across partitions.
    with_serial_df = materialize(
        sharded_df.withColumn("serial", F.monotonically_increasing_id())
    )
    ranked_df = with_global_position(with_serial_df, ["shard", "key", "serial"])
    shard_offsets_df = ranked_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        ranked_df.join(F.broadcast(shard_offsets_df), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, tree: ShardTree, output_dir: str, key_col: str = "doc_id"
) -> DataFrame:
    """Publish `assign_shards` output to ``<output_dir>/shards/shard=<number>`` and read it back."""
    return publish_table(
        assign_shards(df, tree, key_col), output_dir, "shards", ["shard"]
    )


def _build_shard_tree(
    shards: Sequence[Shard], levels: Sequence[str]
) -> list[dict] | int:
    """Recursively group shards by ``levels`` into nested nodes, with shard numbers as leaves."""
    if not levels:
        return shards[0].number
    get_name = attrgetter(levels[0])
    children = {
        name: list(group)
        for name, group in groupby(sorted(shards, key=get_name), get_name)
    }
    return [
        {
            "name": str(name),
            "weight": float(sum(shard.weight for shard in members)),
            "below": _build_shard_tree(members, levels[1:]),
        }
        for name, members in children.items()
    ]


def _rendezvous_select(children: Column, key: Column, level: str) -> Column:
    """Return the subtree of the child with the lowest rendezvous score."""

    def score_child(child: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key, F.lit(level), child["name"]), 11
        )
        score = -F.log((hash_bits + 1) / 2.0**53) / child["weight"]
        return F.struct(score.alias("time"), child["below"].alias("below"))

    return F.array_min(F.transform(children, score_child))["below"]
