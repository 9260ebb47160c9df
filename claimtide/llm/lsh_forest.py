"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a sorted table.

Each text has one label per tree: the tree index followed by a few MinHash digits, packed into one
integer. The sorted labels are the leaves of a prefix trie, and texts that share a prefix form a
subtree. Two texts with Jaccard similarity ``s`` share ``d`` digits with probability ``s ** d``, so
a shorter prefix finds more true matches but also more false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.words import mix64

DIGIT_SPACE_BITS = 56
MAX_DIGITS = 8
MAX_TREES = 128


@dataclass(frozen=True)
class LshForest:
    """An LSH forest configured for a similarity threshold and a target recall.

    ``recall`` is the probability of finding all of a text's matches if each is exactly at
    ``threshold``. More similar pairs are missed far less often: with the defaults, the false
    negative rate is 6e-5 at similarity 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.trees <= MAX_TREES
        ):
            raise ValueError(
                f"Need a threshold in (0, 1], a recall in (0, 1), 1-{MAX_TREES} trees"
            )
        if self.miss_rate(1) > 1 - self.recall:
            raise ValueError(
                "These trees are too few to reach this recall at this threshold."
            )

    def miss_rate(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides in no tree at ``depth``."""
        return (1 - self.threshold**depth) ** self.trees

    @property
    def digits(self) -> int:
        """The label length: the longest prefix at which the target recall is achievable."""
        depths = range(1, MAX_DIGITS + 1)
        return max(
            depth for depth in depths if self.miss_rate(depth) <= 1 - self.recall
        )

    @property
    def digit_bits(self) -> int:
        """The number of bits retained from each MinHash value."""
        return DIGIT_SPACE_BITS // self.digits

    def labels(self, shingles: np.ndarray, start_offsets: np.ndarray) -> np.ndarray:
        """Compute one label per text and tree from shingle hashes split at ``start_offsets``."""
        seeds = mix64(np.arange(1, self.digits * self.trees + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        hashes = shingles.astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * factor, start_offsets)
                for factor in multipliers
            ]
        )
        digits = mix64(minhashes.astype(np.uint64)) >> np.uint64(64 - self.digit_bits)
        labels = np.arange(self.trees)[:, None]
        for digit in digits.astype(np.int64).reshape(
            self.digits, self.trees, len(start_offsets)
        ):
            labels = labels << self.digit_bits | digit
        return labels.T

    def matches(self, nodes: DataFrame) -> DataFrame:
        """Return the ``nodes`` whose ``labels`` collide, with the prefix ``depth`` to search.

        Each text starts at its full label and shortens the prefix, equally in all trees, until it
        reaches the target recall. With one neighbour there is only one link to miss, so the full
        label suffices. A text in a large bucket has many neighbours and needs a shorter prefix.
        ``home`` is the smallest node id in its buckets, which most texts in a cluster share, and
        ``centrality`` is its neighbour count summed over all trees.
        """
        leaves = nodes.select(F.explode("labels").alias("label"), "node").orderBy(
            "label", "node"
        )
        collisions = leaves.mapInArrow(
            _find_colliding_leaves, "node long, neighbours long, first long"
        )
        max_neighbours = F.max("neighbours")
        depth = F.lit(self.digits)
        for prefix_length in range(self.digits, 1, -1):
            is_below_recall = (
                max_neighbours * self.miss_rate(prefix_length) > 1 - self.recall
            )
            depth = F.when(is_below_recall, prefix_length - 1).otherwise(depth)
        return collisions.groupBy("node").agg(
            depth.alias("depth"),
            F.min("first").alias("home"),
            F.sum("neighbours").alias("centrality"),
        )

    def subtrees(self, labels: Column, depth: Column) -> Column:
        """Return the ids of the subtrees containing a text, from ``depth`` to leaf, in all trees.

        Texts that share a subtree are candidate pairs.
        """

        def get_subtree_ids(level: Column) -> Column:
            shift_bits = (self.digits - level) * self.digit_bits
            prefixes = F.transform(
                labels, lambda label: F.call_function("shiftright", label, shift_bits)
            )
            return F.transform(prefixes, lambda prefix: F.xxhash64(level, prefix))

        return F.flatten(
            F.transform(F.sequence(depth, F.lit(self.digits)), get_subtree_ids)
        )


def _find_colliding_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted leaves in runs of equal labels, with each run's neighbour count and first node.

    A run at either end of a batch may continue in the adjacent batch, so it counts as having one
    extra member. The size of a bucket larger than a batch is therefore capped at the batch size.
    """
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy()
        nodes = batch["node"].to_numpy()
        run_starts = np.flatnonzero(np.diff(labels, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(labels))
        run_neighbours = run_lengths - 1
        run_neighbours[[0, -1]] += 1
        neighbour_counts = np.repeat(run_neighbours, run_lengths)
        first_nodes = np.repeat(nodes[run_starts], run_lengths)
        leaves = pa.record_batch(
            {"node": nodes, "neighbours": neighbour_counts, "first": first_nodes}
        )
        yield leaves.filter(neighbour_counts > 0)
