"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical words are deduplicated into one node, so copies need no comparisons.
2. An LSH forest finds the nodes that may have matches.
3. In an oversized cluster of candidates, the nodes close to the centre form a core and are linked
   without pairwise comparisons.
4. Nodes are packed into blocks of bounded size, keeping neighbours together. Two blocks form a tile
   (a block pair) if any of their members share a subtree of the forest, unless both belong to the
   same core. A task verifies each tile exactly with a matrix product.
5. Instead of pairs, a tile emits one row per member: its link count in the tile, and one edge that
   preserves the tile's connectivity. The connected components of these edges are the classes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.components import connected_components
from claimtide.llm.corpus import ROW_KEY_TYPE, filter_by_row_keys, row_key, select_texts
from claimtide.llm.crowds import find_cluster_cores
from claimtide.llm.lsh_forest import LshForest
from claimtide.llm.words import Words, split_batches
from claimtide.operators.joins import Lookup
from claimtide.workspace import materialize

# Approximate block size limits. A block holds fewer texts if it reaches the word limit first.
MAX_TEXTS_PER_BLOCK = 256
MAX_WORDS_PER_BLOCK = 512 * 1024
SHINGLES_PER_MATMUL = 4096

NO_CORE = -1


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_texts: int = MAX_TEXTS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Returns ``doc_id``; ``class_id``, the smallest id in the document's connected component;
    ``n_links``, the number of other directly linked rows, including duplicates; ``kept``, which
    flags the class representative; and ``row_key``. Disabling ``count_links`` omits ``n_links`` and
    computes the same classes more cheaply, as a core then includes every text linked to its centre.

    Words are not normalised, and shingles are compared by 64-bit hash. A text shorter than a
    shingle is linked only to texts with identical words. A text without words has no links.
    Duplicate rows are linked to each other and get identical results. Null ids sort last, so
    ``class_id`` is null only if no member has an id. There are no false positives; see `LshForest`
    for the false negative rate.
    """
    texts = select_texts(docs, id_col, text_col).select(row_key(), "text")
    signature_fn = partial(
        _compute_signatures, forest=forest, shingle_words=shingle_words
    )
    schema = f"row_key {ROW_KEY_TYPE}, wording string, words long, labels array<long>"
    signatures = materialize(texts.mapInArrow(signature_fn, schema))
    by_digest = signatures.filter("words > 0").groupBy("wording")
    deduplicated = by_digest.agg(
        F.min("row_key").alias("row_key"),
        F.count("*").alias("copies"),
        F.first("words").alias("words"),
        F.first("labels").alias("labels"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = _assign_clusters(nodes.join(forest.matches(nodes), "node"), forest)
    oversized_clusters = _find_oversized_groups(
        candidates, ["district"], block_texts
    ).attach(candidates, "semi")
    core_threshold = (1 + forest.threshold) / 2 if count_links else forest.threshold
    cores = find_cluster_cores(texts, oversized_clusters, core_threshold, shingle_words)
    verified_links = _verify_candidates(
        texts, _assign_blocks(candidates, cores, block_texts), forest, shingle_words
    )
    links = materialize(verified_links.unionByName(cores.drop("core")))
    components = connected_components(links, "row_key", "root").withColumnRenamed(
        "vertex", "row_key"
    )
    link_counts = links.groupBy("row_key").agg(F.sum("links").alias("links"))
    root = F.coalesce("root", "row_key")
    linked_nodes = (
        nodes.join(link_counts, "row_key", "left")
        .join(components, "row_key", "left")
        .select(
            "wording",
            root.alias("root"),
            F.expr("coalesce(links, 0) + copies - 1 AS n_links"),
        )
        .filter("n_links > 0")
    )
    docs_with_links = Lookup.of(linked_nodes, ["wording"]).attach(signatures)
    result = docs_with_links.select(
        "row_key.doc_id",
        root["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (root == F.col("row_key")).alias("kept"),
        "row_key",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` class, preserving all columns."""
    classes = jaccard_join(
        docs, forest, shingle_words, id_col, text_col, count_links=False
    )
    return filter_by_row_keys(docs, classes.filter("kept"), id_col, text_col)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: LshForest, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's LSH forest labels and a 128-bit digest of its words."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        shingles, offsets = words.shingles(shingle_words)
        labels = np.zeros((len(batch), forest.trees), np.int64)
        labels[words.counts > 0] = forest.labels(
            shingles, offsets[:-1][words.counts > 0]
        )
        digests = map(
            xxhash.xxh3_128_hexdigest, np.split(words.hashes, words.offsets[1:-1])
        )
        yield pa.record_batch(
            [batch["row_key"], pa.array(digests), words.counts, pa.array(list(labels))],
            ["row_key", "wording", "words", "labels"],
        )


def _get_visited_subtrees(
    nodes: DataFrame, forest: LshForest, *group_cols: str
) -> DataFrame:
    """Return one row per group and ``subtree`` visited by any node in that group."""
    subtree = F.explode(forest.subtrees(F.col("labels"), F.col("depth")))
    return nodes.select(*group_cols, subtree.alias("subtree")).distinct()


def _assign_clusters(matched_nodes: DataFrame, forest: LshForest) -> DataFrame:
    """Assign each node a cluster id, ``district``, that it shares with most of its candidates.

    Each ``home`` is mapped to the smallest ``home`` it shares a subtree with. Otherwise, each small
    group of texts at the edge of a large cluster would form tiles with the entire cluster.
    """
    matched_nodes = materialize(matched_nodes)
    visited_subtrees = _get_visited_subtrees(matched_nodes, forest, "home")
    with_min_home = visited_subtrees.withColumn(
        "least", F.min("home").over(Window.partitionBy("subtree"))
    )
    cluster_ids = with_min_home.groupBy("home").agg(F.min("least").alias("district"))
    return Lookup.of(cluster_ids, ["home"]).attach(matched_nodes)


def _find_oversized_groups(
    candidates: DataFrame, keys: Sequence[str], block_texts: int
) -> Lookup:
    """Return the groups that exceed one block, with the number of ``blocks`` each needs."""
    block_fraction = F.greatest(
        F.col("words") / MAX_WORDS_PER_BLOCK, F.lit(1 / block_texts)
    )
    block_counts = candidates.groupBy(*keys).agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    return Lookup.of(block_counts.filter("blocks > 1"), keys)


def _assign_blocks(
    candidates: DataFrame, cores: DataFrame, block_texts: int
) -> DataFrame:
    """Hash-partition each cluster into blocks, keeping its ``core`` separate from other nodes."""
    with_core = candidates.join(cores.select("row_key", "core"), "row_key", "left")
    with_core = materialize(with_core.fillna({"core": NO_CORE}))
    with_block_count = _find_oversized_groups(
        with_core, ["district", "core"], block_texts
    ).attach(with_core)
    block_id = F.expr(
        "xxhash64(district, core, pmod(xxhash64(wording), coalesce(blocks, 1)))"
    )
    return with_block_count.withColumn("block", block_id)


def _build_block_pairs(candidates: DataFrame, forest: LshForest) -> DataFrame:
    """Pair each ``block`` with every ``partner`` block that shares a subtree, including itself.

    Blocks are joined to cores first and only then to those cores' blocks, so pairs within a core
    are never generated.
    """
    visited_subtrees = _get_visited_subtrees(candidates, forest, "block", "core")
    partners = visited_subtrees.selectExpr(
        "subtree", "core AS side", "block AS partner"
    )
    block_core_pairs = visited_subtrees.join(
        partners.select("subtree", "side").distinct(), "subtree"
    )
    pairs_to_verify = block_core_pairs.filter(f"core != side OR core = {NO_CORE}")
    return (
        pairs_to_verify.join(partners, ["subtree", "side"])
        .select("block", "partner")
        .distinct()
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Replicate each candidate's text to every tile of its block, then verify each tile."""
    block_lookup = Lookup.of(
        candidates.select("row_key", "copies", "block"), ["row_key"]
    )
    candidate_texts = block_lookup.attach(texts, "inner").dropDuplicates(["row_key"])
    tiles = candidate_texts.join(
        _build_block_pairs(candidates, forest), "block"
    ).select(
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
        "block",
        "row_key",
        "copies",
        "text",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, forest.threshold, shingle_words)

    schema = tiles.selectExpr("row_key", "row_key AS root", "copies AS links").schema
    return tiles.groupBy("left", "right").applyInArrow(verify_tile, schema)


def _tile_links(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Link similar texts within a single-block tile, or across the blocks of a two-block tile."""
    keys = tile["row_key"].combine_chunks()
    shingles, offsets = Words.of(tile["text"].combine_chunks()).shingles(shingle_words)
    adjacency = _pairwise_jaccard(shingles, offsets) >= threshold
    block_ids = tile["block"].to_numpy()
    side_ids = (
        block_ids if tile["left"][0] != tile["right"][0] else np.arange(len(block_ids))
    )
    adjacency &= side_ids[:, None] != side_ids
    link_counts = adjacency @ tile["copies"].to_numpy()
    sort_order = pc.sort_indices(
        keys, [(field.name, "ascending") for field in keys.type]
    )
    roots = keys.take(_find_component_roots(adjacency, sort_order.to_pylist()))
    return pa.table({"row_key": keys, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _pairwise_jaccard(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity matrix, using only shared shingles for the intersections."""
    num_texts = len(offsets) - 1
    text_ids = np.repeat(np.arange(num_texts), np.diff(offsets))
    sort_order = np.argsort(shingles, kind="stable")
    shingles = shingles[sort_order]
    text_ids = text_ids[sort_order]
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_distinct = is_run_start | (np.diff(text_ids, prepend=-1) != 0)
    is_run_start = is_run_start[is_distinct]
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    text_ids = text_ids[is_shared]
    split_points = np.flatnonzero(np.diff(shingle_ids // SHINGLES_PER_MATMUL)) + 1
    intersections = np.zeros((num_texts, num_texts))
    for rows, cols in zip(
        np.split(text_ids, split_points),
        np.split(shingle_ids % SHINGLES_PER_MATMUL, split_points),
    ):
        incidence = np.zeros((num_texts, cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _find_component_roots(adjacency: np.ndarray, sort_order: list[int]) -> np.ndarray:
    """Map each tile member to the first member of its connected component in ``sort_order``."""
    roots = np.full(len(sort_order), -1)
    for root in sort_order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
