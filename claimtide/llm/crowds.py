"""Link large clusters of near-duplicates in one pass, without all-pairs comparison.

Each member is compared only with the cluster's most central text, and the similar ones form the
cluster's core. Jaccard distance satisfies the triangle inequality, so two texts that each have a
similarity of ``(1 + s) / 2`` to the centre have a similarity of at least ``s`` to each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.words import Words, split_batches
from claimtide.operators.joins import Lookup
from claimtide.workspace import materialize

_MEMBER_COLUMNS = ["row_key", "district", "copies"]


def find_cluster_cores(
    texts: DataFrame, clusters: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Find the members of each cluster (``district``) with at least ``similarity`` to its centre.

    ``clusters`` has one row per ``row_key`` of ``texts``, with its ``copies`` and ``centrality``.
    Returns ``row_key``; ``core``, the cluster id; ``root``, the smallest key in the core; and
    ``links``, the total copies of the core's other members. The centre is the member with the
    highest centrality, with ties broken arbitrarily.
    """
    member_lookup = Lookup.of(
        clusters.select(*_MEMBER_COLUMNS, "centrality"), ["row_key"]
    )
    members = materialize(
        member_lookup.attach(texts, "inner").select(*_MEMBER_COLUMNS, "text")
    )
    centre_keys = member_lookup.rows.groupBy("district").agg(
        F.max_by("row_key", "centrality").alias("row_key")
    )
    centres = Lookup.of(centre_keys.select("row_key"), ["row_key"]).attach(
        members, "semi"
    )
    centres = centres.groupBy("district").agg(F.first("text").alias("centre"))

    filter_similar = partial(
        _filter_similar_to_centre, similarity=similarity, shingle_words=shingle_words
    )
    with_centres = Lookup.of(centres, ["district"]).attach(members)
    core_members = materialize(
        with_centres.mapInArrow(
            filter_similar, members.select(*_MEMBER_COLUMNS).schema
        ).distinct()
    )
    cores = core_members.groupBy("district").agg(
        F.min("row_key").alias("root"), F.sum("copies").alias("all_copies")
    )
    return (
        Lookup.of(cores, ["district"])
        .attach(core_members)
        .selectExpr(
            "row_key", "district AS core", "root", "all_copies - copies AS links"
        )
    )


def _filter_similar_to_centre(
    batches: Iterator[pa.RecordBatch], similarity: float, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``text`` has a Jaccard similarity to ``centre`` of ``similarity`` or more."""
    for batch in split_batches(batches):
        encoded_centres = batch["centre"].dictionary_encode()
        centre_shingles = _build_shingle_sets(encoded_centres.dictionary, shingle_words)
        pairs = zip(
            _build_shingle_sets(batch["text"], shingle_words),
            encoded_centres.indices.to_pylist(),
        )
        is_similar = [
            _jaccard_similarity(shingles, centre_shingles[idx]) >= similarity
            for shingles, idx in pairs
        ]
        yield batch.select(_MEMBER_COLUMNS).filter(is_similar)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    shingles, offsets = Words.of(texts).shingles(shingle_words)
    return [
        np.unique(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:-1])
    ]


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)
