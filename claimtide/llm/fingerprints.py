"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes triggers a chunk boundary about every ``block size`` bytes,
and each chunk contributes one character to a signature. An edit changes only the characters of the
affected chunks. The format is ``<block size>:<signature>:<signature at twice the block size>``.
"""

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtide.llm.corpus import null_to_empty
from claimtide.llm.words import GOLDEN, SLICE_BYTES, mix64

# The block size is the smallest power of two that splits the text into at most this many chunks.
MAX_CHUNKS = 64

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text. Null or empty text gives ``2::``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_piecewise_hash(text.as_py()) for text in texts], pa.string())

    return F.arrow_udf(compute_fingerprints, "string")(
        null_to_empty(text).cast("binary")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is 1 minus the edit distance between the signatures divided by the longer one's
    length, maximised over their common block sizes. It is 0 if there is no common block size, which
    means that one text is several times longer than the other. Identical fingerprints score 1.
    """
    left_size, left_fine, left_coarse = _parse_fingerprint(left)
    right_size, right_fine, right_coarse = _parse_fingerprint(right)
    same_size_score = F.greatest(
        _edit_similarity(left_fine, right_fine),
        _edit_similarity(left_coarse, right_coarse),
    )
    return (
        F.when(left_size == right_size, same_size_score)
        .when(left_size * 2 == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size == right_size * 2, _edit_similarity(left_fine, right_coarse))
        .when(left_size != right_size, 0.0)
    )


def _parse_fingerprint(fingerprint_col: Column | str) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(fingerprint_col, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
    )
    return block_size.try_cast("decimal(20)"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def _piecewise_hash(data: bytes) -> str:
    """Fingerprint ``data``, splitting where the rolling hash is below ``2 ** 64 / block size``."""
    hashes, end_offsets = _lowest_rolling_hashes(data)
    block_bits = 1
    if len(hashes) == MAX_CHUNKS:
        block_bits = 65 - int(hashes.max()).bit_length()
    boundary_lists = (
        np.sort(end_offsets[hashes < (1 << 64 >> bits)]).tolist()
        for bits in (block_bits, block_bits + 1)
    )
    return ":".join(
        [
            str(1 << block_bits),
            *(_compute_signature(data, boundaries) for boundaries in boundary_lists),
        ]
    )


def _lowest_rolling_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the `MAX_CHUNKS` lowest hashes of seven-byte windows and their end offsets."""
    # View the data as overlapping eight-byte words; the shift below drops the oldest byte of each.
    windows = np.ndarray(len(data), "<u8", bytes(7) + data + bytes(1), strides=1)
    hashes = np.empty(0, np.uint64)
    end_offsets = np.empty(0, np.int64)
    for start in range(0, len(data), SLICE_BYTES):
        contexts = windows[start : start + SLICE_BYTES] >> np.uint64(8)
        hashes = np.concatenate([hashes, mix64(contexts + np.uint64(GOLDEN))])
        end_offsets = np.concatenate(
            [end_offsets, np.arange(start + 1, start + 1 + len(contexts))]
        )
        if len(hashes) > MAX_CHUNKS:
            lowest_indices = np.argpartition(hashes, MAX_CHUNKS - 1)[:MAX_CHUNKS]
            hashes = hashes[lowest_indices]
            end_offsets = end_offsets[lowest_indices]
    return hashes, end_offsets


def _compute_signature(data: bytes, boundaries: Sequence[int]) -> str:
    chunks = (
        data[start:end]
        for start, end in pairwise([0, *boundaries, len(data)])
        if start < end
    )
    return "".join(
        [BASE64_ALPHABET[xxhash.xxh3_64_intdigest(chunk) % 64] for chunk in chunks]
    )
