import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from claimtide.llm import fingerprints
from claimtide.llm.fingerprints import (
    BASE64_ALPHABET,
    MAX_CHUNKS,
    fingerprint,
    fingerprint_similarity,
)
from claimtide.llm.words import GOLDEN, mix64
from claimtide.sources.tables import create_local_table
from tests.llm.support import make_documents, prose, with_conflicting_columns


def byte_by_byte(text):
    """Compute the reference fingerprint by scanning the bytes for each block size in turn."""
    data = (text or "").encode()
    windows = [(bytes(7) + data)[end : end + 7] for end in range(1, len(data) + 1)]
    hash_inputs = [
        (int.from_bytes(window, "little") + GOLDEN) % 2**64 for window in windows
    ]
    rolling_hashes = mix64(np.array(hash_inputs, np.uint64)).tolist()

    def split_chunks(size):
        chunks = [b""]
        for byte, rolling_hash in zip(data, rolling_hashes):
            chunks[-1] += bytes([byte])
            chunks += [b""] * (rolling_hash < 2**64 // size)
        return chunks

    block_size = 2
    while len(split_chunks(block_size)) > MAX_CHUNKS:
        block_size *= 2
    signatures = (
        "".join(
            BASE64_ALPHABET[xxhash.xxh3_64_intdigest(chunk) % 64]
            for chunk in split_chunks(size)
            if chunk
        )
        for size in (block_size, 2 * block_size)
    )
    return ":".join([str(block_size), *signatures])


def compute_similarities(spark, pairs):
    pairs_df = create_local_table(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return np.array(
        fingerprints_df.select(fingerprint_similarity("one", "other")).collect()
    ).ravel()


def test_fingerprints_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 100)
    rng = random.Random(8)
    texts = [None, "", "a", "a", "\0" * 500, "ab" * 900, "𝐊é" * 40]
    texts += [prose(rng, num_words, "cc") for num_words in (2, 9, 40, 700)]
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    actual = docs.select("doc_id", fingerprint("text")).collect()
    assert sorted(actual) == list(enumerate(map(byte_by_byte, texts)))


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(50, 3000)) for _ in range(100)]
    edited_texts = [
        text[: len(text) // 2] + "new words" + text[len(text) * 6 // 10 :]
        for text in texts
    ]
    assert compute_similarities(spark, list(zip(texts, edited_texts))).min() > 0.6
    assert compute_similarities(spark, list(zip(texts, texts[1:]))).max() < 0.3


def test_editing_end_of_long_text_lowers_similarity(spark):
    text = " ".join(map(str, range(600_000)))
    identical_score, edited_score = compute_similarities(
        spark, [(text, text), (text, text[:-400_000] + "x" * 400_000)]
    )
    assert identical_score == 1
    assert 0.7 < edited_score < 1


def test_signatures_are_compared_only_at_a_common_block_size(spark):
    cases = [
        ("8:ABCD:EF", "8:ABCX:GH", 0.75),
        ("8:ABCD:EF", "16:EFGH:I", 0.5),
        ("8:ABCD:EF", "32:ABCD:EF", 0.0),
        ("2::", "2::", 1.0),
        ("2::", "2:A:A", 0.0),
        ("2::", None, None),
    ]
    cases_df = create_local_table(
        spark, cases, "one string, other string, expected double"
    )
    for left, right in (("one", "other"), ("other", "one")):
        assert cases_df.filter(
            ~fingerprint_similarity(left, right).eqNullSafe(F.col("expected"))
        ).isEmpty()
