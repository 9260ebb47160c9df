import base64
import hashlib
import os
import random

import pytest
import tiktoken

from claimtide.llm import bpe, jobs, recipe
from claimtide.llm.bpe import SPLIT_PATTERN, ByteBpe
from claimtide.sources.tables import create_local_table
from tests.llm.support import make_documents, with_conflicting_columns

# Synthetic texts, some of them deliberately garbled.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "  a  b \n\n\t c  ",
        "it's we'LL 'd",
        "<|endoftext|> <unk> <s>",
        "▁x ⁇",
    ],
    *[
        "\x00\x01\x1c\x1f\x85\xa0\u2028\ufeff",
        "ﬁ Å Å ｆｕｌｌ",
        "日本語のテキスト 👩‍👩‍👧 ١٢٣",
    ],
    *["a" * 20_001, "=" * 999 + " " * 999, "many words " * 200_000, "twice", "twice"],
]


def load_tiktoken_encoding(path):
    with open(path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_ranks(path, tokens):
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    return str(path)


@pytest.fixture(scope="module")
def encoding():
    return load_tiktoken_encoding(
        os.path.join(os.environ["TOKENIZER_DIR"], recipe.RANKS_FILE)
    )


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    spark, encoding, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 10)
    rng = random.Random(5)
    alphabet = [*map(chr, range(0x500)), *"  \n'eeettaas" * 60, *"中文𝐊😀"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=200)) for _ in range(300)
    ]
    tokenizer = recipe.load_default_tokenizer()
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    encoded_df = docs.withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.select("text", "ids", tokenizer.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_sample_corpus_token_digests_match_tiktoken(spark, sample_data, encoding):
    def compute_digests(text):
        ids = encoding.encode_ordinary(text)
        payloads = ",".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    docs = spark.read.parquet(f"{sample_data}/documents.parquet").collect()
    expected = sorted((row.doc_id, *compute_digests(row.text)) for row in docs)
    assert sorted(jobs.token_digests(spark, sample_data).collect()) == expected


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark, tmp_path):
    path = write_ranks(
        tmp_path / "ranks", [*(bytes([n]) for n in range(256)), b"bc", b"abcd"]
    )
    docs = make_documents(spark, [(1, "abcd.abcde")])
    (ids,) = docs.select(ByteBpe.from_ranks(path).encode("text")).first()
    assert (
        ids
        == load_tiktoken_encoding(path).encode_ordinary("abcd.abcde")
        == [257, 46, 97, 256, 100, 101]
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    ids_df = create_local_table(
        spark, [([-1],), ([10**6],), ([5, None],), (None,)], "ids array<int>"
    )
    assert set(
        ids_df.select(recipe.load_default_tokenizer().decode("ids")).collect()
    ) == {(None,)}


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="lacks a token"):
        ByteBpe.from_ranks(write_ranks(tmp_path / "ranks", [b"a", b"b"]))
