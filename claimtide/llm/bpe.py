"""Byte-level BPE tokenization with SentencePiece, loaded from a token rank file without training.

SentencePiece merges the adjacent pair whose joined piece has the highest score, leftmost first.
Byte-level BPE does the same with the lowest rank. A model with one character per byte, the
negative rank as each piece's score and no normalisation therefore produces identical tokens.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtide.llm.corpus import null_to_empty
from claimtide.llm.words import iter_text_slices

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte n to code point U+0100 + n, so that no piece contains a space or a control character.
BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))

# Approximate limit on the number of pre-tokens cached per task.
CACHE_ENTRIES = 300_000


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. ``pieces`` holds the byte-mapped tokens; ids equal ranks."""

    pieces: tuple[str, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a local file with one base64-encoded token and its rank per line.

        The vocabulary is serialised with the tasks, so executors do not need the file.
        """
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        ranked = sorted(
            (int(rank), _bytes_to_chars(base64.b64decode(token)))
            for token, rank in entries
        )
        pieces = tuple(piece for _, piece in ranked)
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"The ranks in {path} do not count up from 0.")
        if not set(BYTE_TO_CHAR) <= set(pieces):
            raise ValueError(f"{path} lacks a token for some byte.")
        return cls(pieces, pattern)

    def serialised_model(self) -> bytes:
        """Serialise the vocabulary as a SentencePiece model, also usable as a ``.model`` file."""
        # The literals are field numbers and enum values from sentencepiece_model.proto.
        pieces = [
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, -float(rank))
            for rank, piece in enumerate(self.pieces)
        ]
        # SentencePiece requires an unknown piece. Append it last, so that ids still equal ranks.
        unk_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
        trainer_spec = _encode_protobuf_field(3, 2)
        # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
        normalizer_spec = (
            _encode_protobuf_field(1, b"identity")
            + _encode_protobuf_field(3, 0)
            + _encode_protobuf_field(4, 0)
            + _encode_protobuf_field(5, 0)
        )
        piece_fields = b"".join(
            _encode_protobuf_field(1, piece) for piece in [*pieces, unk_piece]
        )
        return (
            piece_fields
            + _encode_protobuf_field(2, trainer_spec)
            + _encode_protobuf_field(3, normalizer_spec)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids, which is empty for null or empty text.

        Each pre-token is encoded independently. Special tokens are not supported: their names are
        encoded as ordinary text.
        """
        model_proto = self.serialised_model()
        pattern = self.pattern

        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _CachedEncoder(model_proto, pattern)
            for texts in batches:
                for batch_slice in iter_text_slices(texts):
                    yield encoder.encode(texts[batch_slice].to_pylist())

        return F.arrow_udf(token_ids, "array<int>")(null_to_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if ``ids`` is null or contains an invalid id.

        Cast the result to a string to get the text.
        """
        # Invert BYTE_TO_CHAR: the original byte is the low byte of each character's code point.
        vocab_hex = ",".join(
            piece.encode("utf-16-le")[::2].hex() for piece in self.pieces
        )
        hex_by_id = F.split(F.lit(vocab_hex), ",")
        hex_tokens = F.transform(ids, lambda token_id: F.get(hex_by_id, token_id))
        return F.unhex(F.array_join(hex_tokens, "", null_replacement="??"))


class _CachedEncoder:
    """A per-task SentencePiece processor that caches the packed token ids of each pre-token."""

    def __init__(self, model_proto: bytes, pattern: str) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> pa.Array:
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        split_texts = [self.split(text, concurrent=False) for text in texts]
        self._learn(list(set().union(*split_texts).difference(self.known)))
        packed_ids = [
            b"".join(map(self.known.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), "<i4")
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        if not pre_tokens:
            return
        words = [_bytes_to_chars(pre_token.encode()) for pre_token in pre_tokens]
        merged_ids = self.processor.encode(words, num_threads=1)
        unk_id = self.processor.unk_id()
        for pre_token, piece_id, ids in zip(
            pre_tokens, self.processor.piece_to_id(words), merged_ids
        ):
            # A pre-token in the vocabulary maps to a single id, even if no merges produce it.
            ids = ids if piece_id == unk_id else [piece_id]
            self.known[pre_token] = struct.pack(f"<{len(ids)}i", *ids)


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", BYTE_TO_CHAR)[0]


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
