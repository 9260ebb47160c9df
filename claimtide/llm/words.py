"""Vectorized word tokenization and window hashing for batches of texts, run on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 constants.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `SLICE_BYTES` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX_2)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one flat array. Text ``n`` starts at ``offsets[n]``.

    A word is a maximal run of characters other than ASCII whitespace, with no normalization.
    """

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
        return cls(
            tokens.values.filter(is_word), cumulative_counts[tokens.offsets.to_numpy()]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.values))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def window_hashes(self, length: int, base: int = GOLDEN) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-word window starting at each word.

        Windows are truncated at the end of their text. This is a polynomial rolling hash in
        ``base``, which must be odd, so its cost does not depend on ``length``.
        """
        num_words = len(self.values)
        powers = np.cumprod(np.full(num_words, base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(num_words, pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        ends = np.arange(num_words) + np.minimum(self.remaining, length)
        return mix64((prefix_sums[ends] - prefix_sums[:-1]) * inverse_powers)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles and each text's offset into them.

        A text shorter than ``length`` has one shingle of all its words; one with no words has none.
        """
        is_shingle_start = self.remaining >= np.repeat(
            np.minimum(self.counts, length), self.counts
        )
        cumulative_counts = np.concatenate([[0], np.cumsum(is_shingle_start)])
        return (
            self.window_hashes(length)[is_shingle_start],
            cumulative_counts[self.offsets],
        )
