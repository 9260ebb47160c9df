"""Language identification using a byte-level convolutional network over fixed-length windows."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.adam import adam_minimise
from claimtide.llm.byte_network import ByteNetwork
from claimtide.llm.corpus import null_to_empty
from claimtide.llm.words import iter_text_slices

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 128
EXCERPT_CHARS = 256
TRAIN_BATCH_SIZE = 96
MAX_LANGUAGES = 2000


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained network and the language label for each of its output classes."""

    languages: Sequence[str]
    network: ByteNetwork

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's most likely ``lang`` and its ``score``, from 0 to 1.

        The full text is split into windows, whose probabilities are averaged, weighted by length.
        The score of a multilingual text is therefore roughly the proportion in its main language.
        Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or
        has no letters, or if the model had no training data.
        """

        def identify_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_text_slices(texts):
                    yield self._identify(texts[row_slice].to_pylist())

        return F.arrow_udf(identify_languages, "lang string, score double")(
            null_to_empty(text)
        )

    def _identify(self, texts: list[str]) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = regex.compile(LETTER_PATTERN).search
        valid_indices = [i for i, text in enumerate(texts) if has_letter(text)]
        if valid_indices and self.languages:
            probs = self._shares([texts[i].encode() for i in valid_indices])
            languages[valid_indices] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages), scores], ["lang", "score"]
        )

    def _shares(self, texts: list[bytes]) -> np.ndarray:
        text_lengths = np.array([len(text) for text in texts])
        window_counts = -(-text_lengths // WINDOW_BYTES)
        padded_texts = (
            text.ljust(count * WINDOW_BYTES)
            for text, count in zip(texts, window_counts)
        )
        end_offsets = np.cumsum(window_counts)
        window_lengths = np.full(end_offsets[-1], float(WINDOW_BYTES))
        window_lengths[end_offsets - 1] -= window_counts * WINDOW_BYTES - text_lengths
        weighted_probs = (
            self.network.probabilities(_to_window_matrix(padded_texts))
            * window_lengths[:, None]
        )
        totals = np.add.reduceat(weighted_probs, end_offsets - window_counts)
        return totals / totals.sum(axis=1, keepdims=True)


def fit_language_id_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 20_000,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageIdModel:
    """Train on one excerpt from each of up to ``max_examples`` texts, roughly balanced by language.

    Rows with no label or no letters are ignored. The sample and the excerpts are chosen by a hash
    of the text, so the model does not depend on row order or partitioning. For a large number of
    languages, increase ``filters`` (per kernel width) and ``steps``.
    """
    examples = _sample_excerpts(labelled_docs, text_col, lang_col, max_examples, seed)
    languages = sorted({lang for lang, _ in examples})
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(widths, filters, len(languages), rng)
    excerpts_by_class = [
        [text.encode() for lang, text in examples if lang == language]
        for language in languages
    ]

    def compute_batch_gradients() -> list[np.ndarray]:
        class_ids = rng.integers(len(languages), size=TRAIN_BATCH_SIZE)
        # Truncate about half the windows to mimic short texts and the last window of each text.
        lengths = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, len(class_ids)), WINDOW_BYTES
        )
        crops = []
        for class_id, length, (excerpt_rand, offset_rand) in zip(
            class_ids, lengths, rng.random((len(class_ids), 2))
        ):
            excerpt = excerpts_by_class[class_id][
                int(excerpt_rand * len(excerpts_by_class[class_id]))
            ]
            start = int(offset_rand * max(len(excerpt) - length + 1, 1))
            crops.append(excerpt[start : start + length].ljust(WINDOW_BYTES))
        return network.gradients(_to_window_matrix(crops), class_ids)

    adam_minimise(
        network.weights,
        compute_batch_gradients,
        steps if languages else 0,
        learning_rate=0.03,
    )
    return LanguageIdModel(languages, network)


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: any) with at least ``min_score``."""
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = docs.select(
        F.struct("*").alias("row"), model.identify(text_col).alias("found")
    )
    is_accepted = F.col("found.lang").isin(allowed_languages) & (
        F.col("found.score") >= min_score
    )
    return predictions.filter(is_accepted).select("row.*")


def _sample_excerpts(
    labelled_docs: DataFrame, text_col: str, lang_col: str, max_examples: int, seed: int
) -> list[tuple[str, str]]:
    texts = labelled_docs.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    texts = texts.filter("lang IS NOT NULL")
    lang_counts = texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values.")
    if not lang_counts:
        return []
    rows_in_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )[F.col("lang")]
    text_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1)
    start = text_hash % F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1)) + 1
    excerpts = texts.filter(F.col("text").rlike(LETTER_PATTERN)).select(
        # Approximate rank of the row in a random ordering of its language's rows.
        (text_hash / 2.0**63 * rows_in_lang).alias("turn"),
        "lang",
        F.substring("text", start.cast("int"), EXCERPT_CHARS).alias("excerpt"),
    )
    # Pre-filter by rank; otherwise every task would send its own top `max_examples` rows.
    candidates = excerpts.filter(
        F.col("turn") < 1.5 * max_examples / len(lang_counts)
    ).distinct()
    return [
        (row.lang, row.excerpt)
        for row in candidates.orderBy(candidates.columns).take(max_examples)
    ]


def _to_window_matrix(padded_texts: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(padded_texts), np.uint8).reshape(-1, WINDOW_BYTES)
