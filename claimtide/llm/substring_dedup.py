"""Cross-document substring deduplication by doubling the window length at each level.

A window can only be a duplicate if all its sub-windows are. Short windows are therefore checked
first, and the length is doubled, up to the full window, only where a duplicate occurs across
documents. Most text is pruned at the first level, so its longer windows are never shuffled.

Below the full length, each candidate is represented by its minimizer: the sub-window with the
smallest hash. Identical candidates have the same minimizer, so no duplicate is missed. Adjacent
candidates usually share one too, so a level shuffles only about a tenth of its windows.

Each level is an aggregation, so even very frequent windows are combined map-side before the
shuffle. The windows each document owns are joined back by document id, so a window is never used
as a join key.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.corpus import select_texts
from claimtide.llm.words import MIX_2, Words, split_batches

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    initial_length: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining words joined by single spaces as ``text``, ``n_words`` before
    removal, ``n_removed``, and the ``removed`` spans as 0-based, end-exclusive word positions.

    Windows are taken from the original input and compared by 96-bit hashes. Duplicates within a
    document, or between rows with the same id, are kept. Rows with a null id have no words removed
    and cause no removals elsewhere. ``initial_length`` is the window length at the first level; it
    affects performance but not the result.
    """
    if min(window, initial_length) < 1:
        raise ValueError("Windows need at least one word.")
    lengths = [min(initial_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    # All levels form one query plan, so Spark shuffles the texts once and reuses the exchange.
    state_df = select_texts(docs, id_col, text_col)
    for level, length in enumerate(lengths):
        emit_windows = partial(
            _emit_candidate_windows,
            settled=lengths[:level],
            length=length,
            window=window,
        )
        grouped_windows = state_df.mapInArrow(
            emit_windows, "key long, check int, doc_id long"
        ).groupBy("key", "check")
        owners_df = grouped_windows.agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        )
        # A document owns a sub-window if no other document has it, and a full window if no
        # earlier document does.
        owned_df = owners_df if length == window else owners_df.filter("doc_id = last")
        owned_keys_df = owned_df.groupBy("doc_id").agg(
            F.collect_list("key").alias(f"own_{length}")
        )
        state_df = state_df.join(owned_keys_df, "doc_id", "left")
    return state_df.mapInArrow(
        partial(_remove_duplicate_windows, settled=lengths, window=window),
        _RESULT_SCHEMA,
    )


def _compute_window_keys(words: Words, length: int, window: int) -> np.ndarray:
    """Return the minimum ``length``-word sub-window hash of the window starting at each word."""
    min_hashes = words.window_hashes(length).view(np.int64)
    covered = 1
    num_subwindows = window - length + 1
    while covered < num_subwindows:
        step = min(covered, num_subwindows - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _get_candidate_starts(
    batch: pa.RecordBatch, words: Words, settled: Sequence[int], window: int
) -> np.ndarray:
    """Return the start indices of full windows not pruned by the completed ``settled`` levels."""
    has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    starts = np.flatnonzero((words.remaining >= window) & has_id[words.texts])
    for length in settled:
        if not len(starts):
            break
        # Add the row index to each key so that it only matches within that row.
        owned_lists = batch[f"own_{length}"]
        owned_keys = (
            owned_lists.flatten().to_numpy()
            + pc.list_parent_indices(owned_lists).to_numpy()
        )
        keys = _compute_window_keys(words, length, window)[starts] + words.texts[starts]
        starts = starts[
            ~pc.is_in(keys, pa.array(owned_keys)).to_numpy(zero_copy_only=False)
        ]
    return starts


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch], settled: Sequence[int], length: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of the ``length``-word windows that represent the remaining candidates."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        starts = _get_candidate_starts(batch, words, settled, window)
        if not len(starts):
            continue
        keys = _compute_window_keys(words, length, window)[starts]
        row_indices = words.texts[starts]
        check_hashes = (
            words.window_hashes(window, MIX_2)[starts] if length == window else 0 * keys
        )
        is_new = np.concatenate(
            [[True], (keys[1:] != keys[:-1]) | (row_indices[1:] != row_indices[:-1])]
        )
        yield pa.record_batch(
            [
                keys[is_new],
                check_hashes[is_new].astype(np.int32),
                batch["doc_id"].take(row_indices[is_new]),
            ],
            ["key", "check", "doc_id"],
        )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], settled: Sequence[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Remove the windows that are still duplicate candidates after the last level."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        starts = _get_candidate_starts(batch, words, settled, window)
        coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        retained_offsets = np.concatenate([[0], np.cumsum(~is_removed)])[words.offsets]
        retained_words = pa.ListArray.from_arrays(
            retained_offsets, words.values.filter(~is_removed)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(
                    retained_words, pa.scalar(" ", words.values.type)
                ),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "removed": _get_removed_spans(words, is_removed),
            }
        )


def _get_removed_spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the maximal spans of removed words in each text."""
    span_continues = is_removed & np.roll(is_removed, -1) & (words.remaining > 1)
    first_indices = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
    last_indices = np.flatnonzero(is_removed & ~span_continues)
    text_offsets = words.offsets[words.texts[first_indices]]
    spans = pa.StructArray.from_arrays(
        [first_indices - text_offsets, last_indices + 1 - text_offsets],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, words.offsets), spans
    )
