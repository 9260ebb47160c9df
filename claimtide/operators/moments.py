"""Single-pass column means and covariances, used for ridge regression and correlations."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimtide.sources.tables import create_local_table
from claimtide.workspace import materialize

PARTIAL_MOMENTS_SCHEMA = "rows bigint, mean array<double>, scatter array<double>, low array<double>, high array<double>"

# Maximum number of partial aggregates merged by a single task or by the driver.
FAN_IN = 256


class Moments(NamedTuple):
    """Row count, column means, scatter matrix (centred cross-products), minima and maxima."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], fan_in: int = FAN_IN
) -> Moments | None:
    """Compute the moments of non-null numeric columns, or return None for an empty DataFrame.

    Each partition is reduced to one small matrix, and these are merged by tree aggregation. For a
    constant column, the mean is exactly its value and its ``scatter`` entries are exactly zero.
    """
    numeric_df = df.selectExpr(*(f"double({column})" for column in columns))
    partials_df = materialize(
        numeric_df.mapInArrow(_summarise_partition, PARTIAL_MOMENTS_SCHEMA)
    )
    while (num_partitions := partials_df.rdd.getNumPartitions()) > fan_in:
        repartitioned_df = partials_df.repartition(math.ceil(num_partitions / fan_in))
        partials_df = materialize(
            repartitioned_df.mapInArrow(_merge_partials, PARTIAL_MOMENTS_SCHEMA)
        )
    partial_moments = [_decode_moments(row.asDict()) for row in partials_df.collect()]
    if not partial_moments:
        return None
    merged = reduce(_merge_moments, partial_moments)
    has_variance = merged.low < merged.high
    return merged._replace(
        mean=np.where(has_variance, merged.mean, merged.low),
        scatter=merged.scatter * np.outer(has_variance, has_variance),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either column is constant."""
    sorted_columns = sorted(columns)
    moments = compute_column_moments(df, sorted_columns)
    norms = (
        np.sqrt(np.diag(moments.scatter)) if moments else np.zeros(len(sorted_columns))
    )
    pairs = []
    for (i, column_a), (j, column_b) in combinations(enumerate(sorted_columns), 2):
        norm_product = norms[i] * norms[j]
        correlation = (
            np.clip(moments.scatter[i, j] / norm_product, -1, 1)
            if norm_product
            else None
        )
        pairs.append((column_a, column_b, correlation))
    schema = "column_a string, column_b string, correlation double"
    return create_local_table(df.sparkSession, pairs, schema)


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_and_encode(
        _compute_batch_moments(batch) for batch in filter(len, batches)
    )


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_and_encode(
        _decode_moments(row) for batch in batches for row in batch.to_pylist()
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.array([column.to_numpy() for column in batch.columns])
    mean = values.mean(axis=1)
    centred = values - mean[:, None]
    return Moments(
        len(batch), mean, centred @ centred.T, values.min(axis=1), values.max(axis=1)
    )


def _merge_moments(a: Moments, b: Moments) -> Moments:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, stable for large values."""
    row_count = a.rows + b.rows
    delta = b.mean - a.mean
    scatter = (
        a.scatter + b.scatter + np.outer(delta, delta) * (a.rows * b.rows / row_count)
    )
    mean = a.mean + delta * (b.rows / row_count)
    return Moments(
        row_count, mean, scatter, np.minimum(a.low, b.low), np.maximum(a.high, b.high)
    )


def _merge_and_encode(partial_moments: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
    if first := next(partial_moments, None):
        row_count, *arrays = reduce(_merge_moments, partial_moments, first)
        yield pa.record_batch(
            [[row_count], *([array.ravel()] for array in arrays)], Moments._fields
        )


def _decode_moments(row: Mapping) -> Moments:
    mean, scatter, low, high = (np.array(row[name]) for name in Moments._fields[1:])
    return Moments(row["rows"], mean, scatter.reshape(len(mean), -1), low, high)
