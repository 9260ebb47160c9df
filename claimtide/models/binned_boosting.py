"""Histogram-based gradient boosting (squared error) for tables too large for MLlib to cache.

MLlib caches several objects per row and target, and scans them separately for each target. This
module stores all rows once, in compressed blocks with one byte per feature value. A single
aggregation over the blocks grows every target's tree by one level. It returns standard MLlib models.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.sources.tables import create_local_table
from claimtide.workspace import run_in_parallel, materialize, resolve_output_dir

MAX_BINS = 256

# As in MLlib, bin edges are computed from a sample. The trees are fitted on all rows.
EDGE_SAMPLE_ROWS = 100_000

BLOCK_SCHEMA = "rows long, bins binary, labels binary, lowest array<double>"
SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class TreeNode:
    """A tree node with its row count and ``mean`` residual. Bins up to and including ``last_bin``
    go to the child at index ``left``, the rest to ``left + 1``. ``feature`` is None for a leaf.
    """

    rows: int = 0
    mean: float = 0.0
    feature: int | None = None
    last_bin: int = 0
    left: int = 0
    gain: float = 0.0


# A flat list of nodes in which parents precede their children.
Tree = list[TreeNode]

# A leaf that may be split: (target index, node index, indices of the features to evaluate).
SplitCandidate = tuple[int, int, list[int]]


def fit_binned_gbt(
    rows: DataFrame,
    count: int,
    keys: Sequence[str],
    features: Sequence[str],
    labels: Sequence[str],
    estimator: GBTRegressor,
) -> list[tuple[GBTRegressionModel, float]]:
    """Fit one GBT model per label on ``count`` rows, using the parameters of ``estimator``.

    Return a (model, offset) pair per label. The offset is the label's minimum, and the model
    predicts the label minus that offset.
    """
    edges = _compute_bin_edges(rows, count, keys, features, estimator.getMaxBins())
    blocks_df = materialize(_build_binned_blocks(rows, features, labels, edges))
    offsets = list(
        blocks_df.selectExpr(*(f"min(lowest[{i}])" for i in range(len(labels)))).first()
    )
    subset_size = math.ceil(float(estimator.getFeatureSubsetStrategy()) * len(features))
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    forests: list[list[Tree]] = [[] for _ in labels]
    for _ in range(estimator.getMaxIter()):
        for forest in forests:
            forest.append([TreeNode()])
        leaves = [(target, 0) for target in range(len(labels))]
        for depth in range(max(estimator.getMaxDepth(), 1)):
            candidates = [
                (*leaf, sorted(rng.permutation(len(features))[:subset_size].tolist()))
                for leaf in leaves
            ]
            histograms = _compute_histograms(
                blocks_df, len(features), offsets, forests, candidates, estimator
            )
            leaves = []
            for (target, index, feature_subset), histogram in zip(
                candidates, histograms, strict=True
            ):
                tree, (row_count, residual_sum) = forests[target][-1], histogram[0].sum(
                    axis=0
                )
                tree[index] = TreeNode(int(row_count), float(residual_sum / row_count))
                if depth < estimator.getMaxDepth():
                    min_rows = estimator.getMinInstancesPerNode()
                    leaves += [
                        (target, i)
                        for i in _split_leaf(
                            tree, index, feature_subset, histogram, min_rows
                        )
                    ]
            if not leaves:
                break
    spark = rows.sparkSession
    load_tasks = (
        partial(_to_mllib_model, spark, forest, edges, estimator) for forest in forests
    )
    return list(zip(run_in_parallel(spark, *load_tasks), offsets, strict=True))


def _compute_bin_edges(
    rows: DataFrame, count: int, keys: Sequence[str], features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return each feature's bin edges: all midpoints if it has few distinct values, else quantiles.

    Whole series are sampled by key, so Spark skips feature computation for the unsampled ones.
    """
    sample_df = rows.filter(
        F.xxhash64(*keys) % math.ceil(count / EDGE_SAMPLE_ROWS) == 0
    )
    edges = []
    for column in (
        sample_df.selectExpr(*(f"double({name})" for name in features))
        .toArrow()
        .columns
    ):
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > bins:
            quantile_idx = np.searchsorted(
                counts.cumsum(), np.arange(1, bins) * len(column) / bins
            )
            # Add an edge below any value frequent enough to fill a bin, to separate it from lower ones.
            lower_idx = np.flatnonzero(counts >= 2 * len(column) / bins) - 1
            midpoints = midpoints[
                np.unique(np.clip([*quantile_idx, *lower_idx], 0, len(midpoints) - 1))
            ][: bins - 1]
        edges.append(midpoints)
    return edges


def _build_binned_blocks(
    rows: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    edges: Sequence[np.ndarray],
) -> DataFrame:
    """Return one row per Arrow batch, with its bins and labels compressed in columnar layout."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = [column.to_numpy() for column in batch.columns]
            bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
            label_values = np.array(columns[len(edges) :])
            block = {
                "rows": len(batch),
                "bins": pa.compress(bins.tobytes(), asbytes=True),
                "labels": pa.compress(label_values.tobytes(), asbytes=True),
                "lowest": label_values.min(axis=1).tolist(),
            }
            yield pa.RecordBatch.from_pylist([block])

    numeric_df = rows.selectExpr(*(f"double({name})" for name in features), *labels)
    return numeric_df.mapInArrow(pack_batches, BLOCK_SCHEMA)


def _unpack_matrix(
    packed: pa.BinaryScalar, kind: type, columns: int, rows: int
) -> np.ndarray:
    buffer = pa.decompress(packed.as_buffer(), columns * rows * np.dtype(kind).itemsize)
    return np.frombuffer(buffer, kind).reshape(columns, rows)


def _get_leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row falls into."""
    leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(len(tree)))
    for index, node in enumerate(tree):
        if node.feature is not None:
            child_offset = (
                bins[node.feature] > node.last_bin
            ) + leaf_indices.dtype.type(node.left - index)
            leaf_indices += (
                child_offset * (leaf_indices == index) if index else child_offset
            )
    return leaf_indices


def _compute_histograms(
    blocks_df: DataFrame,
    features: int,
    offsets: Sequence[float],
    forests: Sequence[Sequence[Tree]],
    candidates: Sequence[SplitCandidate],
    estimator: GBTRegressor,
) -> np.ndarray:
    """Return the row count and residual sum per split candidate, sampled feature and bin.

    The last tree of each forest is still being grown; residuals are computed from the earlier trees.
    """
    shape = (len(candidates), len(candidates[0][2]), estimator.getMaxBins())
    learning_rate = 2 * estimator.getStepSize()
    completed_trees = [
        (
            target,
            tree,
            np.array([node.mean for node in tree]) * (learning_rate if tree_id else 1),
        )
        for target, forest in enumerate(forests)
        for tree_id, tree in enumerate(forest[:-1])
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The real part sums residuals and the imaginary part counts rows, so one addition does both.
        sums = np.zeros(shape, complex)
        for batch in batches:
            for row_count, packed_bins, packed_labels in zip(
                *batch.columns, strict=True
            ):
                bins = _unpack_matrix(
                    packed_bins, np.uint8, features, row_count.as_py()
                )
                labels = _unpack_matrix(
                    packed_labels, np.float64, len(offsets), row_count.as_py()
                )
                residuals = list(map(np.subtract, labels, offsets))
                for target, tree, node_values in completed_trees:
                    residuals[target] -= node_values.take(_get_leaf_indices(tree, bins))
                leaf_indices = [
                    _get_leaf_indices(forest[-1], bins) for forest in forests
                ]
                for (target, index, feature_subset), node_sums in zip(
                    candidates, sums, strict=True
                ):
                    row_indices = (
                        np.flatnonzero(leaf_indices[target] == index)
                        if index
                        else slice(None)
                    )
                    increments = residuals[target][row_indices] + 1j
                    for feature, histogram in zip(
                        feature_subset, node_sums, strict=True
                    ):
                        np.add.at(histogram, bins[feature][row_indices], increments)
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": nonzero,
                "rows": sums.imag.ravel()[nonzero],
                "total": sums.real.ravel()[nonzero],
            }
        )

    partials_df = blocks_df.drop("lowest").mapInArrow(
        aggregate_partition, "cell long, rows double, total double"
    )
    cell_indices, *aggregates = (
        partials_df.groupBy("cell").sum("rows", "total").toArrow().columns
    )
    histograms = np.zeros((math.prod(shape), 2))
    histograms[cell_indices.to_numpy()] = np.column_stack(aggregates)
    return histograms.reshape(*shape, 2)


def _split_leaf(
    tree: Tree,
    index: int,
    feature_subset: Sequence[int],
    histogram: np.ndarray,
    min_rows: int,
) -> list[int]:
    """Split a leaf in place at the largest variance reduction and return the child indices.

    Each child needs at least ``min_rows`` rows. Return an empty list if no valid split has any gain.
    """
    node = tree[index]
    cumulative = histogram.cumsum(axis=1)
    counts, totals = np.moveaxis([cumulative, cumulative[:, -1:] - cumulative], -1, 0)
    means = totals / np.maximum(counts, 1)
    gains = counts[0] * counts[1] * ((means[0] - means[1]) / node.rows) ** 2
    gains[counts.min(axis=0) < min_rows] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] == 0:
        return []
    node.feature, node.last_bin = feature_subset[best[0]], int(best[1])
    node.left, node.gain = len(tree), float(gains[best])
    tree += [
        TreeNode(int(counts[side][best]), float(means[side][best])) for side in (0, 1)
    ]
    return [node.left, node.left + 1]


def _to_mllib_model(
    spark: SparkSession,
    forest: Sequence[Tree],
    edges: list[np.ndarray],
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Convert trees to an MLlib model by writing them in Spark 4.1's model format and loading it.

    MLlib has no public constructor that accepts existing trees.
    """

    def build_metadata(kind: str, params: dict, **extra_fields: int) -> str:
        class_name = f"org.apache.spark.ml.regression.{kind}RegressionModel"
        header = {
            "class": class_name,
            "timestamp": 0,
            "sparkVersion": "4.1.0",
            "uid": estimator.uid,
        }
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **extra_fields}
        )

    def serialize_node(index: int, node: TreeNode, scale: int) -> tuple:
        """Build a ``nodeData`` struct. Impurities are NaN, as nothing needs squared residuals."""
        prediction = scale * node.mean
        stats = (
            index,
            prediction,
            math.nan,
            [node.rows, prediction * node.rows, math.nan],
            node.rows,
        )
        if node.feature is None:
            return (*stats, -1.0, -1, -1, (-1, [], -1))
        split = (node.feature, [edges[node.feature][node.last_bin]], -1)
        return (*stats, scale**2 * node.gain, node.left, node.left + 1, split)

    # In MLlib, every tree after the first predicts twice the residual.
    nodes = [
        (tree_id, serialize_node(index, node, 2 if tree_id else 1))
        for tree_id, tree in enumerate(forest)
        for index, node in enumerate(tree)
    ]
    tree_metadata = build_metadata(
        "DecisionTree", {"featuresCol": estimator.getFeaturesCol()}
    )
    weights = [
        (i, tree_metadata, estimator.getStepSize() if i else 1.0)
        for i in range(len(forest))
    ]
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBT", params, numFeatures=len(edges), numTrees=len(forest)
    )

    model_dir = resolve_output_dir(spark)
    for name, rows, schema, file_format in (
        ("data", nodes, SAVED_NODE_SCHEMA, "parquet"),
        ("treesMetadata", weights, "_1 int, _2 string, _3 double", "parquet"),
        ("metadata", [(model_metadata,)], "value string", "text"),
    ):
        create_local_table(spark, rows, schema).coalesce(1).write.save(
            f"{model_dir}/{name}", file_format
        )
    return GBTRegressionModel.load(model_dir)
