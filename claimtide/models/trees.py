"""Gradient-boosted trees and random forests: one MLlib model per target, fitted in parallel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import get_args

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.models.binned_boosting import MAX_BINS, fit_binned_gbt
from claimtide.schema import FEATURES, TARGETS
from claimtide.sources import files
from claimtide.sources.tables import create_local_table
from claimtide.workspace import run_in_parallel, materialize

FEATURE_VECTOR_COL = "_feature_vector"
MANIFEST_SCHEMA = (
    "target string, kind string, features array<string>, "
    "offset double, baseline string, importances array<double>"
)
IMPORTANCE_SCHEMA = "target string, feature string, importance double"
SIZE_SCORE_SCHEMA = "target string, max_depth bigint, trees bigint, rmse double"

Ensemble = GBTRegressionModel | RandomForestRegressionModel
MODEL_KINDS = {kind.__name__: kind for kind in get_args(Ensemble)}

# Every level of every tree is a Spark job, so tasks smaller than this only add overhead.
MIN_ROWS_PER_TASK = 20_000

# MLlib's boosting caches every row once per target, so larger tables use `fit_binned_gbt`.
MAX_CACHED_ROWS = 1_000_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for squared-error gradient boosting. Defaults suit the portfolio-level series.

    Each split considers a random ``feature_share`` of the features. With ``from_recent_mean``,
    the trees fit the residual from the mean of the series' last twelve observations.
    """

    trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 5
    min_rows_per_leaf: int = 3
    max_bins: int = 128
    feature_share: float = 1.0
    seed: int = 42
    from_recent_mean: bool = False

    def estimator(self) -> GBTRegressor:
        """Build the estimator. MLlib fits trees to twice the residual, so the step size is halved."""
        return GBTRegressor(
            maxIter=self.trees,
            stepSize=self.learning_rate / 2,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. A high bin count separates the few large series from the rest."""

    trees: int = 20
    max_depth: int = 5
    min_rows_per_leaf: int = 5
    max_bins: int = 256
    seed: int = 42
    from_recent_mean: bool = False

    def estimator(self) -> RandomForestRegressor:
        """Build the estimator. All trees are trained together, so fitting takes one pass per level."""
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            maxBins=self.max_bins,
            seed=self.seed,
        )


PORTFOLIO_BOOSTING = Boosting()

# A per-series baseline stops a very large series from being predicted by a shared leaf mean. The
# size was tuned on validation error (see `compare_ensemble_sizes`): more or deeper trees overfit.
POOLED_BOOSTING = Boosting(
    trees=18,
    learning_rate=0.3,
    max_depth=2,
    min_rows_per_leaf=20,
    max_bins=64,
    feature_share=0.35,
    from_recent_mean=True,
)
POOLED_FOREST = Forest()


@dataclass(frozen=True)
class TargetModel:
    """An ensemble that predicts its target minus ``offset`` and an optional ``baseline`` feature."""

    ensemble: Ensemble
    offset: float
    baseline: str | None
    importances: Sequence[float] | None


@dataclass(frozen=True)
class TreeModels:
    """One fitted model per target, and the feature order the models expect."""

    features: Sequence[str]
    models: Mapping[str, TargetModel]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_<target>`` for every target. Features are matched by name."""
        rows = _assemble_features(rows, self.features)
        for target, model in self.models.items():
            prediction = F.expr(
                f"prediction + {model.offset!r}D + {model.baseline or 0}"
            )
            scored_df = model.ensemble.transform(rows).withColumn(
                f"predicted_{target}", prediction
            )
            rows = scored_df.drop("prediction")
        return rows.drop(FEATURE_VECTOR_COL)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models as a new version. The manifest is written last to mark it complete."""
        version_path = f"{folder}/{max(map(int, _list_versions(spark, folder)), default=0) + 1:06d}"
        write_tasks, entries = [], []
        for target, model in self.models.items():
            write_tasks.append(partial(model.ensemble.save, f"{version_path}/{target}"))
            class_name = type(model.ensemble).__name__
            entries.append(
                (
                    target,
                    class_name,
                    self.features,
                    model.offset,
                    model.baseline,
                    model.importances,
                )
            )
        run_in_parallel(spark, *write_tasks)
        manifest_df = create_local_table(spark, entries, MANIFEST_SCHEMA).coalesce(1)
        manifest_df.write.options(**files.SUCCESS_MARKER_OPTIONS).json(
            f"{version_path}/manifest"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModels | None":
        """Load the latest complete version, or return None if there is none."""
        version_path = get_latest_version_path(spark, folder)
        if version_path is None:
            return None

        def load_model(entry: Row) -> tuple[str, TargetModel]:
            ensemble = MODEL_KINDS[entry.kind].load(f"{version_path}/{entry.target}")
            model = TargetModel(
                ensemble, entry.offset, entry.baseline, entry.importances
            )
            return entry.target, model

        entries = (
            spark.read.schema(MANIFEST_SCHEMA)
            .json(f"{version_path}/manifest")
            .collect()
        )
        models = run_in_parallel(
            spark, *(partial(load_model, entry) for entry in entries)
        )
        return cls(entries[0].features, dict(models))


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest fully written model version, or None if there is none."""
    version_paths = (
        f"{folder}/{name}" for name in reversed(_list_versions(spark, folder))
    )
    return next(
        (
            path
            for path in version_paths
            if files.is_write_complete(spark, f"{path}/manifest")
        ),
        None,
    )


def fit_trees(
    rows: DataFrame,
    settings: Boosting | Forest,
    features: Sequence[str] = FEATURES,
    targets: Sequence[str] = TARGETS,
    with_importances: bool = False,
    keys: Sequence[str] = (),
) -> TreeModels | None:
    """Fit one ensemble per target on all rows of a feature table. Return None if it is empty.

    Each label is offset by its minimum. This keeps the variance of large amounts numerically
    accurate and fits a constant target exactly. Importances cost one extra pass per target.

    Pass the series ``keys`` if there may be very many series. The rows are then counted, and above
    `MAX_CACHED_ROWS` boosting uses `fit_binned_gbt`: the same algorithm with different random draws.
    """
    baselines = {
        name: f"{name}_mean_12" if settings.from_recent_mean else None
        for name in targets
    }
    label_exprs = [
        f"double({name} - {baseline or 0}) AS {name}"
        for name, baseline in baselines.items()
    ]
    training_df = _assemble_features(rows, features).selectExpr(
        FEATURE_VECTOR_COL, *label_exprs
    )
    can_bin = keys and isinstance(settings, Boosting) and settings.max_bins <= MAX_BINS
    if can_bin and (row_count := rows.count()) > MAX_CACHED_ROWS:
        estimator = settings.estimator().setFeaturesCol(FEATURE_VECTOR_COL)
        models = {}
        gbt_results = fit_binned_gbt(
            rows, row_count, keys, features, label_exprs, estimator
        )
        for target, (ensemble, offset) in zip(targets, gbt_results, strict=True):
            importances = None
            if with_importances:
                labelled_df = training_df.select(
                    FEATURE_VECTOR_COL, (F.col(target) - offset).alias("label")
                )
                (variance,) = labelled_df.selectExpr("var_pop(label)").first()
                importances = _compute_importances(ensemble, labelled_df, variance)
            models[target] = TargetModel(
                ensemble, offset, baselines[target], importances
            )
        return TreeModels(features, models)

    training_df = materialize(training_df)
    stats_exprs = (
        f"struct(min({target}), var_pop({target})) AS {target}" for target in targets
    )
    summary = training_df.selectExpr("count(*) AS rows", *stats_exprs).first()
    if summary.rows == 0:
        return None
    training_df = training_df.coalesce(max(1, summary.rows // MIN_ROWS_PER_TASK))

    def fit_target(target: str) -> tuple[str, TargetModel]:
        offset, variance = summary[target]
        labelled_df = training_df.select(
            FEATURE_VECTOR_COL, (F.col(target) - offset).alias("label")
        )
        ensemble = (
            settings.estimator().setFeaturesCol(FEATURE_VECTOR_COL).fit(labelled_df)
        )
        importances = (
            _compute_importances(ensemble, labelled_df, variance)
            if with_importances
            else None
        )
        return target, TargetModel(ensemble, offset, baselines[target], importances)

    fitted = run_in_parallel(
        rows.sparkSession, *(partial(fit_target, target) for target in targets)
    )
    return TreeModels(features, dict(fitted))


def compare_ensemble_sizes(
    training_df: DataFrame,
    validation_df: DataFrame,
    settings: Boosting,
    depths: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return validation ``rmse`` per target, depth and tree count, flagging each target's best.

    A single fit per depth covers every tree count up to ``settings.trees``.
    """

    def evaluate_depth(depth: int) -> list[tuple]:
        fitted = fit_trees(training_df, replace(settings, max_depth=depth), keys=keys)
        scores = []
        for target, model in fitted.models.items() if fitted else ():
            label_expr = (
                f"double({target} - {model.baseline or 0}) - {model.offset!r}D AS label"
            )
            labelled_df = _assemble_features(validation_df, fitted.features).selectExpr(
                FEATURE_VECTOR_COL, label_expr
            )
            mse_by_iteration = model.ensemble.evaluateEachIteration(
                labelled_df, "squared"
            )
            scores += [
                (target, depth, n, mse**0.5)
                for n, mse in enumerate(mse_by_iteration, 1)
            ]
        return scores

    spark = training_df.sparkSession
    candidate_depths = () if validation_df.isEmpty() else depths
    scores = run_in_parallel(
        spark, *(partial(evaluate_depth, depth) for depth in candidate_depths)
    )
    rank_window = Window.partitionBy("target").orderBy("rmse", "max_depth", "trees")
    scores_df = create_local_table(
        spark, [row for rows in scores for row in rows], SIZE_SCORE_SCHEMA
    )
    return scores_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def rank_feature_importances(
    spark: SparkSession, trees: TreeModels | None, top: int = 5
) -> DataFrame:
    """Rank each target's features and flag the ``top``. Requires models fitted ``with_importances``."""
    importance_rows = [
        (target, feature, importance)
        for target, model in (trees.models.items() if trees else ())
        for feature, importance in zip(trees.features, model.importances, strict=True)
    ]
    rank_window = Window.partitionBy("target").orderBy(F.desc("importance"), "feature")
    return (
        create_local_table(spark, importance_rows, IMPORTANCE_SCHEMA)
        .withColumn("rank", F.row_number().over(rank_window).cast("bigint"))
        .withColumn("is_top", F.col("rank") <= top)
    )


def _compute_importances(
    ensemble: Ensemble, labelled_df: DataFrame, variance: float
) -> list[float]:
    """Return each feature's share of the squared-error reduction, or all zeros if no tree splits.

    Boosted trees are weighted by their actual error reduction. MLlib's importances ignore the
    shrinkage applied to every tree after the first, so they mostly reflect splits on noise. At step
    size ``s``, those trees realise only ``s * (1 - s)`` of their gain, so the remainder is
    attributed to the first tree.
    """
    if isinstance(ensemble, RandomForestRegressionModel):
        return ensemble.featureImportances.toArray().tolist()
    errors = ensemble.evaluateEachIteration(labelled_df, "squared")
    first_gain = max(variance - errors[0], 0)
    later_gain = max(errors[0] - errors[-1], 0)
    realised_share = ensemble.getStepSize() * (1 - ensemble.getStepSize())
    first_importances, overall_importances = (
        model.featureImportances.toArray() for model in (ensemble.trees[0], ensemble)
    )
    gains = (1 - realised_share) * first_gain * first_importances + (
        realised_share * first_gain + later_gain
    ) * overall_importances
    return (gains / (gains.sum() or 1)).tolist()


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return rows.withColumn(
        FEATURE_VECTOR_COL, array_to_vector(F.expr(f"array({features_sql})"))
    )


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in files.list_directory(spark, folder) if name.isdigit()]
