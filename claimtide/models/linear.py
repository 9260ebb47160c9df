"""Linear forecast models, with weights specified manually or fitted by ridge regression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.operators.evaluation import compute_error_metrics
from claimtide.operators.moments import Moments, compute_column_moments
from claimtide.operators.recursion import Predictor
from claimtide.schema import FEATURES, TARGETS
from claimtide.sources.tables import create_local_table

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = (
    "target string, term string, coefficient double, centre double, spread double"
)
PENALTY_SCORE_SCHEMA = "target string, alpha bigint, pairs bigint, rmse double, mae double, is_best boolean"

# Maps each feature name to its (centre, spread).
Scaling = Mapping[str, tuple[float, float]]


@dataclass(frozen=True)
class LinearModels:
    """One linear model per target, stored as weights for the intercept and the scaled features."""

    weights: Mapping[str, Mapping[str, float]]
    scaling: Scaling = field(default_factory=dict)

    def scaled(self, feature: str) -> str:
        """Return the SQL expression for a feature with its scaling applied, if it has any."""
        if feature not in self.scaling:
            return feature
        centre, spread = self.scaling[feature]
        return f"(({feature} - {centre!r}D) / {spread or 1.0!r}D)"

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_<target>`` for every target, each as one arithmetic expression."""
        predictions = {}
        for target, weights in self.weights.items():
            features = sorted(weights.keys() - {INTERCEPT})
            terms = [
                f"{weights[feature]!r}D * {self.scaled(feature)}"
                for feature in features
            ]
            prediction_sql = " + ".join([f"{weights.get(INTERCEPT, 0.0)!r}D", *terms])
            predictions[f"predicted_{target}"] = F.expr(prediction_sql)
        return rows.withColumns(predictions)

    def predictor(self) -> Predictor:
        """Return a function that predicts from a feature matrix, for recursive forecasting."""
        terms = (INTERCEPT, *FEATURES)
        weights = np.array(
            [[self.weights[t].get(term, 0.0) for t in TARGETS] for term in terms]
        )
        centre, spread = np.array(
            [self.scaling.get(name, (0.0, 1.0)) for name in FEATURES]
        ).T
        spread[spread == 0] = 1
        return lambda features: weights[0] + (features - centre) / spread @ weights[1:]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a coefficient table with one row per target and term, including its scaling."""
        rows = [
            (target, term, weight, *self.scaling.get(term, (None, None)))
            for target, weights in self.weights.items()
            for term, weight in weights.items()
        ]
        return create_local_table(spark, rows, COEFFICIENT_SCHEMA)

    @classmethod
    def from_table(cls, coefficients_df: DataFrame) -> "LinearModels":
        """Load models from a coefficient table produced by `to_table`."""
        weights, scaling = {}, {}
        for row in coefficients_df.collect():
            weights.setdefault(row.target, {})[row.term] = row.coefficient
            if row.centre is not None:
                scaling[row.term] = (row.centre, row.spread)
        return cls(weights, scaling)

    @classmethod
    def from_rules(cls, rules_df: DataFrame) -> "LinearModels":
        """Load manually specified ``(target, feature, weight)`` rules, matching features by name.

        Rules for unknown features or targets are filtered out first, so at most one row per target
        and term is collected to the driver.
        """
        is_known = F.col("target").isin(*TARGETS) & F.col("feature").isin(
            INTERCEPT, *FEATURES
        )
        weights = {target: {} for target in TARGETS}
        for row in rules_df.filter(is_known).collect():
            weights[row.target][row.feature] = row.weight
        return cls(weights)


@dataclass(frozen=True)
class RidgeProblem:
    """Sufficient statistics for solving ridge regression for any target and penalty."""

    features: Sequence[str]
    targets: Sequence[str]
    moments: Moments

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        targets: Sequence[str] = TARGETS,
    ) -> "RidgeProblem | None":
        """Compute the statistics in one pass over the training rows. Return None if there are none."""
        moments = compute_column_moments(rows, [*features, *targets])
        return cls(features, targets, moments) if moments else None

    def solve(self, alpha: float, scaling: Scaling | None = None) -> LinearModels:
        """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

        Weights apply to scaled features, standardised by default. The intercept is not penalised.
        """
        n_features = len(self.features)
        mean = self.moments.mean
        scatter = self.moments.scatter
        stddev = np.sqrt(np.diag(scatter) / self.moments.rows)
        scaling = scaling or {
            feature: (float(mean[index]), float(stddev[index]))
            for index, feature in enumerate(self.features)
        }
        centre, spread = np.array([scaling[feature] for feature in self.features]).T
        spread[spread == 0] = 1

        gram = scatter[:n_features, :n_features] / np.outer(
            spread, spread
        ) + alpha * np.eye(n_features)
        slopes = np.linalg.solve(
            gram, scatter[:n_features, n_features:] / spread[:, None]
        )
        intercepts = mean[n_features:] - (mean[:n_features] - centre) / spread @ slopes
        solutions = np.vstack([intercepts, slopes]).T.tolist()
        weights = {
            target: dict(zip((INTERCEPT, *self.features), solution, strict=True))
            for target, solution in zip(self.targets, solutions, strict=True)
        }
        return LinearModels(weights, scaling)


def fit_ridge(
    rows: DataFrame, alpha: float = 1.0, scaling: Scaling | None = None
) -> LinearModels | None:
    """Fit one ridge model per target. Return None if the feature table is empty."""
    problem = RidgeProblem.of(rows)
    return problem and problem.solve(alpha, scaling)


def compare_penalties(
    training_df: DataFrame, validation_df: DataFrame, alphas: Sequence[int]
) -> DataFrame:
    """Return validation errors per target and ``alpha``, flagging each target's best ``alpha``.

    Predictions are clipped at zero. All penalties are solved from one pass over the training data
    and scored in one pass over the validation data.
    """
    problem = RidgeProblem.of(training_df)
    if problem is None:
        return create_local_table(training_df.sparkSession, [], PENALTY_SCORE_SCHEMA)
    trials = []
    for alpha in alphas:
        models = problem.solve(alpha)
        for target, weights in models.weights.items():
            weights_sql = ", ".join(
                f"{weights[term]!r}D" for term in (INTERCEPT, *FEATURES)
            )
            trials.append(
                f"struct('{target}' AS target, {alpha}L AS alpha, array({weights_sql}) AS w)"
            )
    inputs_sql = ", ".join(["1D", *map(models.scaled, FEATURES)])
    actuals_sql = ", ".join(f"'{target}', double({target})" for target in TARGETS)
    dot_product = (
        "aggregate(zip_with(w, inputs, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    )
    scored_df = (
        validation_df.selectExpr(
            f"array({inputs_sql}) AS inputs", f"map({actuals_sql}) AS actuals"
        )
        .selectExpr("*", f"inline(array({', '.join(trials)}))")
        .withColumn("actual", F.expr("actuals[target]"))
        .withColumn("predicted", F.expr(f"greatest({dot_product}, 0D)"))
    )
    is_best = (
        F.row_number().over(Window.partitionBy("target").orderBy("rmse", "alpha")) == 1
    )
    metrics_df = compute_error_metrics(scored_df, ["target", "alpha"]).drop(
        "zero_actuals", "mape"
    )
    return metrics_df.withColumn("is_best", is_best)


def fit_robust_scaling(
    series_df: DataFrame, features: Sequence[str] = FEATURES
) -> Scaling:
    """Return the median and interquartile range of each feature for a single series."""
    quartiles_df = series_df.selectExpr(
        *(
            f"percentile({feature}, array(0.25, 0.5, 0.75)) AS {feature}"
            for feature in features
        )
    )
    return {
        feature: (values[1], values[2] - values[0])
        for feature, values in quartiles_df.first().asDict().items()
        if values
    }
