"""Naive reference implementations of the models, computed one series and one value at a time."""

import math
import statistics
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from claimtide.schema import TARGETS
from tests.support import month

Points = list[tuple[date, list[float]]]


def collect_series(
    series_df: DataFrame, key: str | None = None
) -> dict[str | None, Points]:
    """Collect each series as a list of (month, target values) pairs in chronological order."""
    points_by_key = {}
    for row in series_df.orderBy("month").collect():
        values = [float(row[target]) for target in TARGETS]
        points_by_key.setdefault(key and row[key], []).append((row.month, values))
    return points_by_key


def compute_causal_features(history: Points, current_month: date) -> list[float]:
    """Compute the 40 causal features for ``current_month`` from the preceding ``history``."""
    columns = [[values[index] for _, values in history] for index in range(3)]
    features = [current_month.year, current_month.month]
    for column in columns:
        features += [
            column[-lag] if len(column) >= lag else 0 for lag in (1, 2, 3, 6, 12)
        ]
        for window in (column[-3:], column[-6:], column[-12:]):
            features.append(statistics.fmean(window) if window else 0)
            features.append(statistics.stdev(window) if len(window) > 1 else 0)
    angle = 2 * math.pi * current_month.month / 12
    features += [math.sin(angle), math.cos(angle), len(history)]
    for column in columns[:2]:
        yoy_growth = [
            value / base - 1 for base, value in zip(column, column[12:]) if base
        ]
        features.append(yoy_growth[-1] if yoy_growth else 0)
    return features


def build_training_data(
    all_series: list[Points],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of the months, causal features and targets of all points."""
    rows = [
        (current_month, compute_causal_features(points[:index], current_month), values)
        for points in all_series
        for index, (current_month, values) in enumerate(points)
    ]
    return tuple(np.array(column) for column in zip(*rows))


def ridge(features, targets, alpha, mean=None, std=None) -> tuple[np.ndarray, Callable]:
    """Fit ridge regression by augmented least squares; return the coefficients and a predictor."""
    mean = features.mean(axis=0) if mean is None else mean
    std = features.std(axis=0) if std is None else std

    def build_design_matrix(rows):
        return np.column_stack(
            [np.ones(len(rows)), (rows - mean) / np.where(std, std, 1)]
        )

    penalty = math.sqrt(alpha) * np.eye(features.shape[1] + 1)[1:]
    padded_targets = np.vstack([targets, np.zeros((len(penalty), targets.shape[1]))])
    coefficients = np.linalg.lstsq(
        np.vstack([build_design_matrix(features), penalty]), padded_targets
    )[0]
    return coefficients, lambda rows: build_design_matrix(rows) @ coefficients


def forecast(
    points: Points, predict: Callable, start: date, horizon: int = 5
) -> np.ndarray:
    """Forecast recursively, clamping each prediction at zero and appending it to the history."""
    points = list(points)
    for step in range(horizon):
        features = np.array([compute_causal_features(points, month(step, start))])
        points.append(
            (month(step, start), np.maximum(predict(features)[0], 0).tolist())
        )
    return np.array([values for _, values in points[-horizon:]])


def rmse(actual, predicted) -> float:
    """Return the root mean squared error."""
    return math.sqrt(np.mean((actual - predicted) ** 2))
