"""State for recursive monthly forecasting, vectorized over an Arrow batch of series."""

import numpy as np
import pyarrow as pa

from claimtide.schema import (
    GROWTH_TARGETS,
    LAGS,
    MONTHS_PER_YEAR,
    TARGETS,
    ROLLING_WINDOWS,
)

# Maximum lookback, in observations, of any feature other than growth.
RECENT_POINTS = max(*LAGS, *ROLLING_WINDOWS)

# In the default features, lags up to this one stay frozen until predictions can fill them.
MAX_WARMUP_LAG = 3


class ForecastState:
    """The most recent observations of each series, extended by the predictions made so far.

    ``recent[series, target, offset]`` is ordered newest first and NaN-padded for short histories.
    """

    def __init__(self, history_batch: pa.RecordBatch) -> None:
        self.step = 1
        self.points = history_batch["points"].to_numpy()
        self.month = (
            history_batch["month"]
            .to_numpy(zero_copy_only=False)
            .astype("datetime64[M]")
        )
        self.growth = np.column_stack(
            [history_batch[f"{name}_growth"] for name in GROWTH_TARGETS]
        )
        self.recent = np.full((len(history_batch), len(TARGETS), RECENT_POINTS), np.nan)
        observed_mask = np.arange(RECENT_POINTS) < self.points[:, None]
        for index, target in enumerate(TARGETS):
            self.recent[:, index][observed_mask] = (
                history_batch[target].flatten().to_numpy()
            )

    def features(self, causal: bool = False) -> np.ndarray:
        """Return the 40 features for the next month, one row per series.

        ``causal`` features exactly match the next row of a causal feature table. The default
        features are for models trained on the default table, and differ in four ways:

        * lags up to 3 use the observed history until enough predictions exist to fill them;
        * a lag or window longer than the available history is shortened instead of becoming 0;
        * standard deviations divide by n, not n - 1, once they include predictions;
        * growth is 0.
        """
        target_features = [self._lag(lag, causal) for lag in LAGS]
        for window_size in ROLLING_WINDOWS:
            target_features += self._mean_and_deviation(window_size, causal)
        years, months = np.divmod(self.month.astype(int), MONTHS_PER_YEAR)
        angle = 2 * np.pi * (months + 1) / MONTHS_PER_YEAR
        return np.column_stack(
            [
                1970 + years,
                months + 1,
                np.stack(target_features, axis=2).reshape(len(self.points), -1),
                np.sin(angle),
                np.cos(angle),
                self.points + self.step - 1,
                self.growth if causal else np.zeros_like(self.growth),
            ]
        )

    def append_predictions(self, predictions: np.ndarray) -> None:
        """Append ``predictions[series, target]`` to the history and advance by one month."""
        growth_indices = [TARGETS.index(target) for target in GROWTH_TARGETS]
        prior_year_values = self.recent[:, growth_indices, MONTHS_PER_YEAR - 1]
        growth = (
            predictions[:, growth_indices]
            / np.where(prior_year_values == 0, np.nan, prior_year_values)
            - 1
        )
        self.growth = np.where(np.isnan(growth), self.growth, growth)
        self.recent = np.concatenate(
            [predictions[:, :, None], self.recent[:, :, :-1]], axis=2
        )
        self.month = self.month + 1
        self.step += 1

    def _lag(self, lag: int, causal: bool) -> np.ndarray:
        lagged_values = self.recent[:, :, lag - 1]
        if causal:
            return np.where(np.isnan(lagged_values), 0, lagged_values)
        if lag <= MAX_WARMUP_LAG:
            return (
                lagged_values
                if self.step > lag
                else self.recent[:, :, lag + self.step - 2]
            )
        series_lengths = self.points + self.step - 1
        offsets = np.where(
            series_lengths >= lag, lag - 1, 0 if self.step == 1 else series_lengths - 1
        )
        return self.recent[np.arange(len(offsets)), :, offsets]

    def _mean_and_deviation(self, window_size: int, causal: bool) -> list[np.ndarray]:
        window = self.recent[:, :, :window_size].copy()
        if self.step == 1 and not causal:
            fallback_size = max(
                (size for size in ROLLING_WINDOWS if size < window_size),
                default=window_size,
            )
            window[self.points < window_size, :, fallback_size:] = np.nan
        # Subtract the newest value so that a constant window has a stddev of exactly 0.
        shifted_window = window - window[:, :, :1]
        use_sample_std = causal or self.step == 1
        return [
            np.nanmean(window, axis=2),
            np.nanstd(shifted_window, axis=2, ddof=int(use_sample_std)),
        ]
