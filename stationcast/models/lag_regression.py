"""Global one-day-ahead linear regression on daily lags, fitted across all series.

Each observed day is a training example. Its features are the lagged values, zero-filled where they
are missing or precede the start of the series. Squared error depends only on the examples' second
moments, so the data is scanned once regardless of how many epochs or penalties are tried.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stationcast.functions.tensors import iter_arrays
from stationcast.models.totals import sum_statistics
from stationcast.settings import DAILY_LAGS

# Sentinel lag for a constant feature of 1, whose weight is the intercept.
INTERCEPT = 0

_DAYS_PER_BLOCK = 4096


def iter_example_blocks(
    target: np.ndarray, lags: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a series' features, shaped (lag, example), and labels in blocks of bounded size."""
    max_lag = max(lags, default=0)
    present = ~np.isnan(target)
    padded = np.concatenate([np.zeros(max_lag), np.where(present, target, 0)])
    offsets = max_lag - np.array(lags, dtype=int)
    for start in range(0, len(target), _DAYS_PER_BLOCK):
        mask = present[start : start + _DAYS_PER_BLOCK]
        shifted = sliding_window_view(padded[start:], len(mask))
        features = shifted[offsets]
        labels = shifted[max_lag]
        features[offsets == max_lag - INTERCEPT] = 1
        yield (features, labels) if mask.all() else (features[:, mask], labels[mask])


@dataclass(frozen=True)
class LagMoments:
    """Sufficient statistics: the Gram matrix of [1, features, label] over all examples."""

    lags: tuple[int, ...]
    sums: np.ndarray

    @property
    def n_examples(self) -> int:
        """Number of training examples."""
        return round(self.sums[0, 0])

    def mean_squared_error(self, weights: np.ndarray, intercept: float = 0.0) -> float:
        """Return the model's mean squared error over all examples."""
        coefs = np.r_[intercept, weights, -1.0]
        return max(float(coefs @ self.sums @ coefs), 0.0) / self.n_examples

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the MSE gradient for a model without an intercept."""
        return 2 * self.sums[1:-1, 1:] @ np.r_[weights, -1.0] / self.n_examples

    def ridge(self, penalty: float) -> tuple[float, np.ndarray]:
        """Return the intercept and weights that minimise MSE + `penalty` * sum(weights**2)."""
        means = self.sums / self.n_examples
        penalties = np.diag(np.r_[0.0, np.full(len(self.lags), penalty)])
        solution = np.linalg.solve(means[:-1, :-1] + penalties, means[:-1, -1])
        return float(solution[0]), solution[1:]


def compute_lag_moments(
    series: DataFrame, lags: Sequence[int] = DAILY_LAGS
) -> LagMoments:
    """Accumulate the moments in a single pass without materialising the examples."""
    shape = (len(lags) + 2, len(lags) + 2)

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        gram = np.zeros(shape)
        for target in iter_arrays(batch["target"]):
            for features, labels in iter_example_blocks(target, [INTERCEPT, *lags]):
                augmented = np.vstack([features, labels])
                gram += augmented @ augmented.T
        return gram

    return LagMoments(
        tuple(lags), sum_statistics(series.select("target"), compute_gram, shape)
    )
