"""Student-t distributions fitted to the h-day differences of a series, for h = 1, 2, ...

Adding them to the last observed value turns the naive forecast into a probabilistic one.

Maximum likelihood estimation needs many evaluations, and the data is too large to scan for each.
Instead, each pass bins every step's differences into a histogram centred on the current fit, with
narrow central bins and logarithmic tails, and refits on that histogram. It also computes the exact
loss of the current fit. Passes repeat until convergence, which usually takes two.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.tensors import iter_arrays
from stationcast.models.totals import sum_statistics
from stationcast.settings import HORIZON
from stationcast.sources.tables import create_local_dataframe

MIN_DOF, MAX_DOF = 2.0, 100.0
MIN_SCALE = 0.001

# Bins have equal width in asinh of the standardised difference and cover the full float32 range.
_BINS_PER_UNIT = 24
_BINS_PER_SIDE = 100 * _BINS_PER_UNIT

# A fit has converged when refitting lowers its mean negative log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-4
_DAYS_PER_BLOCK = 16_384


class StudentT(NamedTuple):
    """Student-t parameters. Array-valued fields represent a batch of distributions."""

    dof: float
    loc: float
    scale: float

    def negative_log_density(self, values: np.ndarray) -> np.ndarray:
        """Return the negative natural log of the density, including normalising constants."""
        exponent = (self.dof + 1) / 2
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        log_norm = log_gamma(self.dof / 2) - log_gamma(exponent)
        log_norm += np.log(self.scale * np.sqrt(self.dof * np.pi))
        return log_norm + exponent * np.log1p(
            ((values - self.loc) / self.scale) ** 2 / self.dof
        )


def fit_changes(
    series: DataFrame, horizon: int = HORIZON, max_passes: int = 100
) -> DataFrame:
    """For each step `h`, fit a Student-t to the differences between observations `h` days apart.

    Raises RuntimeError if the fit has not converged after `max_passes` over the data.
    """
    schema = (
        "h int, n_pairs bigint, dof double, loc double, scale double, mean_nll double"
    )
    next_fits = {h: StudentT(MAX_DOF, 0.0, 1.0) for h in range(1, horizon + 1)}
    for _ in range(max_passes):
        fits, next_fits, results, max_improvement = next_fits, {}, [], 0.0
        for (h, fit), (counts, sums, losses) in zip(
            fits.items(), _compute_histograms(series, fits)
        ):
            nonempty = counts > 0
            n_pairs = round(counts.sum())
            if n_pairs == 0:
                continue
            values, weights = (
                sums[nonempty] / counts[nonempty],
                counts[nonempty] / n_pairs,
            )
            next_fits[h] = fit_weighted(values, weights)
            nll, next_nll = (
                weights @ t.negative_log_density(values) for t in (fit, next_fits[h])
            )
            max_improvement = max(max_improvement, nll - next_nll)
            results.append((h, n_pairs, *fit, losses.sum() / n_pairs))
        if max_improvement < _CONVERGENCE_TOLERANCE:
            return create_local_dataframe(series.sparkSession, results, schema)
    raise RuntimeError(
        f"the distributions of change have not settled after {max_passes} passes"
    )


def fit_weighted(values: np.ndarray, weights: np.ndarray) -> StudentT:
    """Fit a Student-t by maximum likelihood to sorted `values` with `weights` that sum to 1.

    Location and scale are optimised for a whole grid of degrees of freedom at once, the location
    by iteratively reweighted means and the scale by damped Newton steps on its logarithm.
    """
    dof = 1 / np.linspace(1 / MAX_DOF, 1 / MIN_DOF, 50)
    loc = np.full_like(dof, values[np.searchsorted(np.cumsum(weights), 0.5)])
    scale = np.full_like(dof, max(weights @ np.abs(values - loc[0]), MIN_SCALE))
    for _ in range(500):
        z_squared = ((values - loc[:, None]) / scale[:, None]) ** 2
        robust_weights = (dof[:, None] + 1) / (dof[:, None] + z_squared)
        gradient = 1 - (robust_weights * z_squared) @ weights
        curvature = (
            2 * dof / (dof + 1) * ((robust_weights**2 * z_squared) @ weights) + 1e-12
        )
        new_loc = (robust_weights * values) @ weights / (robust_weights @ weights)
        factor = (1 + 2 * np.abs(gradient) / curvature) ** (-np.sign(gradient) / 2)
        new_scale = np.maximum(scale * factor, MIN_SCALE)
        relative_change = (np.abs(new_loc - loc) + np.abs(new_scale - scale)) / scale
        loc, scale = new_loc, new_scale
        if relative_change.max() < 1e-6:
            break
    candidates = map(StudentT, dof.tolist(), loc.tolist(), scale.tolist())
    return min(candidates, key=lambda fit: weights @ fit.negative_log_density(values))


def _compute_histograms(series: DataFrame, fits: dict[int, StudentT]) -> np.ndarray:
    """Compute the count, sum and total loss of the differences for each step and bin."""
    n_bins, max_lag = 2 * _BINS_PER_SIDE, max(fits)
    shape = (len(fits), 3, n_bins)

    def bin_differences(batch: pa.RecordBatch) -> np.ndarray:
        # Pad with NaN between series so that no difference crosses a series boundary.
        padding = np.full(max_lag, np.nan)
        days = np.concatenate(
            [part for s in iter_arrays(batch["target"]) for part in (s, padding)]
        )
        totals = np.zeros(shape)
        for start in range(0, len(days) - max_lag, _DAYS_PER_BLOCK):
            stop = min(start + _DAYS_PER_BLOCK, len(days) - max_lag)
            for (h, fit), (counts, sums, losses) in zip(fits.items(), totals):
                diffs = days[start + h : stop + h] - days[start:stop]
                diffs = diffs[~np.isnan(diffs)]
                transformed = np.arcsinh((diffs - fit.loc) / fit.scale)
                bins = (transformed * _BINS_PER_UNIT + _BINS_PER_SIDE).astype(np.intp)
                counts += np.bincount(bins, minlength=n_bins)
                sums += np.bincount(bins, diffs, n_bins)
                losses += np.bincount(bins, fit.negative_log_density(diffs), n_bins)
        return totals

    return sum_statistics(series.select("target"), bin_differences, shape)
