"""Feature extraction for the regression forecaster.

Stations differ in level, seasonal amplitude and volatility, so each window is normalised using its
own history: an annual harmonic is fitted, and the residuals (anomalies) are divided by their
estimated scale. This lets a single set of weights fit every climate.
"""

from typing import NamedTuple

import numpy as np

from stationcast.settings import DAYS_PER_YEAR, WindowSpec

# Standardised anomalies are clipped to this magnitude so that outliers cannot dominate the fit.
MAX_ANOMALY = 8.0

# Priors: zero seasonal amplitude and an anomaly scale of 3 degrees. The strength of each prior is
# given as an equivalent number of observed days.
_FLAT_WAVE_DAYS = 1.5
_PRIOR_SIZE, _PRIOR_SIZE_DAYS = 3.0, 10.0

# Divisors that scale latitude, longitude and elevation to roughly [-1, 1].
_POSITION_RANGE = (90.0, 180.0, 3000.0)

# Number of non-lag features: intercept, context, calendar, position and interaction terms.
_NUM_OTHER_FEATURES = 13


class WindowFeatures(NamedTuple):
    """Per-window seasonal baseline over the horizon (`wave`), anomaly scale (`size`) and features.

    The scale is 0 for a stuck sensor, whose readings are expected to remain constant.
    """

    wave: np.ndarray
    size: np.ndarray
    features: np.ndarray


def feature_count(spec: WindowSpec) -> int:
    """Return the number of features that `describe` produces per window."""
    return len(spec.lags) + _NUM_OTHER_FEATURES


def scale_position(position: np.ndarray) -> np.ndarray:
    """Scale latitude, longitude and elevation to [-1, 1], filling missing values with 0."""
    return np.clip(np.nan_to_num(position) / _POSITION_RANGE, -1, 1)


def describe(batch: dict[str, np.ndarray], spec: WindowSpec) -> WindowFeatures:
    """Compute window features from `past`, `calendar` (at the split point) and `position`."""
    length = spec.past_length
    present = ~np.isnan(batch["past"])
    values = np.where(present, batch["past"], 0).astype(float)
    n_present = present.sum(axis=1, keepdims=True)

    angles = 2 * np.pi * np.arange(-length, spec.horizon) / DAYS_PER_YEAR
    basis = np.column_stack([np.ones_like(angles), np.cos(angles), np.sin(angles)])
    design = basis[:length]
    gram = (present @ np.einsum("ti,tj->tij", design, design).reshape(-1, 9)).reshape(
        -1, 3, 3
    )
    gram += np.diag([1e-6, _FLAT_WAVE_DAYS, _FLAT_WAVE_DAYS])
    seasonal = np.linalg.solve(gram, (values @ design)[..., None])[..., 0] @ basis.T

    anomalies = (values - seasonal[:, :length]) * present
    sum_sq = np.einsum("wt,wt->w", anomalies, anomalies)[:, None]
    scale = np.sqrt(
        (sum_sq + _PRIOR_SIZE_DAYS * _PRIOR_SIZE**2) / (n_present + _PRIOR_SIZE_DAYS)
    )
    lagged = anomalies[:, length - np.array(spec.lags)]
    context_mean = anomalies[:, -spec.context :].mean(axis=1, keepdims=True)

    weekday, day_of_month, day_of_year, age = np.hsplit(
        batch["calendar"].astype(float), 4
    )
    time_of_year = np.hstack(
        [np.cos(2 * np.pi * day_of_year), np.sin(2 * np.pi * day_of_year)]
    )
    position = scale_position(batch["position"])
    # A short history gives a poor seasonal estimate, so fall back on latitude and time of year.
    cold_start_weight = 4 * np.exp(-n_present / (DAYS_PER_YEAR / 4))
    features = [
        np.ones_like(scale),
        lagged / scale,
        context_mean / scale,
        weekday,
        day_of_month,
        time_of_year,
        age / 4,
        position,
        cold_start_weight,
        cold_start_weight * position[:, :1] * time_of_year,
    ]
    is_constant = np.fmax.reduce(batch["past"], 1) == np.fmin.reduce(batch["past"], 1)
    is_stuck = is_constant[:, None] & (n_present >= spec.context)
    clipped = np.hstack(features).clip(-MAX_ANOMALY, MAX_ANOMALY)
    return WindowFeatures(seasonal[:, length:], np.where(is_stuck, 0, scale), clipped)
