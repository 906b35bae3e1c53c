"""Naive per-station, per-day reference implementations of logic that SQL cannot express."""

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import numpy as np

from stationcast.queries.inputs_sql import REPORTS_CTE
from stationcast.settings import DAILY_LAGS
from tests.helpers import run_sql

Values = list[float | None]


def build_station_calendars(
    data_dir: str, target: str, min_days: int = 1
) -> dict[str, dict[dt.date, dict]]:
    """Map each date in a station's range to its first report with a non-null target, or `{}`."""
    sql = f"WITH {REPORTS_CTE} FROM identified WHERE {target} IS NOT NULL ORDER BY line_id"
    stations = defaultdict(dict)
    for report in run_sql(sql, data_dir).to_pylist():
        stations[report["station"]].setdefault(report["obs_date"], report)
    calendars = {}
    for station, reports_by_date in stations.items():
        if len(reports_by_date) >= min_days:
            ordinals = range(
                min(reports_by_date).toordinal(), max(reports_by_date).toordinal() + 1
            )
            calendars[station] = {
                day: reports_by_date.get(day, {})
                for day in map(dt.date.fromordinal, ordinals)
            }
    return calendars


def known(values: Values) -> list[float]:
    return [value for value in values if value is not None]


def impute_seasonal(days: list[dt.date], values: Values) -> Values:
    filled = list(values)
    for month in range(1, 13):
        month_indices = [index for index, day in enumerate(days) if day.month == month]
        month_values = [values[index] for index in month_indices]
        observed_indices = [
            i for i, value in enumerate(month_values) if value is not None
        ]
        for i, index in enumerate(month_indices):
            if month_values[i] is not None or not observed_indices:
                continue
            left = max((j for j in observed_indices if j < i), default=None)
            right = min((j for j in observed_indices if j > i), default=None)
            if left is None or i - left > 7:
                filled[index] = median(known(month_values))
            elif right is None:
                filled[index] = month_values[left]
            else:
                filled[index] = month_values[left] + (
                    month_values[right] - month_values[left]
                ) * (i - left) / (right - left)
    return filled


def evaluate_spline(knots: list[int], knot_values: list[float], day: int) -> float:
    """Evaluate the not-a-knot spline at `day` by solving a dense system for its second derivatives.

    A knot's influence at least halves with each intervening knot, so using 60 knots on each side
    matches the full spline to machine precision.
    """
    insertion_index = int(np.searchsorted(knots, day))
    window = slice(max(insertion_index - 60, 0), insertion_index + 60)
    x = np.array(knots[window], dtype=float)
    y = np.array(knot_values[window])
    h, n = np.diff(x), len(x)
    matrix, rhs = np.zeros((n, n)), np.zeros(n)
    for i in range(1, n - 1):
        matrix[i, i - 1 : i + 2] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
    rhs[1:-1] = 6 * np.diff(np.diff(y) / h)
    matrix[0, :3] = h[1], -(h[0] + h[1]), h[0]
    matrix[-1, -3:] = h[-1], -(h[-2] + h[-1]), h[-2]
    second_derivs = np.linalg.solve(matrix, rhs)
    i = insertion_index - window.start - 1
    u = (day - x[i]) / h[i]
    cubic_term = ((1 - u) ** 3 - (1 - u)) * second_derivs[i] + (
        u**3 - u
    ) * second_derivs[i + 1]
    return (1 - u) * y[i] + u * y[i + 1] + cubic_term * h[i] ** 2 / 6


def interpolate_log_amounts(amounts: Values) -> Values:
    log_values = [
        None if x is None or x + 1.01 <= 0 else math.log(x + 1.01) for x in amounts
    ]
    knots = [t for t, y in enumerate(log_values) if y is not None]
    knot_values = known(log_values)
    if len(knots) >= 4:
        for start, end in zip(knots, knots[1:]):
            for t in range(start + 1, min(end, start + 11)):
                log_values[t] = evaluate_spline(knots, knot_values, t)
    return log_values


def invert_log_transform(log_values: Values) -> Values:
    return [None if y is None else max(math.exp(y) - 1, 0.0) for y in log_values]


def forward_fill(values: Values) -> Values:
    filled, last_value, gap_length = [], None, 0
    for value in values:
        last_value, gap_length = (
            (last_value, gap_length + 1) if value is None else (value, 0)
        )
        filled.append(last_value if gap_length <= 60 else None)
    return filled


def impute_element(
    calendar: dict[dt.date, dict], element: str, outlier_fill: float | None = None
) -> Values:
    """Run all imputation steps; outliers become `outlier_fill`, by default the element's median."""
    observed = [report.get(element) for report in calendar.values()]
    if not known(observed):
        return observed
    observed_median = median(known(observed))
    values = impute_seasonal(list(calendar), observed)
    if element == "prcp":
        values = invert_log_transform(interpolate_log_amounts(values))
    else:
        windows = (known(values[max(t - 7, 0) : t + 8]) for t in range(len(values)))
        values = [
            median(window) if x is None and window else x
            for x, window in zip(values, windows)
        ]
    values = forward_fill(forward_fill(values)[::-1])[::-1]
    values = [observed_median if x is None else x for x in values]
    if element == "prcp":
        return [max(x, 0.0) for x in values]
    q1, q3 = np.percentile(values, [25, 75])
    iqr_margin = 1.5 * (q3 - q1) + 1e-9
    outlier_fill = observed_median if outlier_fill is None else outlier_fill
    return [
        x if q1 - iqr_margin <= x <= q3 + iqr_margin else outlier_fill for x in values
    ]


def slice_window(values: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the values at positions `[start, stop)`, padding negative positions with NaN."""
    return np.array([values[t] if t >= 0 else np.nan for t in range(start, stop)])


def build_lag_examples(series: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build the full lag feature matrix and the labels for all observed days."""
    features, labels = [], []
    for _, values in series.values():
        zero_filled = np.nan_to_num(values).tolist()
        for t in np.flatnonzero(~np.isnan(values)):
            features.append(
                [zero_filled[t - lag] if t >= lag else 0.0 for lag in DAILY_LAGS]
            )
            labels.append(values[t])
    return np.array(features), np.array(labels)
