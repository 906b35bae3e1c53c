"""Cubic-spline interpolation of one station's daily values.

A spline couples all of its knots in one linear system, which window functions cannot solve, so
this is the only preparation step that runs in Python.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stationcast.functions.tensors import iter_arrays

MIN_KNOTS = 4


def fill_with_spline(values: Column, limit: int) -> Column:
    """Interpolate interior gaps in an array of daily values. Null arrays stay null.

    The first `limit` days of each gap between two known values are filled from a not-a-knot cubic
    spline fitted to all known values. Nothing is extrapolated.
    """

    @arrow_udf("array<double>")
    def fill(series: pa.Array) -> pa.Array:
        filled = np.concatenate(
            [[], *(fill_gaps(values, limit) for values in iter_arrays(series))]
        )
        offsets = pc.subtract(series.offsets, series.offsets[0])
        flat_values = pa.array(filled, mask=np.isnan(filled))
        return pa.ListArray.from_arrays(offsets, flat_values, mask=series.is_null())

    return fill(values)


def fill_gaps(values: np.ndarray, limit: int) -> np.ndarray:
    """Fill the first `limit` days of each interior run of NaNs by spline interpolation."""
    knots = np.flatnonzero(~np.isnan(values))
    if len(knots) < MIN_KNOTS:
        return values
    gap_indices = knots[0] + np.flatnonzero(np.isnan(values[knots[0] : knots[-1]]))
    segment = np.searchsorted(knots, gap_indices) - 1
    within_limit = gap_indices - knots[segment] <= limit
    gap_indices = gap_indices[within_limit]
    segment = segment[within_limit]
    if len(gap_indices) == 0:
        return values

    widths = np.diff(knots).astype(float)
    secants = np.diff(values[knots]) / widths
    slopes = _knot_slopes(widths, secants)
    distance = gap_indices - knots[segment]
    t = distance / widths[segment]
    secant = secants[segment]
    correction = (1 - t) * (slopes[segment] - secant) - t * (
        slopes[segment + 1] - secant
    )
    filled = values.copy()
    filled[gap_indices] = values[knots[segment]] + distance * (
        secant + (1 - t) * correction
    )
    return filled


def _knot_slopes(widths: np.ndarray, secants: np.ndarray) -> np.ndarray:
    """Solve for the spline's first derivative at every knot.

    Interior rows enforce a continuous second derivative. The two boundary rows enforce a
    continuous third derivative at the second and second-to-last knots (the not-a-knot condition).
    """

    def boundary_rhs(outer: int, inner: int) -> float:
        h0, h1 = widths[outer], widths[inner]
        weighted_sum = (3 * h0 + 2 * h1) * h1 * secants[outer] + h0**2 * secants[inner]
        return weighted_sum / (h0 + h1)

    left, right = widths[:-1], widths[1:]
    return _solve_tridiagonal(
        below=np.r_[0.0, right, widths[-2:].sum()],
        diagonal=np.r_[widths[1], 2 * (left + right), widths[-2]],
        above=np.r_[widths[:2].sum(), left, 0.0],
        goal=np.r_[
            boundary_rhs(0, 1),
            3 * (right * secants[:-1] + left * secants[1:]),
            boundary_rhs(-1, -2),
        ],
    )


def _solve_tridiagonal(
    below: np.ndarray, diagonal: np.ndarray, above: np.ndarray, goal: np.ndarray
) -> np.ndarray:
    """Solve a tridiagonal system with right-hand side `goal` in linear time (Thomas algorithm)."""
    coefficients, c_prime, d_prime = [], 0.0, 0.0
    for lower, diag, upper, rhs in np.column_stack(
        [below, diagonal, above, goal]
    ).tolist():
        pivot = diag - lower * c_prime
        c_prime = upper / pivot
        d_prime = (rhs - lower * d_prime) / pivot
        coefficients.append((c_prime, d_prime))
    solution, x = [], 0.0
    for c_prime, d_prime in reversed(coefficients):
        x = d_prime - c_prime * x
        solution.append(x)
    return np.array(solution[::-1])
