"""Unit tests for cubic spline interpolation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.functions.spline import fill_gaps
from tests.brute_force import evaluate_spline

KNOTS = st.sets(st.integers(0, 120), min_size=4, max_size=40).map(sorted)


def mask_non_knots(knots, values):
    return np.where(np.isin(np.arange(len(values)), knots), values, np.nan)


@settings(deadline=None, database=None)
@given(KNOTS, st.lists(st.floats(-3, 3), min_size=4, max_size=4))
def test_reproduces_cubics_without_extrapolating(knots, coefficients):
    cubic = np.polyval(coefficients, np.linspace(-1, 1, 121))
    knot_range = range(knots[0], knots[-1] + 1)
    filled = fill_gaps(mask_non_knots(knots, cubic), limit=120)
    np.testing.assert_allclose(filled, mask_non_knots(knot_range, cubic), atol=1e-7)


@settings(deadline=None, database=None)
@given(KNOTS, st.integers(0, 2**32))
def test_gaps_filled_up_to_limit_match_dense_solver(knots, seed):
    values = mask_non_knots(knots, np.random.default_rng(seed).normal(size=121))
    expected = values.copy()
    for start, end in zip(knots, knots[1:]):
        for day in range(start + 1, min(end, start + 4)):
            expected[day] = evaluate_spline(knots, values[knots], day)
    np.testing.assert_allclose(fill_gaps(values, limit=3), expected, atol=1e-8)


def test_skips_interpolation_with_only_three_knots():
    values = np.array([1, np.nan, 2, np.nan, 3])
    np.testing.assert_array_equal(fill_gaps(values, limit=10), values)
