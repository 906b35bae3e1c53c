"""Tests that compare Student's t fits with a direct likelihood search on the raw differences."""

import math

import numpy as np
import pytest

from stationcast.models.student_t import fit_changes
from stationcast.queries.forecasting import fit_error_distribution
from tests.helpers import NAN, read_series, make_series_df


def mean_nll(diffs, dof, loc, scale):
    norm_constant = (
        math.gamma((dof + 1) / 2)
        / math.gamma(dof / 2)
        / math.sqrt(dof * math.pi)
        / scale
    )
    mean_log_term = np.log(1 + ((diffs - loc) / scale) ** 2 / dof).mean()
    return (dof + 1) / 2 * mean_log_term - math.log(norm_constant)


def minimize_nll(diffs):
    """Minimize the mean NLL by coordinate search, halving the step when no move improves it."""
    std = max(diffs.std(), 0.001)

    def loss(params):
        dof = np.clip(np.exp(params[0]), 2, 100)
        scale = max(std * np.exp(params[2]), 0.001)
        return mean_nll(diffs, dof, np.median(diffs) + params[1] * scale, scale)

    params, step = np.array([2.0, 0.0, 0.0]), 1.0
    while step > 1e-3:
        best_params = min(
            (params + step * direction for direction in (0, *np.eye(3), *-np.eye(3))),
            key=loss,
        )
        params, step = best_params, (
            step / 2 if np.array_equal(best_params, params) else step
        )
    return loss(params)


def assert_best_fit(row, diffs):
    diffs = diffs[~np.isnan(diffs)]
    assert row.n_pairs == len(diffs)
    assert 2 <= row.dof <= 100 and row.scale >= 0.001
    assert row.mean_nll == pytest.approx(
        mean_nll(diffs, row.dof, row.loc, row.scale), abs=1e-9
    )
    assert row.mean_nll <= minimize_nll(diffs) + 3e-4


def test_fits_station_series(spark, data_dir):
    series = [values for _, values in read_series(data_dir, "train").values()]
    rows = fit_error_distribution(spark, data_dir).collect()
    assert [row.h for row in rows] == list(range(1, 31))
    for row in rows:
        assert_best_fit(row, np.concatenate([x[row.h :] - x[: -row.h] for x in series]))


RANDOM = np.random.default_rng(5)
EDGE_CASE_SERIES = {
    "constant": np.full(50, 3.0),
    "one pair": np.array([1.0, 8.0, NAN]),
    "steep and steady": 40 * np.arange(300) + RANDOM.normal(0, 0.01, 300),
    "mostly unchanged": np.cumsum(
        RANDOM.normal(0, 3, 900) * (RANDOM.random(900) < 0.3)
    ),
    "often unchanged": np.cumsum(
        RANDOM.normal(0, 3, 900) * (RANDOM.random(900) < 0.36)
    ),
    "wild": np.cumsum(1e4 * RANDOM.standard_cauchy(500)),
}


@pytest.mark.parametrize("name", EDGE_CASE_SERIES)
def test_fits_edge_case_series(spark, name):
    values = EDGE_CASE_SERIES[name].astype(np.float32).astype(float)
    rows = fit_changes(make_series_df(spark, {name: values}), horizon=2).collect()
    assert len(rows) == (1 if name == "one pair" else 2)
    for row in rows:
        assert_best_fit(row, values[row.h :] - values[: -row.h])


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert fit_error_distribution(spark, empty_dir).isEmpty()


def test_raises_when_fit_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_changes(
            make_series_df(spark, {"wild": EDGE_CASE_SERIES["wild"]}),
            horizon=2,
            max_passes=1,
        )
