"""Approximate query results stay within their error bounds of the exact results."""

import numpy as np
import pytest

from stationcast.queries import archive, evaluation
from stationcast.queries.inputs_sql import REPORTS_CTE, SCORES_CTE
from tests.helpers import run_sql

READINGS_CTE = f"""
WITH {REPORTS_CTE},
readings AS (FROM identified UNPIVOT (value FOR element IN (prcp, tmax, tmin, tavg)))
"""


def index_by_key(table, num_key_columns):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_near_rank(estimate, values, quantile):
    values, tolerance = np.array(values), 0.01 + 1 / len(values)
    assert values.min() <= estimate <= values.max()
    assert np.mean(values < estimate) <= quantile + tolerance
    assert np.mean(values <= estimate) >= quantile - tolerance


def test_approx_quartiles(spark, data_dir):
    sql = "SELECT station, element, list(value) FROM readings WHERE element <> 'prcp' GROUP BY ALL"
    exact = index_by_key(run_sql(READINGS_CTE + sql, data_dir), 2)
    estimated = index_by_key(
        archive.approx_outlier_fences(spark, data_dir).toArrow(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (count, q1, median, q3, lower, upper) in estimated.items():
        (values,) = exact[key]
        assert count == len(values)
        for estimate, quantile in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_rank(estimate, values, quantile)
        assert (lower, upper) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )


def test_approx_distinct_counts(spark, data_dir):
    sql = """
    SELECT element, coalesce(year(obs_date)::VARCHAR, 'all'), count(*), count(DISTINCT station),
           count(DISTINCT (station, obs_date))
    FROM readings GROUP BY element, ROLLUP (year(obs_date))
    """
    exact = index_by_key(run_sql(READINGS_CTE + sql, data_dir), 2)
    estimated = index_by_key(
        archive.approx_network_coverage(spark, data_dir).toArrow(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, counts in estimated.items():
        assert counts[0] == exact[key][0]
        assert counts[1:] == pytest.approx(exact[key][1:], rel=0.03, abs=1)


def test_approx_error_percentiles(spark, data_dir):
    sql = f"""
    WITH {SCORES_CTE} SELECT h, list(sampled - actual)
    FROM path_values JOIN test_days USING (item_id, h) WHERE actual IS NOT NULL GROUP BY h
    """
    exact = index_by_key(run_sql(sql, data_dir), 1)
    estimated = index_by_key(
        evaluation.approx_error_quantiles(spark, data_dir).toArrow(), 1
    )
    assert estimated.keys() == exact.keys()
    for key, (count, *percentiles) in estimated.items():
        (errors,) = exact[key]
        assert count == len(errors) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(
            percentiles, (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_rank(estimate, errors, quantile)
