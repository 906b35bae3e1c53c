"""Tests for the regression forecaster: holdout accuracy, calibration, leakage and determinism."""

import datetime as dt
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, size

from stationcast.models.regression import RegressionForecaster
from stationcast.models.store import load_model, write_model
from stationcast.operators.windows import extract_windows
from stationcast.queries import forecasting, inputs_sql, preparation_sql
from stationcast.queries.inputs import read_split_series
from stationcast.settings import DAILY_LAGS
from stationcast.sources.versions import new_version
from tests.awkward_tables import write_tables
from tests.helpers import read_rows, read_series, collect_sorted_rows, run_sql


def filter_series_with_history(series):
    return {
        item: (start, values)
        for item, (start, values) in series.items()
        if len(values) > 30
    }


def get_last_observed_value(values):
    return next((value for value in values[::-1] if not np.isnan(value)), np.nan)


def compute_error_ratio(series, forecasts):
    """Return the pooled forecast MAE divided by the MAE of the naive last-value baseline."""
    actuals = np.array([series[item][1][-30:] for item in forecasts])
    naive_errors = np.abs(
        actuals
        - [[get_last_observed_value(series[item][1][:-30])] for item in forecasts]
    )
    errors = np.abs(actuals - list(forecasts.values()))
    return errors[~np.isnan(naive_errors)].mean() / np.nanmean(naive_errors)


def group_values_by_item(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row.item_id].append(row[column])
    return {item: np.array(values, dtype=float) for item, values in groups.items()}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RegressionForecaster.fit(read_split_series(spark, sample_dir, "train"))


def test_saved_model_beats_naive_baseline_on_validation(spark, data_dir):
    series = filter_series_with_history(read_series(data_dir, "validation"))
    rows = (
        forecasting.train_forecaster(spark, data_dir).orderBy("item_id", "h").collect()
    )
    assert len(rows) == 30 * len(series)
    for row in rows:
        start, values = series[row.item_id]
        assert row.forecast_date == start + dt.timedelta(len(values) - 31 + row.h)
        assert np.isfinite(row.prediction) and 0 <= row.spread < np.inf
    for item, actuals in group_values_by_item(rows, "actual").items():
        np.testing.assert_array_equal(actuals, series[item][1][-30:])
    assert compute_error_ratio(series, group_values_by_item(rows, "prediction")) < 0.9


def test_backtest_metrics_are_computed_from_median_forecast(spark, data_dir):
    series = filter_series_with_history(read_series(data_dir, "test"))
    rows = forecasting.backtest_forecaster(spark, data_dir).collect()
    assert sorted(row.item_id for row in rows) == sorted(series)

    def approx_mean(values):
        return None if np.isnan(values).all() else pytest.approx(np.nanmean(values))

    for row in rows:
        history, actuals = np.split(series[row.item_id][1], [-30])
        errors = np.abs(actuals - row.median_forecast)
        denominators = np.maximum(
            np.abs(actuals) + np.abs(row.median_forecast), 2.0**-52
        )
        assert np.isfinite(row.median_forecast).all()
        assert (row.mae, row.smape) == (
            approx_mean(errors),
            approx_mean(2 * errors / denominators),
        )
        assert row.mase_scale == approx_mean(np.abs(np.diff(history)))
        assert row.naive_mae == approx_mean(
            np.abs(actuals - get_last_observed_value(history))
        )
        assert row.mase is None or row.mase < 100
    assert (
        compute_error_ratio(series, {row.item_id: row.median_forecast for row in rows})
        < 0.9
    )


def test_one_std_interval_covers_about_two_thirds_of_actuals(spark, sample_dir):
    series = filter_series_with_history(read_series(sample_dir, "test"))
    paths = group_values_by_item(
        forecasting.generate_sample_paths(spark, sample_dir).collect(), "sample_path"
    )
    samples = np.array([paths[item] for item in series])
    actuals = np.array([values[-30:] for _, values in series.values()])
    assert samples.shape == (len(paths), 100, 30) and np.isfinite(samples).all()
    sampling_noise = np.abs(np.median(samples, axis=1) - samples.mean(axis=1)).mean()
    assert sampling_noise > 0.03 * samples.std(axis=1).mean()
    covered = np.abs(actuals - samples.mean(axis=1)) <= samples.std(axis=1)
    assert 0.6 < covered[~np.isnan(actuals)].mean() < 0.78


def test_forecast_captures_seasonality(spark, data_dir):
    series = {
        k: v
        for k, v in read_series(data_dir, "test").items()
        if not np.isnan(v[1]).all()
    }
    rows = forecasting.forecast_next_30_days(spark, data_dir).collect()
    assert len(rows) == 30 * len(series)
    distances = []
    for row in rows:
        start, values = series[row.item_id]
        t = len(values) - 1 + row.h
        assert row.forecast_date == start + dt.timedelta(t)
        assert (row.lo, row.hi) == (row.mean - row.std, row.mean + row.std)
        if (
            len(values) >= 380
            and not np.isnan(prior_year := values[t - 380 : t - 349]).all()
        ):
            predictions = np.array([row.median, get_last_observed_value(values)])
            distances.append(np.abs(predictions - np.nanmean(prior_year)))
    forecast_distance, naive_distance = np.mean(distances, axis=0)
    assert forecast_distance < 0.7 * naive_distance


def test_files_to_forecast_scores(spark, sample_dir):
    dataset = run_sql(preparation_sql.PREPARE_DATASET, sample_dir).to_pylist()
    targets = {
        row["item_id"]: np.array(row["target"])
        for row in dataset
        if row["split"] == "test"
    }
    scores = forecasting.files_to_forecast_scores(spark, sample_dir).toPandas()
    assert sorted(scores.item_id) == sorted(targets)
    for row in scores.itertuples():
        values = targets[row.item_id]
        assert (row.n_days, row.nan_count) == (len(values), 0)
        assert row.naive_mae == pytest.approx(np.abs(values[-30:] - values[-31]).mean())
        assert row.mase_scale == pytest.approx(np.abs(np.diff(values[:-30])).mean())
        assert row.mase == pytest.approx(row.mae / max(row.mase_scale, 2.0**-52))
    assert scores.mae.mean() < 0.85 * scores.naive_mae.mean()


def test_published_forecasts_are_verified_against_latest_reports(spark, sample_dir):
    latest_sql = f"""SELECT station, obs_date, tmax FROM ({inputs_sql.parse_reports_sql("daily_updates")})
        WHERE tmax IS NOT NULL QUALIFY {inputs_sql.IS_LATEST_MESSAGE}"""
    end_dates_sql = f"""WITH {inputs_sql.DAYS_CTE}
        SELECT station, max(obs_date) FROM days GROUP BY station HAVING count(*) >= 365"""
    actuals = {
        (s, d): v
        for s, d, v in zip(*run_sql(latest_sql, sample_dir).to_pydict().values())
    }
    end_dates = dict(zip(*run_sql(end_dates_sql, sample_dir).to_pydict().values()))

    rows = forecasting.verify_forecasts_against_feed(spark, sample_dir).collect()
    assert (
        len({(row.item_id, row.h) for row in rows}) == len(rows) == 30 * len(end_dates)
    )
    for row in rows:
        assert row.forecast_date == end_dates[row.item_id] + dt.timedelta(row.h)
        assert row.actual == actuals.get((row.item_id, row.forecast_date))
    verified_rows = [row for row in rows if row.actual is not None]
    assert all(row.abs_error == abs(row.median - row.actual) for row in verified_rows)
    naive_error = np.median([abs(row.naive - row.actual) for row in verified_rows])
    assert np.median([row.abs_error for row in verified_rows]) < 0.95 * naive_error
    assert 0.4 < np.mean([row.in_band for row in verified_rows]) < 0.9


def test_holdout_values_do_not_leak_into_sample_paths(spark, tiny_dir, tmp_path):
    rows = read_rows(tiny_dir, "prepared_series")
    for row in rows:
        if row["split"] != "train":
            row["target"][-30:] = [99.0] * 30
    modified_dir = write_tables(tmp_path, prepared_series=rows[::-1])
    paths = [
        collect_sorted_rows(forecasting.generate_sample_paths(spark, d))
        for d in (tiny_dir, modified_dir)
    ]
    assert paths[0] == paths[1]


def test_fit_is_independent_of_partitioning(spark, sample_dir, model):
    refit = RegressionForecaster.fit(
        read_split_series(spark, sample_dir, "train").repartition(3)
    )
    np.testing.assert_array_equal(refit.shared.weights, model.shared.weights)
    np.testing.assert_array_equal(refit.shared.covariance, model.shared.covariance)
    assert (refit.shared.dof, collect_sorted_rows(refit.effects)) == (
        model.shared.dof,
        collect_sorted_rows(model.effects),
    )


def test_missing_values_do_not_contribute_to_loss(spark, sample_dir, model):
    series = read_split_series(spark, sample_dir, "train")
    padded = series.withColumn(
        "target", expr("concat(target, array_repeat(float(NULL), 60))")
    )
    should_pad = size("target") % 30 == 0
    refit = RegressionForecaster.fit(
        series.where(~should_pad).union(padded.where(should_pad))
    )
    np.testing.assert_array_equal(refit.shared.weights, model.shared.weights)


def test_loaded_model_generates_identical_sample_paths(
    spark, tiny_dir, tmp_path, model
):
    with new_version(spark, str(tmp_path)) as version_dir:
        write_model(spark, version_dir, model, "TMAX")
    assert Path(version_dir, "config/metadata.txt").read_text() == (
        f"freq=1D\nprediction_length=30\ntarget_column=TMAX\nlags_sequence={list(DAILY_LAGS)}\n"
    )
    windows = extract_windows(read_split_series(spark, tiny_dir, "test"), "test")
    paths = load_model(spark, str(tmp_path)).sample(windows, ["item_id"])
    assert collect_sorted_rows(paths) == collect_sorted_rows(
        model.sample(windows, ["item_id"])
    )


@pytest.mark.parametrize(
    "metadata", ["freq=1D\n", "prediction_length=30\n", "freq=D\nprediction_length=7\n"]
)
def test_load_model_rejects_incomplete_or_mismatched_metadata(
    spark, tmp_path, model, metadata
):
    with new_version(spark, str(tmp_path)) as version_dir:
        write_model(spark, version_dir, model, "TMAX")
    Path(version_dir, "config/.metadata.txt.crc").unlink(missing_ok=True)
    Path(version_dir, "config/metadata.txt").write_text(metadata)
    with pytest.raises(ValueError, match="prediction_length"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        forecasting.train_forecaster,
        forecasting.backtest_forecaster,
        forecasting.generate_sample_paths,
        forecasting.forecast_next_30_days,
    ],
)
def test_empty_dataset_produces_no_forecasts(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
