"""Compare lag models with reference fits on the full design matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stationcast.models import saved_lag_models
from stationcast.plans import train_lags
from stationcast.queries import lag_models, lag_models_sql
from stationcast.queries.inputs import read_split_series
from stationcast.settings import DAILY_LAGS
from stationcast.sources.metadata import read_metadata
from stationcast.sources.versions import get_current_version, read_published
from tests.brute_force import build_lag_examples
from tests.helpers import assert_same_table, read_series, run_sql


def test_ridge_regression_minimizes_objective(spark, data_dir):
    features, labels = build_lag_examples(read_series(data_dir, "train"))
    n_rows, n_lags = features.shape
    design = np.block(
        [[np.ones((n_rows, 1)), features], [np.zeros((n_lags, 1)), np.eye(n_lags)]]
    )
    design[n_rows:] *= np.sqrt(0.1 * n_rows)
    expected_weights, (rss,), *_ = np.linalg.lstsq(
        design, np.r_[labels, np.zeros(n_lags)]
    )

    fitted = lag_models.global_lag_regression(spark, data_dir).toPandas()
    assert list(fitted.lag_days) == [0, *DAILY_LAGS] and set(fitted.n_examples) == {
        n_rows
    }
    np.testing.assert_allclose(fitted.weight, expected_weights, atol=1e-9)
    np.testing.assert_allclose(fitted.objective, rss / n_rows)


def test_each_epoch_matches_reference_adamw_step(spark, data_dir):
    features, labels = build_lag_examples(read_series(data_dir, "train"))
    rows = lag_models.training_loss_by_epoch(spark, data_dir).collect()
    assert [row.epoch for row in rows] == list(range(40))
    w = m = v = np.zeros(len(DAILY_LAGS))
    for step, row in enumerate(rows, start=1):
        errors = features @ w - labels
        g = 2 * errors @ features / len(labels)
        m, v = 0.9 * m + 0.1 * g, 0.95 * v + 0.05 * g**2
        update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.95**step)) + 1e-8)
        w = w * (1 - 0.0006 * 0.1) - 0.0006 * update
        assert row.mean_loss == pytest.approx(np.mean(errors**2))
        np.testing.assert_allclose(row.weights, w, atol=1e-12)


def test_training_resumes_from_last_checkpoint(spark, tiny_dir, tmp_path):
    series = read_split_series(spark, tiny_dir, "train")
    model_dir = f"{tmp_path}/model"
    uninterrupted = train_lags.fit_by_epochs(
        series, model_dir, f"{tmp_path}/unbroken", epochs=6
    )
    train_lags.fit_by_epochs(series, model_dir, f"{tmp_path}/stopped", epochs=4)
    (tmp_path / "stopped" / "v000005").mkdir()
    resumed = train_lags.fit_by_epochs(
        series, model_dir, f"{tmp_path}/stopped", epochs=6
    )
    assert_same_table(resumed.toArrow(), uninterrupted.toArrow())
    assert get_current_version(spark, f"{tmp_path}/stopped").endswith("v000007")
    with pytest.raises(ValueError, match="another run"):
        train_lags.fit_by_epochs(series, model_dir, f"{tmp_path}/stopped", lags=[1, 2])


def test_training_restarts_when_input_values_change(spark, tiny_dir, tmp_path):
    series = read_split_series(spark, tiny_dir, "train")
    doubled = series.withColumn(
        "target", expr("transform(target, value -> value * 2F)")
    )
    folders = (f"{tmp_path}/model", f"{tmp_path}/progress")
    before, after = (
        train_lags.fit_by_epochs(s, *folders, 2).first() for s in (series, doubled)
    )
    assert after.mean_loss == pytest.approx(4 * before.mean_loss)


def test_trained_model_can_be_loaded_and_applied(spark, tiny_dir, tmp_path):
    series = read_split_series(spark, tiny_dir, "train")
    model_dir = f"{tmp_path}/model"
    longer_run = train_lags.fit_by_epochs(
        series, model_dir, f"{tmp_path}/a", epochs=4, lags=[1, 7]
    )
    train_lags.fit_by_epochs(series, model_dir, f"{tmp_path}/b", epochs=3, lags=[1, 7])
    loss = saved_lag_models.compute_one_step_loss(
        series, read_published(spark, model_dir, "model")
    ).first()
    assert loss.mse == pytest.approx(longer_run.collect()[3].mean_loss)
    assert read_metadata(
        spark, f"{get_current_version(spark, model_dir)}/config"
    ).lags_sequence == [1, 7]


def test_saved_ridge_model_applies_intercept(spark, tiny_dir, tmp_path):
    series = read_split_series(spark, tiny_dir, "train")
    fitted = train_lags.fit_ridge(series, str(tmp_path), lags=[1], penalty=0).collect()
    saved_model = read_published(spark, str(tmp_path), "model")
    loss = saved_lag_models.compute_one_step_loss(series, saved_model).first()
    assert loss.mse == pytest.approx(fitted[0].objective)
    first, second, *_ = (
        saved_lag_models.forecast_recursively(series, saved_model).first().forecast
    )
    assert second == pytest.approx(fitted[0].weight + fitted[1].weight * first)


@pytest.mark.parametrize("name", ["saved_model_loss", "select_model_on_validation"])
def test_all_models_are_applied_across_multiple_passes(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(saved_lag_models, "MODELS_PER_PASS", 3)
    result = getattr(lag_models, name)(spark, awkward_dir).toArrow()
    assert_same_table(
        result, run_sql(getattr(lag_models_sql, name.upper()), awkward_dir)
    )


def test_empty_dataset_produces_no_model(spark, empty_dir):
    assert lag_models.global_lag_regression(spark, empty_dir).isEmpty()
    assert lag_models.training_loss_by_epoch(spark, empty_dir).isEmpty()
