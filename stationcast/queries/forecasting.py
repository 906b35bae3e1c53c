"""Queries that train, backtest and run the probabilistic forecasters."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.models.regression import RegressionForecaster
from stationcast.models.student_t import fit_changes
from stationcast.operators.baselines import replay_history
from stationcast.operators.inference import ModelFunction, forecast_with_model
from stationcast.operators.sample_paths import explode_paths
from stationcast.operators.windows import extract_windows
from stationcast.plans import backtest, end_to_end, forecast, prepare, train
from stationcast.queries.inputs import (
    create_dataset_folder,
    read_split_series,
    unpacked,
)
from stationcast.sources.dataset import load_split
from stationcast.sources.tables import read_daily_table
from stationcast.sources.text_files import ALL_FILES
from stationcast.storage.scratch import new_scratch_path


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forecaster; return the saved model's validation predictions."""
    dataset_dir = create_dataset_folder(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    train.train(spark, dataset_dir, model_dir)
    return train.validate(spark, model_dir, dataset_dir)


def backtest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forecaster; return the saved model's scores on every test series."""
    dataset_dir = create_dataset_folder(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    train.train(spark, dataset_dir, model_dir)
    return backtest.backtest(
        spark, model_dir, dataset_dir, new_scratch_path(spark, "backtest")
    ).drop("n_days")


def files_to_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, audit, train and backtest from the station files; return each station's scores."""
    with unpacked(spark, data_dir, "station_files") as input_dir:
        scores = end_to_end.run_pipeline(
            spark, input_dir, new_scratch_path(spark, "run"), pattern=ALL_FILES
        )
    metric_columns = ("mase_scale", "naive_mae", "mae", "mase", "smape")
    return scores.select(
        "item_id", "n_days", "nan_count", "forecast_start", *metric_columns
    )


def generate_sample_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forecaster on the train split; write and return sample paths for every test series."""
    model = RegressionForecaster.fit(read_split_series(spark, data_dir, "train"))
    test_series = read_split_series(spark, data_dir, "test")
    return backtest.write_sample_paths(
        model, test_series, new_scratch_path(spark, "paths")
    )


def forecast_next_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the full history; forecast the median and prediction interval past each series' end."""
    series = read_split_series(spark, data_dir, "test")
    output_dir = new_scratch_path(spark, "forecast")
    return forecast.publish_forecast(
        series, f"{output_dir}/model", f"{output_dir}/forecast"
    ).drop("naive")


def verify_forecasts_against_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a forecast from the archive and compare it with later actuals from the feed."""
    output_dir = new_scratch_path(spark, "verification")
    raw_reports = read_daily_table(spark, data_dir, "observations")
    prepare.prepare_from_reports(raw_reports, f"{output_dir}/dataset")
    series = load_split(spark, f"{output_dir}/dataset", "test")
    forecast.publish_forecast(series, f"{output_dir}/model", f"{output_dir}/forecast")
    feed = read_daily_table(spark, data_dir, "daily_updates")
    verified = forecast.verify_forecast(
        feed, f"{output_dir}/forecast", f"{output_dir}/verified"
    )
    return verified.drop("mean", "lo", "hi")


def score_user_model(
    spark: SparkSession, data_dir: str, model: ModelFunction = replay_history
) -> DataFrame:
    """Run a model function on every backtest window and return its exploded sample paths."""
    windows = extract_windows(read_split_series(spark, data_dir, "test"), "validation")
    return explode_paths(forecast_with_model(windows, model))


def fit_error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Student-t distribution to the train split's value changes at each forecast step."""
    return fit_changes(read_split_series(spark, data_dir, "train"))
