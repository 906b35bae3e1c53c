"""Queries that fit and apply linear lag models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from stationcast.models import saved_lag_models
from stationcast.plans import train_lags
from stationcast.queries.inputs import read_all_series, read_split_series
from stationcast.sources.tables import read_table
from stationcast.storage.scratch import new_scratch_path


def saved_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the last horizon of every test series with each saved model."""
    models = read_table(spark, data_dir, "saved_models")
    forecasts = saved_lag_models.forecast_recursively(
        read_split_series(spark, data_dir, "test"), models
    )
    return forecasts.select(
        "*", posexplode("forecast").alias("step", "prediction")
    ).selectExpr(
        "model_name",
        "item_id",
        "step + 1 AS h",
        "date_add(forecast_start, step) AS forecast_date",
        "prediction",
    )


def select_model_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each station's best saved model by validation error and report its test error."""
    models = read_table(spark, data_dir, "saved_models")
    return saved_lag_models.select_on_validation(
        read_all_series(spark, data_dir), models
    )


def saved_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day-ahead loss of every saved model on every split."""
    models = read_table(spark, data_dir, "saved_models")
    return saved_lag_models.compute_one_step_loss(
        read_all_series(spark, data_dir), models
    )


def global_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge regression on the train split's daily lags; return its weights."""
    return train_lags.fit_ridge(
        read_split_series(spark, data_dir, "train"), new_scratch_path(spark, "model")
    )


def training_loss_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lag model with AdamW and save it; return the loss and weights per epoch."""
    series = read_split_series(spark, data_dir, "train")
    output_dir = new_scratch_path(spark, "training")
    return train_lags.fit_by_epochs(
        series, f"{output_dir}/model", f"{output_dir}/progress"
    )
