"""Queries that transform series into model inputs: features, windows and batches."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import batching, features
from stationcast.operators.windows import (
    RandomPointSampler,
    extract_windows,
    training_fields,
    with_model_fields,
)
from stationcast.queries.inputs import read_split_series
from stationcast.settings import WindowSpec
from stationcast.sources.versions import publish_table
from stationcast.storage.scratch import new_scratch_path

_SPEC = WindowSpec()
_PAST = ("past_values", "past_observed_mask")
_FUTURE = ("future_values", "future_observed_mask")
_TIME = ("past_time_features", "future_time_features")
_STATIC = ("static_categorical_features", "static_real_features")


def model_input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each training series with its mask and time features for reuse across epochs."""
    inputs = features.model_inputs(read_split_series(spark, data_dir, "train"))
    return publish_table(inputs, new_scratch_path(spark, "model-inputs"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily lag features for each day in the training split."""
    return features.build_lag_rows(read_split_series(spark, data_dir, "train"))


def multi_horizon_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled rows per forecast origin and step, with point-in-time features as of the origin."""
    return features.build_multi_horizon_rows(
        read_split_series(spark, data_dir, "train")
    )


def backtest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a backtest window from each test series' last horizon and the preceding history."""
    windows = extract_windows(read_split_series(spark, data_dir, "test"), "validation")
    fields = (*_PAST, "past_is_pad", *_TIME, *_FUTURE, *_STATIC)
    return with_model_fields(windows, _SPEC, fields).select(
        "item_id", "forecast_start", *fields
    )


def forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inference window from each test series' latest history, with future time features."""
    windows = extract_windows(read_split_series(spark, data_dir, "test"), "test")
    fields = (*_PAST, "past_is_pad", *_TIME, *_STATIC)
    return with_model_fields(windows, _SPEC, fields).select(
        "item_id", "forecast_start", *fields
    )


def sample_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random training windows over ten passes, averaging one per series per pass."""
    series = read_split_series(spark, data_dir, "train")
    windows = extract_windows(series, "train", sampler=RandomPointSampler(passes=10))
    return with_model_fields(windows, _SPEC, (*_PAST, *_FUTURE)).select(
        "pass_no", "item_id", "split_point", "forecast_start", *_PAST, *_FUTURE
    )


def training_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random windows for every batch of a full training run."""
    return batching.plan_batches(read_split_series(spark, data_dir, "train"))


def backtest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the past values and masks of all backtest windows into batches, ordered by item ID."""
    windows = extract_windows(read_split_series(spark, data_dir, "test"), "validation")
    batch_columns = {"item_ids": "item_id", "forecast_starts": "forecast_start"} | {
        name: name for name in _PAST
    }
    return batching.stack_batches(
        with_model_fields(windows, _SPEC, _PAST), batch_columns
    )


def window_field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model field's distinct shapes across backtest windows; there should be only one."""
    windows = extract_windows(read_split_series(spark, data_dir, "test"), "validation")
    fields = training_fields(_SPEC)
    return batching.field_shapes(with_model_fields(windows, _SPEC, fields), fields)
