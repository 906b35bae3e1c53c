"""Train the forecaster on a stored dataset and validate the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, expr, posexplode

from stationcast.functions.arrays import nan_to_null
from stationcast.models.regression import RegressionForecaster
from stationcast.models.store import load_model, write_model
from stationcast.operators.windows import extract_windows
from stationcast.plans.reports import read_report, write_report
from stationcast.settings import HORIZON, SPLITS, WindowSpec
from stationcast.sources.dataset import load_dataset_metadata, load_dataset, load_split
from stationcast.sources.metadata import RunMetadata
from stationcast.sources.versions import get_current_version, new_version


def get_window_spec(metadata: RunMetadata) -> WindowSpec:
    """Return the default window spec for the dataset's forecast horizon."""
    return WindowSpec.for_horizon(metadata.prediction_length or HORIZON)


def count_series_by_split(spark: SparkSession, dataset_folder: str) -> dict[str, int]:
    """Count the series in each split of a dataset."""
    counts = dict(
        load_dataset(spark, dataset_folder).groupBy("split").count().collect()
    )
    return {split: counts.get(split, 0) for split in SPLITS}


def train(
    spark: SparkSession,
    dataset_folder: str,
    model_folder: str,
    split: str = "train",
    spec: WindowSpec | None = None,
) -> dict:
    """Fit the forecaster on one split, publish a new model version and return the report.

    If no spec is given, uses the horizon that the dataset was split for.
    """
    dataset = get_current_version(spark, dataset_folder)
    metadata = load_dataset_metadata(spark, dataset)
    model = RegressionForecaster.fit(
        load_split(spark, dataset, split), spec or get_window_spec(metadata)
    )
    with new_version(spark, model_folder) as version:
        write_model(spark, version, model, metadata.target_column)
        return write_report(
            spark,
            version,
            inputs={"dataset": dataset, "split": split},
            series=count_series_by_split(spark, dataset),
            training_loss=model.training_loss,
        )


def load_model_to_score(
    spark: SparkSession, model_folder: str, split: str
) -> RegressionForecaster:
    """Load the saved model, raising ValueError if it may have trained on the split's holdout."""
    training_split = read_report(spark, model_folder).get("inputs", {}).get("split")
    if training_split not in SPLITS[: SPLITS.index(split)]:
        raise ValueError(
            f"the model in {model_folder} was fitted on {training_split or 'all days'},"
            f" so it has seen the days that {split} holds out"
        )
    return load_model(spark, model_folder)


def validate(spark: SparkSession, model_folder: str, dataset_folder: str) -> DataFrame:
    """Return predictions, spreads and actuals for the last horizon of each validation series."""
    model = load_model_to_score(spark, model_folder, "validation")
    windows = extract_windows(
        load_split(spark, dataset_folder, "validation"), "validation", model.spec
    )
    windows_with_history = windows.filter("split_point > 0")
    predictions = model.predict(
        windows_with_history, ["item_id", "forecast_start", "future"]
    )
    return predictions.select("*", posexplode("future").alias("step", "actual")).select(
        "item_id",
        expr("step + 1").alias("h"),
        date_add("forecast_start", "step").alias("forecast_date"),
        nan_to_null("actual").cast("double").alias("actual"),
        expr("double(prediction[step])").alias("prediction"),
        expr("double(spread[step])").alias("spread"),
    )
