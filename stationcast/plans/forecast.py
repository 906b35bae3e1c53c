"""Publish forecasts for the days after each series ends, and verify them against actuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, expr

from stationcast.functions.arrays import is_present, last_non_missing
from stationcast.models.regression import RegressionForecaster
from stationcast.models.store import write_model
from stationcast.operators import sample_paths, verification
from stationcast.operators.windows import extract_windows
from stationcast.plans.reports import read_report, write_report
from stationcast.settings import NUM_SAMPLE_PATHS, WindowSpec
from stationcast.sources.metadata import DEFAULT_TARGET
from stationcast.sources.versions import (
    get_current_version,
    new_version,
    read_published,
    write_parquet,
)

FORECAST_DAYS_DIR = "days"


def publish_forecast(
    series: DataFrame,
    model_folder: str,
    output_folder: str,
    spec: WindowSpec = WindowSpec(),
    target: str = DEFAULT_TARGET,
    n_paths: int = NUM_SAMPLE_PATHS,
) -> DataFrame:
    """Refit on the full history, save the model, then publish and return its forecast.

    Each series with at least one observed value gets the median and prediction interval of its
    sample paths for each forecast day, plus its last observed value as the `naive` baseline.
    """
    spark = series.sparkSession
    model = RegressionForecaster.fit(series, spec)
    with new_version(spark, model_folder) as model_version:
        write_model(spark, model_version, model, target)
        write_report(spark, model_version, training_loss=model.training_loss)
    observed_series = series.filter(exists("target", is_present))
    naive = last_non_missing("target").cast("double")
    windows = extract_windows(observed_series.withColumn("naive", naive), "test", spec)
    samples = model.sample(windows, ["item_id", "forecast_start", "naive"], n_paths)
    steps = sample_paths.explode_steps(
        sample_paths.with_path_summary(samples, spec.horizon)
    )
    forecast_date = expr("date_add(forecast_start, h - 1)").alias("forecast_date")
    value_columns = ("median", "mean", "std", "lo", "hi", "naive")
    forecasts = steps.select("item_id", "h", forecast_date, *value_columns)
    with new_version(spark, output_folder) as forecast_version:
        write_report(
            spark, forecast_version, inputs={"model": model_version}, target=target
        )
        return write_parquet(forecasts, f"{forecast_version}/{FORECAST_DAYS_DIR}")


def verify_forecast(
    feed: DataFrame, forecast_folder: str, output_folder: str
) -> DataFrame:
    """Join a published forecast with actuals from a raw feed, then write and return the result.

    No model is fitted. The report lists the verified row count, median error and prediction
    interval coverage for each step.
    """
    spark = feed.sparkSession
    forecast_version = get_current_version(spark, forecast_folder)
    target = read_report(spark, forecast_version)["target"].lower()
    days = verification.with_actual_values(
        read_published(spark, forecast_version, FORECAST_DAYS_DIR), feed, target
    )
    with new_version(spark, output_folder) as version:
        saved_days = write_parquet(days, f"{version}/{FORECAST_DAYS_DIR}")
        steps = sorted(
            verification.summarize_verification_by_step(saved_days).collect()
        )
        inputs = {"forecast": forecast_version}
        write_report(
            spark, version, inputs=inputs, steps=[step.asDict() for step in steps]
        )
    return saved_days
