"""Backtest a saved model by forecasting and scoring the last horizon of every test series."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, col, count

from stationcast.models.regression import RegressionForecaster
from stationcast.operators import sample_paths, scoring
from stationcast.operators.windows import extract_windows
from stationcast.plans.reports import log, write_report
from stationcast.plans.train import load_model_to_score
from stationcast.settings import HORIZON, NUM_SAMPLE_PATHS
from stationcast.sources.dataset import load_split
from stationcast.sources.versions import (
    get_current_version,
    new_version,
    publish_table,
    write_parquet,
)
from stationcast.storage.scratch import checkpointed

SCORES_DIR = "scores"
PLOT_TABLE_DIR = "plot_table"


def backtest(
    spark: SparkSession,
    model_folder: str,
    dataset_folder: str,
    output_folder: str,
    n_paths: int = NUM_SAMPLE_PATHS,
) -> DataFrame:
    """Score the median of the model's sample paths per test series; write and return the scores.

    Also writes a plot table and a report of the mean scores. Sample paths are summarized in the
    task that generates them and are never shuffled or persisted. Raises ValueError if the model
    was trained on the test holdout.
    """
    inputs = {
        "model": get_current_version(spark, model_folder),
        "dataset": get_current_version(spark, dataset_folder),
    }
    model = load_model_to_score(spark, inputs["model"], "test")
    series = scoring.with_holdout(
        load_split(spark, inputs["dataset"], "test"), model.spec.horizon
    )
    windows = extract_windows(series, "validation", model.spec)
    samples = model.sample(
        windows, ["item_id", *scoring.HOLDOUT_COLUMNS, "n_days"], n_paths
    )
    forecasts = checkpointed(
        sample_paths.with_path_summary(samples, model.spec.horizon)
    )
    scores = scoring.with_scores(forecasts).select(
        "item_id",
        "n_days",
        "forecast_start",
        col("median").alias("median_forecast"),
        "mae",
        "smape",
        "mase_scale",
        "mase",
        "naive_mae",
    )
    observation = Observation()
    means = [
        avg(name).alias(f"mean_{name}")
        for name in ("mase", "smape", "mae", "naive_mae")
    ]
    scores = scores.observe(observation, count("*").alias("series"), *means)
    with new_version(spark, output_folder) as version:
        saved_scores = write_parquet(scores, f"{version}/{SCORES_DIR}")
        scoring.plot_table(forecasts).write.parquet(f"{version}/{PLOT_TABLE_DIR}")
        write_report(spark, version, inputs=inputs, **observation.get)
    return saved_scores


def score_paths(
    series: DataFrame, paths: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Score the median of external sample paths for each series, and log the mean scores."""
    scores = scoring.with_scores(
        scoring.join_holdouts_with_paths(series, paths, horizon)
    )
    scores = checkpointed(scores.select(*scoring.SCORE_COLUMNS))
    log.info(
        "mean MASE %s, mean sMAPE %s", *scores.agg(avg("mase"), avg("smape")).first()
    )
    return scores


def write_sample_paths(
    model: RegressionForecaster,
    series: DataFrame,
    output_folder: str,
    n_paths: int = NUM_SAMPLE_PATHS,
) -> DataFrame:
    """Write and return sample paths for the last horizon of every series with prior history."""
    windows = extract_windows(series, "validation", model.spec).filter(
        "split_point > 0"
    )
    samples = model.sample(windows, ["item_id", "forecast_start"], n_paths)
    return publish_table(sample_paths.explode_paths(samples), output_folder)
