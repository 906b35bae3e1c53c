"""Evaluate sample paths from any forecaster and publish scores, mean scores and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, avg, lit, when

from stationcast.functions.arrays import collect_sorted
from stationcast.operators import scoring
from stationcast.plans.backtest import PLOT_TABLE_DIR, SCORES_DIR
from stationcast.plans.reports import read_report, write_report
from stationcast.plans.train import get_window_spec
from stationcast.schemas import FORECAST_PATHS
from stationcast.sources.dataset import load_dataset_metadata, load_split
from stationcast.sources.versions import (
    get_current_version,
    new_version,
    read_published,
    write_parquet,
)
from stationcast.storage.scratch import checkpointed

_MEAN_SCORE_COLUMNS = ("mean_mase", "mean_smape")


def publish_report(
    spark: SparkSession, dataset_folder: str, paths_folder: str, report_folder: str
) -> dict:
    """Score Parquet sample paths on the test split and publish a new version of the evaluation.

    Every series longer than the horizon gets scores and chart rows, with nulls if it has no paths.
    Returns the report, whose means include only series with both MASE and sMAPE.
    """
    dataset = get_current_version(spark, dataset_folder)
    horizon = get_window_spec(load_dataset_metadata(spark, dataset)).horizon
    series = load_split(spark, dataset, "test")
    paths = spark.read.schema(FORECAST_PATHS).parquet(paths_folder)
    forecasts = checkpointed(
        scoring.join_holdouts_with_paths(series, paths, horizon, "left")
    )
    scores = (
        scoring.with_scores(forecasts)
        .select(*scoring.SCORE_COLUMNS)
        .fillna({"n_paths": 0})
    )
    with new_version(spark, report_folder) as version:
        scored = write_parquet(scores, f"{version}/{SCORES_DIR}").dropna(
            subset=["mase", "smape"]
        )
        scoring.plot_table(forecasts).write.parquet(f"{version}/{PLOT_TABLE_DIR}")
        count, *means = scored.agg(F.count("*"), avg("mase"), avg("smape")).first()
        inputs = {"dataset": dataset, "paths": paths_folder}
        return write_report(
            spark,
            version,
            inputs=inputs,
            series=count,
            **dict(zip(_MEAN_SCORE_COLUMNS, means)),
        )


def read_report_by_series(spark: SparkSession, report_folder: str) -> DataFrame:
    """Read an evaluation as one row per series, with chart arrays, scores and overall means."""
    version = get_current_version(spark, report_folder)
    report = read_report(spark, version)
    band_columns = ("median", "lo", "hi")
    arrays = collect_sorted(
        "obs_date", actual="actual", **{name: name for name in band_columns}
    )
    has_forecast = F.count("median") > 0
    charts = (
        read_published(spark, version, PLOT_TABLE_DIR)
        .groupBy("item_id")
        .agg(
            F.min("obs_date").alias("chart_start"),
            arrays["actual"].alias("actual"),
            *[
                when(has_forecast, array_compact(arrays[name])).alias(name)
                for name in band_columns
            ],
        )
    )
    means = [
        lit(report[name]).cast("double").alias(name) for name in _MEAN_SCORE_COLUMNS
    ]
    return charts.join(read_published(spark, version, SCORES_DIR), "item_id").select(
        "item_id",
        "n_paths",
        "chart_start",
        "actual",
        *band_columns,
        "mase",
        "smape",
        *means,
    )
