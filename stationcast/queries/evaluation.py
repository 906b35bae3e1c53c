"""Queries that score stored sample paths and baselines against the test split."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import baselines, sample_paths, scoring, skill
from stationcast.plans import forecast_report
from stationcast.plans.backtest import score_paths
from stationcast.queries.inputs import create_dataset_folder, read_split_series
from stationcast.sources.tables import read_table
from stationcast.storage.scratch import new_scratch_path


def score_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MASE and sMAPE for each series' median forecast and log their means."""
    return score_paths(*_read_series_and_paths(spark, data_dir))


def publish_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the forecast report: per-series chart data and scores, plus mean scores."""
    dataset_dir = create_dataset_folder(spark, data_dir)
    report_dir = new_scratch_path(spark, "report")
    forecast_report.publish_report(
        spark, dataset_dir, f"{data_dir}/forecast_paths.parquet", report_dir
    )
    return forecast_report.read_report_by_series(spark, report_dir)


def skill_against_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' CRPS skill score against the climatology of its earlier years."""
    return skill.compute_crps_skill(*_read_series_and_paths(spark, data_dir))


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and the one-standard-deviation band per item and forecast step."""
    summaries = sample_paths.summarize_paths(
        read_table(spark, data_dir, "forecast_paths")
    )
    return sample_paths.explode_steps(summaries).select(
        "item_id", "h", *sample_paths.SUMMARY_COLUMNS, "lo", "hi"
    )


def forecast_plot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test series' last two horizons, with the forecast and band for the final one."""
    return scoring.plot_table(
        scoring.join_holdouts_with_paths(
            *_read_series_and_paths(spark, data_dir), how="left"
        )
    )


def overall_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the backtest metrics into a single summary row."""
    return scoring.aggregate_scores(
        scoring.with_scores(_load_forecasts(spark, data_dir))
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and forecast band coverage per forecast step."""
    return scoring.aggregate_errors_by_step(_load_forecasts(spark, data_dir))


def error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error metrics per season."""
    return scoring.aggregate_errors_by_season(_load_forecasts(spark, data_dir))


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 series with the highest excess MAE over the naive last-value baseline."""
    return scoring.rank_worst_series(
        scoring.with_scores(_load_forecasts(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sample error percentiles per forecast step to show bias and tails."""
    return scoring.estimate_error_quantiles(*_read_series_and_paths(spark, data_dir))


def naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily, weekly and yearly seasonal naive forecasts with the actual values."""
    return baselines.seasonal_naive(read_split_series(spark, data_dir, "test"))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last-value baseline at rolling origins to show how typical the latest fold is."""
    return baselines.rolling_origin_scores(read_split_series(spark, data_dir, "test"))


def _read_series_and_paths(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_split_series(spark, data_dir, "test"), read_table(
        spark, data_dir, "forecast_paths"
    )


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.join_holdouts_with_paths(*_read_series_and_paths(spark, data_dir))
