"""Queries that run the data preparation jobs and return their stored output."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.daily_calendar import (
    densify,
    collect_station_arrays,
    filter_by_min_history,
)
from stationcast.operators.features import with_time_features
from stationcast.operators.windows import COVARIATES
from stationcast.plans import prepare, refresh
from stationcast.plans.checked_dataset import prepare_and_check
from stationcast.plans.daily_tables import write_split_days
from stationcast.queries.inputs import kept_days, read_raw_reports, unpacked
from stationcast.settings import HORIZON, PreparationRules
from stationcast.sources.dataset import load_dataset
from stationcast.sources.tables import read_daily_table
from stationcast.sources.text_files import ALL_FILES
from stationcast.storage.scratch import new_scratch_path


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily maximum temperature dataset from the station files."""
    output_dir = new_scratch_path(spark, "dataset")
    with unpacked(spark, data_dir, "station_files") as input_dir:
        prepare.prepare_from_files(spark, input_dir, output_dir, pattern=ALL_FILES)
    return load_dataset(spark, output_dir)


def files_to_checked_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table and dataset from the files, run checks and summarize each station."""
    with unpacked(spark, data_dir, "station_files") as input_dir:
        return prepare_and_check(
            spark, input_dir, new_scratch_path(spark, "checked"), pattern=ALL_FILES
        )


def prepare_legacy_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum temperature dataset from the archive using the legacy rules."""
    return _prepare_archive(spark, data_dir, PreparationRules(legacy=True))


def prepare_precipitation_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily precipitation dataset from the archive."""
    return _prepare_archive(spark, data_dir, PreparationRules(target="prcp"))


def impute_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed daily table: all elements imputed, plus station and calendar columns."""
    raw_reports = read_daily_table(spark, data_dir, "observations")
    return prepare.write_processed_days(
        raw_reports, new_scratch_path(spark, "processed")
    )


def impute_legacy_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed daily table using the legacy rules, for comparison with legacy tables."""
    raw_reports = read_daily_table(spark, data_dir, "observations")
    rules = PreparationRules(legacy=True)
    return prepare.write_processed_days(
        raw_reports, new_scratch_path(spark, "processed"), rules
    )


def nested_split_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per station and calendar day in each of the nested splits, without imputation."""
    return write_split_days(
        read_raw_reports(spark, data_dir, "tmax"), new_scratch_path(spark, "splits")
    )


def pack_multivariate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per station with all four elements as its target, without imputation."""
    raw_reports = read_daily_table(spark, data_dir, "observations")
    return prepare.write_multivariate_series(
        raw_reports, new_scratch_path(spark, "multivariate")
    )


def dynamic_covariate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack time features with minimum temperature and precipitation, extended by the horizon."""
    covariates = ("tmin", "prcp")
    days = filter_by_min_history(kept_days(spark, data_dir, "tmax", *covariates))
    series = collect_station_arrays(densify(days), ("tmax", *covariates)).selectExpr(
        "station AS item_id",
        "start_date AS start_ts",
        "tmax AS target",
        f"CAST(array({', '.join(covariates)}) AS array<array<float>>) AS {COVARIATES}",
    )
    features = with_time_features(series, extend_by=HORIZON)
    return features.select("item_id", "start_date", "n_days", "time_features")


def refresh_updated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series table from the archive, then recompute the series updated by the feed."""
    table_dir = new_scratch_path(spark, "series")
    refresh.initialize_series_table(
        read_raw_reports(spark, data_dir, "tmax"), table_dir
    )
    refresh.refresh_series(
        read_daily_table(spark, data_dir, "daily_updates"), table_dir
    )
    return refresh.series_table(spark, table_dir).read()


def _prepare_archive(
    spark: SparkSession, data_dir: str, rules: PreparationRules
) -> DataFrame:
    output_dir = new_scratch_path(spark, "dataset")
    prepare.prepare_from_reports(
        read_daily_table(spark, data_dir, "observations"), output_dir, rules
    )
    return load_dataset(spark, output_dir)
