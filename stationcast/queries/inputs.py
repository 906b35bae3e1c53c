"""Helpers that load the standard tables as query inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.cleaning import get_usable_reports
from stationcast.operators.daily_calendar import STATION_DAY, station_days
from stationcast.sources.dataset import save_dataset, select_split
from stationcast.sources.tables import read_daily_table, read_table, spread
from stationcast.sources.text_files import extract_files
from stationcast.storage.scratch import new_scratch_path, temporary_folder


def read_raw_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the line ID, station, date and given columns of the archived reports."""
    raw_reports = read_daily_table(spark, data_dir, "observations")
    return raw_reports.select("line_id", *STATION_DAY, *columns)


def kept_days(
    spark: SparkSession, data_dir: str, *columns: str, target: str = "tmax"
) -> DataFrame:
    """Read the given columns, deduplicated to the first report with a target value per station-day."""
    raw_reports = read_raw_reports(spark, data_dir, *(columns or [target]))
    return station_days(get_usable_reports(raw_reports, target)).drop("line_id")


def read_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared series for all splits."""
    return spread(read_table(spark, data_dir, "prepared_series"), "item_id")


def read_split_series(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the prepared series for one split."""
    return select_split(read_table(spark, data_dir, "prepared_series"), split)


def create_dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """Save the prepared series as a dataset in a new scratch directory and return its path."""
    dataset_dir = new_scratch_path(spark, "dataset")
    save_dataset(read_table(spark, data_dir, "prepared_series"), dataset_dir)
    return dataset_dir


@contextmanager
def unpacked(spark: SparkSession, data_dir: str, archive: str) -> Iterator[str]:
    """Extract an archive table's files to a temporary directory and yield its path."""
    with temporary_folder(spark, archive) as temp_dir:
        extract_files(read_table(spark, data_dir, archive), temp_dir)
        yield temp_dir
