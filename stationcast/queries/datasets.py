"""Queries that load, audit and describe a stored dataset."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import audit
from stationcast.operators.packing import to_forecast_records, explode_series
from stationcast.plans.audit import audit_dataset
from stationcast.queries.inputs import read_all_series, create_dataset_folder
from stationcast.settings import HORIZON
from stationcast.sources.dataset import load_split
from stationcast.sources.tables import read_table
from stationcast.storage.scratch import new_scratch_path


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values and affected series in each split."""
    return audit_dataset(
        spark, create_dataset_folder(spark, data_dir), new_scratch_path(spark, "audit")
    )


def missing_value_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each series that has any."""
    series = read_table(spark, data_dir, "prepared_series")
    return audit.missing_details(audit.count_missing(series))


def load_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored test split as forecaster input records."""
    return to_forecast_records(
        load_split(spark, create_dataset_folder(spark, data_dir), "test")
    )


def unpack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every series into one row per date."""
    return explode_series(read_all_series(spark, data_dir), "item_id", "split")


def validate_series_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose shape or category is invalid for the model, with the reason."""
    return audit.record_problems(read_table(spark, data_dir, "prepared_series"))


def check_split_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each item's splits are nested prefixes that differ in length by one horizon."""
    return audit.nesting_report(read_table(spark, data_dir, "prepared_series"), HORIZON)


def split_overview_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each item's splits into one row per date for plotting."""
    return audit.overview_points(read_all_series(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-split size statistics that model settings depend on."""
    return audit.summarize_splits(read_table(spark, data_dir, "prepared_series"))
