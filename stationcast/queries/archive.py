"""Queries that clean, profile and screen the archive of raw reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stationcast.operators import cleaning, coverage, stations
from stationcast.operators.daily_calendar import STATION_DAY, station_days
from stationcast.plans import refresh
from stationcast.plans.daily_tables import write_clean_reports
from stationcast.queries.inputs import read_raw_reports
from stationcast.settings import (
    ELEMENTS,
    HORIZON,
    STATION_ATTRIBUTES,
    TEMPERATURES,
    PreparationRules,
)
from stationcast.sources.tables import read_daily_table
from stationcast.sources.versions import publish_table
from stationcast.storage.scratch import new_scratch_path


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast reports with a valid date to the clean schema, then write and return them."""
    raw_df = read_daily_table(spark, data_dir, "observations")
    return write_clean_reports(raw_df, new_scratch_path(spark, "clean"))


def quarantine_bad_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the fields that cleaning would reject or drop so they can be fixed upstream."""
    invalid_fields = cleaning.find_invalid_fields(
        read_raw_reports(spark, data_dir, *ELEMENTS), "line_id"
    )
    return publish_table(invalid_fields, new_scratch_path(spark, "quarantine"))


def element_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting coverage per station, element and year."""
    return coverage.coverage_by_year(read_raw_reports(spark, data_dir, *ELEMENTS))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of each station's raw temperatures."""
    reports = cleaning.get_valid_reports(
        read_raw_reports(spark, data_dir, *TEMPERATURES)
    )
    return coverage.estimate_fences(reports)


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station and station-day counts per element and year to size a preparation run."""
    reports = cleaning.get_valid_reports(read_raw_reports(spark, data_dir, *ELEMENTS))
    return coverage.estimate_network_coverage(reports)


def first_row_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first usable report per station-day, with a row count and conflict flag."""
    reports = cleaning.get_usable_reports(read_raw_reports(spark, data_dir, *ELEMENTS))
    days = station_days(
        reports, copies=count("*"), tmax_conflict=F.min("tmax") != F.max("tmax")
    )
    return days.select(*STATION_DAY, "line_id", *ELEMENTS, "copies", "tmax_conflict")


def screen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's screening status under the default and legacy preparation rules."""
    screened = stations.screen_raw_reports(
        read_raw_reports(spark, data_dir, "tmax")
    ).filter("station IS NOT NULL")
    legacy_status = stations.station_status(PreparationRules(legacy=True)).alias(
        "status_as_coded"
    )
    return screened.select(
        "station", "raw_rows", "usable_rows", "usable_days", "status", legacy_status
    )


def preparation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stations that remain after each preparation stage."""
    return stations.count_by_stage(
        stations.screen_raw_reports(read_raw_reports(spark, data_dir, "tmax")), HORIZON
    )


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, date range, name and location of each station with enough history."""
    screened = stations.screen_raw_reports(
        read_raw_reports(spark, data_dir, "tmax", *STATION_ATTRIBUTES)
    )
    date_range_exprs = (
        "first_date",
        "last_date",
        "int(usable_days) AS observed_days",
        "calendar_days",
    )
    return stations.catalog(screened).selectExpr(
        "station", "category", *STATION_ATTRIBUTES, *date_range_exprs
    )


def upsert_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily feed into the archive and return the stored station-days."""
    archive_dir = new_scratch_path(spark, "archive")
    refresh.store_archive(read_raw_reports(spark, data_dir, *ELEMENTS), archive_dir)
    refresh.merge_updates(
        read_daily_table(spark, data_dir, "daily_updates"), archive_dir
    )
    return refresh.day_table(spark, archive_dir).read().drop("issued_at")
