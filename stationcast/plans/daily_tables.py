"""Write intermediate daily tables without running the full preparation."""

from pyspark.sql import DataFrame

from stationcast.operators import cleaning, stations
from stationcast.operators.daily_calendar import STATION_DAY, station_days
from stationcast.operators.splits import split_days
from stationcast.plans.prepare import REJECTED_STATIONS_DIR, QUARANTINE_DIR
from stationcast.settings import HORIZON, PreparationRules
from stationcast.sources.versions import new_version, write_parquet

CLEAN_REPORTS_DIR = "reports"
SPLIT_DAYS_DIR = "days"


def write_clean_reports(raw: DataFrame, output_folder: str) -> DataFrame:
    """Write and return reports in the clean schema, quarantining those without a valid date."""
    clean = cleaning.to_clean_schema(cleaning.parse_reports(raw, "obs_date"), "line_id")
    with new_version(raw.sparkSession, output_folder) as version:
        cleaning.get_invalid_date_reports(raw).write.parquet(
            f"{version}/{QUARANTINE_DIR}"
        )
        return write_parquet(clean, f"{version}/{CLEAN_REPORTS_DIR}")


def write_split_days(
    raw: DataFrame, output_folder: str, target: str = "tmax", horizon: int = HORIZON
) -> DataFrame:
    """Write and return each station's unimputed calendar by split, for row-based models.

    Stations with too few days to split are written to a separate table with their day counts.
    """
    rules = PreparationRules(target, horizon, min_history=0)
    reports = cleaning.get_usable_reports(
        raw.select("line_id", *STATION_DAY, target), target
    )
    rejected = stations.rejected(stations.screen_raw_reports(raw, rules))
    too_short = rejected.select("station", "calendar_days", "status")
    days = split_days(station_days(reports), horizon)
    days = days.select("station", "split", "obs_date", "t", target, "is_new")
    with new_version(raw.sparkSession, output_folder) as version:
        too_short.write.parquet(f"{version}/{REJECTED_STATIONS_DIR}")
        return write_parquet(
            days, f"{version}/{SPLIT_DAYS_DIR}", partition_by=("split",)
        )
