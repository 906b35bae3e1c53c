"""Test that calendar-filling tasks are sized by calendar days rather than observed days."""

import pytest
from pyspark.sql import SparkSession

from stationcast.operators import daily_calendar
from stationcast.queries import preparation
from stationcast.settings import ELEMENTS
from tests.helpers import collect_sorted_rows

STATIONS, OBSERVED, STEP = 12, 365, 3
CALENDAR_DAYS = STATIONS * ((OBSERVED - 1) * STEP + 1)


@pytest.fixture(scope="module")
def sparse_dir(spark, tmp_path_factory) -> str:
    """Write synthetic reports for every third day, plus one station with too few reports."""
    data_dir = tmp_path_factory.mktemp("sparse")
    reports = spark.range(0, STATIONS * OBSERVED + 10, numPartitions=1).selectExpr(
        "id AS line_id",
        f"concat('S', id div {OBSERVED}) AS station",
        f"string(date'2020-01-01' + int(id % {OBSERVED} * {STEP})) AS obs_date",
        *[f"double(id) AS {name}" for name in ("latitude", "longitude", "elevation")],
        *[f"string(id % 97) AS {element}" for element in ELEMENTS],
    )
    reports.write.parquet(f"{data_dir}/observations.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def crowded(spark) -> SparkSession:
    """Create a session with a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_precipitation_task_count_scales_with_calendar_days(
    crowded, sparse_dir, monkeypatch
):
    single_task_df = preparation.prepare_precipitation_dataset(crowded, sparse_dir)
    days_per_task = CALENDAR_DAYS // 6
    monkeypatch.setattr(
        daily_calendar, "_CALENDAR_DAYS_PER_TASK", days_per_task, raising=False
    )
    series_df = preparation.prepare_precipitation_dataset(crowded, sparse_dir)
    assert (
        len(single_task_df.inputFiles()) == 3 and len(series_df.inputFiles()) >= 3 * 3
    )
    assert (
        collect_sorted_rows(series_df) == collect_sorted_rows(single_task_df)
        and series_df.count() == 3 * STATIONS
    )


def test_legacy_imputation_task_count_scales_with_calendar_days(
    crowded, sparse_dir, monkeypatch
):
    single_task_df = preparation.impute_legacy_station_days(crowded, sparse_dir)
    days_per_task = CALENDAR_DAYS // 6
    monkeypatch.setattr(
        daily_calendar, "_CALENDAR_DAYS_PER_TASK", days_per_task, raising=False
    )
    daily_df = preparation.impute_legacy_station_days(crowded, sparse_dir)
    assert len(single_task_df.inputFiles()) == 1 and len(daily_df.inputFiles()) >= 3
    assert (
        collect_sorted_rows(daily_df) == collect_sorted_rows(single_task_df)
        and daily_df.count() == CALENDAR_DAYS
    )
