"""Tests that processed days are shuffled once and duplicate reports do not cause task skew."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from stationcast.operators import daily_calendar, stations
from stationcast.plans import prepare
from stationcast.settings import (
    ELEMENTS,
    LOCATION_COLUMNS,
    STATION_ATTRIBUTES,
    PreparationRules,
)
from stationcast.sources.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.work import counted_work

ORDER_COLUMNS = ("line_id",)
STATIONS, DAYS = 10, 400


def reports(
    spark: SparkSession, num_rows: int, station_expr: str, day_expr: str
) -> DataFrame:
    """Generate synthetic reports, deriving station and day offset from SQL expressions on `id`."""
    return spark.range(0, num_rows, numPartitions=2).selectExpr(
        f"{num_rows} - id AS line_id",
        f"string({station_expr}) AS station",
        f"string(date'2020-01-01' + int({day_expr})) AS obs_date",
        "concat('Site ', id) AS station_name",
        *[f"double(id) AS {name}" for name in LOCATION_COLUMNS],
        *[f"string(id % 97) AS {element}" for element in ELEMENTS],
    )


@pytest.fixture
def regular(spark) -> DataFrame:
    return reports(spark, STATIONS * DAYS, f"id div {DAYS}", f"id % {DAYS}")


def test_processed_days_are_shuffled_once(spark, regular, tmp_path):
    original_conf = spark.conf.getAll
    with counted_work(spark) as metrics:
        processed_df = prepare.write_processed_days(regular, str(tmp_path))
    assert processed_df.count() == STATIONS * DAYS
    assert STATIONS * DAYS <= metrics["shuffled"] < 1.1 * STATIONS * DAYS
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_resenders", [1, 1000])
def test_skewed_stations_are_deduplicated_before_station_shuffle(
    spark, regular, monkeypatch, max_resenders
):
    monkeypatch.setattr(stations, "_MAX_RESENDERS", max_resenders)
    station_expr = "array('calendar', 'one day', 'no date', NULL)[id % 4]"
    day_expr = f"array(id div 4 % {DAYS}, 0, NULL, id % 7)[id % 4]"
    raw_df = regular.union(reports(spark, 40_000, station_expr, day_expr))
    with counted_work(spark) as metrics:
        deduplicated_rows = stations.deduplicate_with_counts(
            raw_df, "tmax", ORDER_COLUMNS, by_station=True
        ).collect()
    assert len(deduplicated_rows) == STATIONS * DAYS + DAYS + 1 + 1 + 7
    assert sum(row.raw_rows for row in deduplicated_rows) == raw_df.count()
    assert metrics["shuffled"] < 2.2 * len(deduplicated_rows)


def test_deduplication_partition_count_scales_with_calendar_days(spark, monkeypatch):
    monkeypatch.setattr(daily_calendar, "_CALENDAR_DAYS_PER_TASK", 1000)
    num_stations = spark.sparkContext.defaultParallelism + 5
    sparse_df = reports(spark, 2 * num_stations, "id div 2", "id % 2 * 999")
    deduplicated_df = stations.deduplicate_with_counts(
        sparse_df, "tmax", ORDER_COLUMNS, by_station=True
    )
    assert deduplicated_df.rdd.getNumPartitions() == num_stations


@pytest.mark.parametrize(("spare", "max_resenders"), [(10**6, 1000), (0, 1000), (0, 0)])
def test_station_partitioning_preserves_deduplication_results_on_edge_cases(
    spark, awkward_dir, monkeypatch, spare, max_resenders
):
    monkeypatch.setattr(stations, "_SPARE_REPORTS", spare)
    monkeypatch.setattr(stations, "_MAX_RESENDERS", max_resenders)
    raw_df = read_table(spark, awkward_dir, "observations")
    raw_df = raw_df.select(
        "line_id", "station", "obs_date", *STATION_ATTRIBUTES, *ELEMENTS
    )
    missing_station_df = reports(
        spark, 30, "if(id % 2 = 0, NULL, '')", "nullif(id % 5, 0)"
    )
    raw_df = raw_df.union(raw_df.filter("line_id % 3 = 0")).union(missing_station_df)
    actual_df, expected_df = (
        stations.deduplicate_with_counts(raw_df, "tmax", ORDER_COLUMNS, by_station)
        for by_station in (True, False)
    )
    has_date = isnotnull("obs_date")
    assert str(collect_sorted_rows(actual_df.filter(has_date))) == str(
        collect_sorted_rows(expected_df.filter(has_date))
    )
    screened_dfs = [
        stations.screen_deduplicated_days(df, PreparationRules())
        for df in (actual_df, expected_df)
    ]
    assert str(collect_sorted_rows(screened_dfs[0])) == str(
        collect_sorted_rows(screened_dfs[1])
    )


def test_write_processed_days_raises_on_empty_archive(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="no station qualifies"):
        prepare.write_processed_days(
            read_table(spark, empty_dir, "observations"), str(tmp_path)
        )
