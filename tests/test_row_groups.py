"""Tests that archive reads are split across tasks regardless of Parquet row group size."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from stationcast import schemas
from stationcast.queries import archive, filling, preparation
from stationcast.settings import ELEMENTS
from stationcast.sources import tables
from tests.helpers import collect_sorted_rows
from tests.test_task_sizes import stage_widths

SLICE_ROWS = 1000


def reports(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate one partition of synthetic reports for four stations, with gaps and duplicates."""
    return spark.range(0, num_rows, numPartitions=1).selectExpr(
        f"{num_rows} - id AS line_id",
        "concat('S', id % 4) AS station",
        "concat('Site ', id) AS station_name",
        "string(date'2020-01-01' + int(id div 4 % 700 * 8 div 7)) AS obs_date",
        *[f"string(id % 97) AS {element}" for element in ELEMENTS],
    )


@pytest.fixture(scope="module")
def one_group_dir(spark, tmp_path_factory) -> str:
    """Write an archive with a single row group large enough for four slices."""
    folder = tmp_path_factory.mktemp("one_group")
    reports(spark, 4 * SLICE_ROWS).write.parquet(f"{folder}/observations.parquet")
    return str(folder)


def shrink_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the slicing thresholds so that a few thousand rows count as a large row group."""
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", 2**10, raising=False)
    monkeypatch.setattr(tables, "_SLICE_ROWS", SLICE_ROWS, raising=False)


@pytest.fixture
def check_sliced(spark, one_group_dir, monkeypatch) -> Callable:
    """Return a check that a query splits the row group across four tasks with unchanged results."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    def assert_sliced(query: Callable) -> None:
        expected = sorted(map(str, query(session, one_group_dir).collect()))
        shrink_slices(monkeypatch)
        with stage_widths(session) as task_counts:
            actual = sorted(map(str, query(session, one_group_dir).collect()))
        assert actual and actual == expected
        assert max(task_counts) == 4

    return assert_sliced


def test_large_row_groups_are_sliced_and_small_files_are_read_once(
    spark, tmp_path, monkeypatch
):
    shrink_slices(monkeypatch)
    for num_rows in (3500, 1001, 40):
        reports(spark, num_rows).write.parquet(str(tmp_path), mode="append")
    df = tables.read_daily_rows(spark, str(tmp_path), schemas.OBSERVATIONS)
    partition_sizes = df.rdd.glom().map(len).collect()
    assert max(partition_sizes) <= SLICE_ROWS and len(partition_sizes) == 4 + 4 + 1
    assert collect_sorted_rows(df) == collect_sorted_rows(
        spark.read.schema(schemas.OBSERVATIONS).parquet(str(tmp_path))
    )


def test_large_file_with_small_row_groups_is_read_once(spark, tmp_path, monkeypatch):
    shrink_slices(monkeypatch)
    session = spark.newSession()
    path = f"{tmp_path}/reports"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    reports(session, 4 * SLICE_ROWS).write.option(
        "parquet.block.size", 2**12
    ).parquet(path)
    df = tables.read_daily_rows(session, path, schemas.OBSERVATIONS)
    assert (
        df.rdd.getNumPartitions() == session.read.parquet(path).rdd.getNumPartitions()
    )


def test_holdout_error_splits_large_row_group_across_tasks(check_sliced):
    check_sliced(filling.imputation_holdout_error)


def test_fill_stage_counts_splits_large_row_group_across_tasks(check_sliced):
    check_sliced(filling.fill_stage_counts)


def test_dense_calendar_splits_large_row_group_across_tasks(check_sliced):
    check_sliced(filling.dense_daily_calendar)


def test_precipitation_dataset_splits_large_row_group_across_tasks(check_sliced):
    check_sliced(preparation.prepare_precipitation_dataset)


def test_legacy_imputation_splits_large_row_group_across_tasks(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    folder = str(tmp_path)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Only the last report has a duplicate date, so the legacy rules reject its station.
    reports(session, 4 * 700 + 1).write.parquet(f"{folder}/observations.parquet")
    expected = collect_sorted_rows(
        preparation.impute_legacy_station_days(session, folder)
    )
    shrink_slices(monkeypatch)
    with stage_widths(session) as task_counts:
        actual = collect_sorted_rows(
            preparation.impute_legacy_station_days(session, folder)
        )
    assert len(actual) == 3 * 799 and actual == expected
    assert max(task_counts) == 3


def test_first_row_per_station_day_splits_large_row_group_across_tasks(check_sliced):
    check_sliced(archive.first_row_per_station_day)


def test_station_catalog_splits_large_row_group_across_tasks(check_sliced):
    check_sliced(archive.station_catalog)
