"""Test that tasks reading daily reports are sized by row count, regardless of compression ratio."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from stationcast.queries import archive, filling
from stationcast.queries.inputs import read_raw_reports
from tests.helpers import collect_sorted_rows
from tests.test_task_sizes import stage_widths

STATIONS, DAYS, COPIES = 10, 400, 625
REPORTS = STATIONS * DAYS * COPIES


def write_archive(spark: SparkSession, folder: Path, rows_per_group: int) -> str:
    """Write synthetic duplicate reports that compress to millions of rows per megabyte."""
    reports = spark.range(0, REPORTS, numPartitions=1).selectExpr(
        "id AS line_id",
        f"concat('S', id div {DAYS * COPIES}) AS station",
        f"string(date'2020-01-01' + int(id div {COPIES} % {DAYS})) AS obs_date",
        "string(pmod(hash(id), 4)) AS prcp",
        "'150' AS tmax",
    )
    write_options = {
        "parquet.writer.version": "v2",
        "parquet.block.row.count.limit": rows_per_group,
    }
    reports.write.options(**write_options).parquet(f"{folder}/observations.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def small_groups_dir(spark, tmp_path_factory) -> str:
    """Write one small file with many row groups to a directory whose name needs URI escaping."""
    return write_archive(spark, tmp_path_factory.mktemp("small groups"), REPORTS // 25)


@pytest.fixture(scope="module")
def one_group_dir(spark, tmp_path_factory) -> str:
    """Write one small file with a single row group."""
    return write_archive(spark, tmp_path_factory.mktemp("one_group"), REPORTS)


@pytest.fixture(scope="module")
def crowded(spark) -> SparkSession:
    """Create a session with minimal parallelism and AQE partition coalescing effectively disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    return session


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_fill_stage_counts_partitions_scale_with_row_count(crowded, small_groups_dir):
    counts = filling.fill_stage_counts(crowded, small_groups_dir)
    assert len(count_rows_per_task(counts)) >= 3
    assert (
        collect_sorted_rows(counts, "calendar_days", "observed_days")
        == [(DAYS, DAYS)] * STATIONS
    )


def test_read_tolerates_empty_file_without_parquet_footer(spark, tmp_path):
    spark.range(5).toDF("line_id").write.parquet(f"{tmp_path}/observations.parquet")
    (tmp_path / "observations.parquet" / "empty.parquet").touch()
    assert read_raw_reports(spark, str(tmp_path)).count() == 5


def test_dense_calendar_scan_tasks_scale_with_row_count(crowded, small_groups_dir):
    assert (
        max(count_rows_per_task(read_raw_reports(crowded, small_groups_dir)))
        <= 1_300_000
    )
    with stage_widths(crowded) as task_counts:
        calendar = filling.dense_daily_calendar(crowded, small_groups_dir).collect()
    assert min(task_counts[-3:]) >= 3
    assert [(day.observed, day.tmax) for day in calendar] == [
        (True, 15)
    ] * STATIONS * DAYS


def test_deduplication_splits_large_row_group_across_tasks(crowded, one_group_dir):
    assert (
        count_rows_per_task(read_raw_reports(crowded, one_group_dir))
        == [REPORTS // 2] * 2
    )
    daily_df = archive.first_row_per_station_day(crowded, one_group_dir)
    expected = [(line_id, COPIES, False) for line_id in range(0, REPORTS, COPIES)]
    assert (
        collect_sorted_rows(daily_df, "line_id", "copies", "tmax_conflict") == expected
    )


def test_station_catalog_scan_tasks_scale_with_row_count(crowded, small_groups_dir):
    with stage_widths(crowded) as task_counts:
        catalog = archive.station_catalog(crowded, small_groups_dir)
        stations = collect_sorted_rows(catalog, "station", "category", "observed_days")
    assert max(task_counts) >= 3
    assert stations == [(f"S{i}", i, DAYS) for i in range(STATIONS)]
