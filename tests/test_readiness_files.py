"""Tests that the readiness stream writes one file per bucket per batch for any state partitioning."""

from collections import Counter
from pathlib import Path

from pyspark.sql import SparkSession

from stationcast.sources.tables import create_local_dataframe
from stationcast.streaming.archive import readiness, track_readiness
from stationcast.streaming.sources import read_parquet_stream
from tests.helpers import day, collect_sorted_rows

REPORT_SCHEMA = "station string, obs_date string, tmax string"


def process_report_batch(
    spark: SparkSession, folder: Path, reports: list[tuple]
) -> list[tuple]:
    """Run the stream on a new batch of reports and return the sorted readiness table rows."""
    create_local_dataframe(spark, reports, REPORT_SCHEMA).write.mode("append").parquet(
        f"{folder}/landing"
    )
    stream_df = read_parquet_stream(spark, f"{folder}/landing", REPORT_SCHEMA)
    track_readiness(stream_df, str(folder), min_history=2).awaitTermination()
    return collect_sorted_rows(readiness(spark, str(folder)).read())


def test_each_batch_adds_one_file_per_bucket(spark, tmp_path):
    stations = [f"S{n:03}" for n in range(300)]
    process_report_batch(
        spark, tmp_path, [(station, "2020-01-03", "10") for station in stations]
    )
    resized_session = spark.newSession()
    resized_session.conf.set("spark.sql.shuffle.partitions", "3")
    actual = process_report_batch(
        resized_session,
        tmp_path,
        [(station, "2020-01-01", "10") for station in stations],
    )
    assert actual == [(station, 2, day(0), day(2), 1, day(2)) for station in stations]
    file_counts = Counter(
        path.parent for path in (tmp_path / "readiness").rglob("*.parquet")
    )
    assert len(file_counts) == 2 * 8 and set(file_counts.values()) == {1}


def test_empty_batches_and_invalid_or_duplicate_reports_add_no_days(spark, tmp_path):
    # The invalid reports are synthetic.
    invalid_reports = [
        (None, "2020-01-02", "1"),
        ("S", None, "1"),
        ("S", "2020-02-30", "1"),
        ("S", "2020-01-02", None),
        ("S", "2020-01-02", ""),
    ]
    duplicate_reports = 2 * [("S", "2020-01-01", "1"), ("", "2020-01-01", "1")]
    expected = [(station, 1, day(0), day(0), 0, None) for station in ("", "S")]
    assert process_report_batch(spark, tmp_path, []) == []
    assert (
        process_report_batch(spark, tmp_path, invalid_reports + duplicate_reports)
        == expected
    )
    assert process_report_batch(spark, tmp_path, duplicate_reports) == expected
