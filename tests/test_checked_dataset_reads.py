"""Test that dataset preparation and validation share input scans across their outputs."""

from pathlib import Path

import pytest

from stationcast.operators.cleaning import get_rejected_reports
from stationcast.plans import audit, prepare
from stationcast.queries import datasets_sql
from stationcast.sources.dataset import save_dataset
from stationcast.sources.station_csv import read_station_csv
from stationcast.sources.tables import read_table
from stationcast.sources.versions import read_published
from tests.helpers import assert_same_table, day, collect_sorted_rows, run_sql
from tests.work import counted_work

DAYS = 1000
HEADER = "STATION,DATE,LATITUDE,NAME,TMAX"
VALID_LINES = [f"A,{day(n)},1.5,Site,{n % 97}" for n in range(DAYS)]
# Synthetic lines with a missing station or a missing or invalid date.
INVALID_LINES = [
    ",2020-01-01,1,,5",
    ",,,,",
    "A,,-0.0,Site,5",
    "A,2020-02-30,,,",
    "B,never,2,Other,x",
]
FILES = {
    "sound.csv": VALID_LINES,
    "resent.csv": 2 * VALID_LINES[:3] + ["a,2020-01-01,,,", ""],
    "faulty.csv": 2 * INVALID_LINES,
    "empty.csv": [],
}


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory) -> tuple[str, str, int]:
    """Prepare a dataset and return the input directory, output directory and number of rows read."""
    input_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("files", "prepared")
    )
    for name, lines in FILES.items():
        Path(input_dir, name).write_text("\n".join([HEADER, *lines]))
    with counted_work(spark) as metrics:
        prepare.prepare_from_files(spark, input_dir, output_dir, daily_table=True)
    return input_dir, output_dir, metrics["read"]


def test_parsed_lines_are_scanned_twice(prepared):
    _, _, rows_read = prepared
    assert 2 * DAYS < rows_read < 2.1 * DAYS


def test_invalid_lines_are_quarantined_unchanged_including_duplicates(spark, prepared):
    input_dir, output_dir, _ = prepared
    actual = read_published(spark, output_dir, prepare.QUARANTINE_DIR)
    expected = get_rejected_reports(read_station_csv(spark, input_dir))
    assert actual.count() == 2 * len(INVALID_LINES)
    assert str(collect_sorted_rows(actual)) == str(
        collect_sorted_rows(expected, *actual.columns)
    )


def test_station_summary_counts_files_with_only_invalid_or_duplicate_lines(
    spark, prepared
):
    _, output_dir, _ = prepared
    summary_df = read_published(spark, output_dir, prepare.STATIONS_DIR)
    actual = collect_sorted_rows(
        summary_df, "station", "n_files", "raw_rows", "usable_days"
    )
    assert actual == [("A", 3, DAYS + 6 + 4, DAYS), ("B", 1, 2, 0), ("a", 1, 1, 0)]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_dataset_checks_scan_stored_series_at_most_twice(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    dataset_dir = f"{tmp_path}/d"
    checks_dir = f"{tmp_path}/c"
    series_df = read_table(spark, data_dir, "prepared_series")
    save_dataset(series_df, dataset_dir)
    with counted_work(spark) as metrics:
        audit.check_dataset(spark, dataset_dir, checks_dir)
    expected = {
        audit.OVERVIEW_DIR: run_sql(datasets_sql.SPLIT_OVERVIEW_POINTS, data_dir),
        audit.NESTING_DIR: run_sql(datasets_sql.CHECK_SPLIT_NESTING, data_dir),
        audit.PROBLEMS_DIR: run_sql(datasets_sql.VALIDATE_SERIES_RECORDS, data_dir),
    }
    for subdir, rows in expected.items():
        assert_same_table(read_published(spark, checks_dir, subdir).toArrow(), rows)
    summary_input_rows = len(expected[audit.NESTING_DIR]) + len(
        expected[audit.PROBLEMS_DIR]
    )
    assert metrics["read"] <= 2 * series_df.count() + summary_input_rows
