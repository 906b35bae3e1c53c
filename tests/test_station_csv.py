"""Tests for reading directories of station CSV files, using synthetic data."""

import gzip

import pytest

from stationcast.sources import text_files
from stationcast.sources.station_csv import (
    READING_ORDER,
    build_file_inventory,
    read_station_csv,
)
from stationcast.sources.tables import read_table
from stationcast.sources.text_files import ALL_FILES, escape_file_path, extract_files
from tests.helpers import collect_sorted_rows


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in put").mkdir()
    file_contents = {
        "a.csv": '"STATION","DATE","PRCP","TMAX"\n"A","2020-01-01","    5","   10"\n',
        "b.csv": 'TMAX,SNWD,NAME,STATION,TMIN\r\n77,12,"THE ""MILL"", X",B,\r\n',
        "notes.txt": "not a station file",
    }
    for name, content in file_contents.items():
        (tmp_path / "in put" / name).write_bytes(content.encode())
    return tmp_path / "in put"


def test_each_file_is_parsed_with_its_own_header(spark, folder):
    raw_df = read_station_csv(spark, str(folder))
    assert collect_sorted_rows(
        raw_df, "file_path", "station", "prcp", "tmax", "tmin", "station_name"
    ) == [
        ("a.csv", "A", "    5", "   10", None, None),
        ("b.csv", "B", None, "77", None, 'THE "MILL", X'),
    ]


def test_compressed_files_are_read(spark, folder):
    (folder / "c.csv.gz").write_bytes(gzip.compress(b"STATION,TMAX\nC,3\n"))
    assert collect_sorted_rows(
        read_station_csv(spark, str(folder), "*.gz"), "station", "tmax"
    ) == [("C", "3")]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_malformed_lines_do_not_shift_or_drop_fields(spark, tmp_path, whole_file_bytes):
    lines = [
        "STATION,NAME,TMAX,LATITUDE",
        '"A","PIER, 12',
        '"B","THE ""MILL"", 7, 8\r',
        "",
        '"C","ONE\rTWO","31","51.2"\r',
        "D,BARE\rNAME,32,9",
        '"E","CUT","33","5',
        '"F","',
    ]
    (tmp_path / "damaged.csv").write_bytes("\n".join(lines).encode())
    raw_df = read_station_csv(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert collect_sorted_rows(
        raw_df, "line", "station", "station_name", "tmax", "latitude"
    ) == [
        (1, "A", '"PIER, 12', None, None),
        (2, "B", '"THE "MILL", 7, 8', None, None),
        (4, "C", "ONE\rTWO", "31", 51.2),
        (5, "D", "BARE\rNAME", "32", 9),
        (6, "E", "CUT", "33", None),
        (7, "F", '"', None, None),
    ]


def test_inventory_preserves_file_names_and_logs_hidden_files(spark, tmp_path, caplog):
    (tmp_path / ".old").mkdir()
    for num_rows, name in enumerate(
        ["a%41.csv", "aA.csv", "a+b %.csv", "_x.csv", ".old/y.csv"], 1
    ):
        (tmp_path / name).write_text("STATION\n" + "A\n" * num_rows)
    inventory_df = build_file_inventory(spark, str(tmp_path), "*.{csv,txt}")
    assert collect_sorted_rows(inventory_df, "data_lines", "file_path") == [
        (1, "a%41.csv"),
        (2, "aA.csv"),
        (3, "a+b %.csv"),
    ]
    assert "skipping 2 hidden files, such as .old/y.csv" in caplog.text


def test_list_files_falls_back_to_spark_for_unsupported_filesystem(
    spark, folder, monkeypatch
):
    expected = collect_sorted_rows(text_files.list_files(spark, str(folder), "*.csv"))
    monkeypatch.setattr(text_files, "_arrow_uri", lambda *_: "unknown://store/folder")
    assert (
        collect_sorted_rows(text_files.list_files(spark, str(folder), "*.csv"))
        == expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_splitting_files_across_tasks_preserves_rows_and_line_numbers(
    spark, awkward_dir, tmp_path, whole_file_bytes
):
    input_dir = str(tmp_path)
    extract_files(read_table(spark, awkward_dir, "station_files"), input_dir)
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "30k")

    def collect_in_reading_order(raw_df):
        assert raw_df.select(*READING_ORDER).distinct().count() == raw_df.count()
        return raw_df.orderBy(*READING_ORDER).toArrow()

    split_df = read_station_csv(
        split_session, input_dir, ALL_FILES, whole_file_bytes=whole_file_bytes
    )
    whole_file_df = read_station_csv(spark, input_dir, ALL_FILES)
    assert collect_in_reading_order(split_df).equals(
        collect_in_reading_order(whole_file_df)
    )
    inventory_df = build_file_inventory(
        split_session, input_dir, ALL_FILES, whole_file_bytes
    )
    assert collect_sorted_rows(inventory_df) == collect_sorted_rows(
        build_file_inventory(spark, input_dir, ALL_FILES)
    )


@pytest.mark.parametrize(
    "path", ["../x.csv", "a/../../x", "/etc/x", "_x.csv", "a//.b", "a/"]
)
def test_escape_file_path_prevents_hidden_files_and_path_traversal(path):
    assert all(
        part and part[0] not in "._" for part in escape_file_path(path).split("/")
    )


def test_escape_file_path_leaves_safe_paths_unchanged():
    assert escape_file_path("latest/XAM00200007.csv") == "latest/XAM00200007.csv"
