"""Tests for versioned outputs, keyed tables and the shared scratch directory."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stationcast.sources.expiry import expiring_outputs
from stationcast.sources.keyed_table import KeyedTable, hash_partitioning
from stationcast.sources.metadata import RunMetadata, read_metadata, write_metadata
from stationcast.sources.tables import create_local_dataframe
from stationcast.sources.versions import (
    get_current_version,
    publish_table,
    read_published,
    list_superseded_versions,
)
from stationcast.storage import files
from stationcast.storage.scratch import temporary_folder
from tests.helpers import collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_dataframe(spark, values.items(), SCHEMA)


@pytest.fixture
def failing(spark):
    value_expr = "if(id = 3, raise_error('planned failure'), 0) AS value"
    return spark.range(4).selectExpr("string(id) AS key", value_expr)


def test_publish_supersedes_previous_version_and_keeps_it_readable(
    spark, tmp_path, rows
):
    publish_table(rows(a=1), str(tmp_path))
    first_version = get_current_version(spark, str(tmp_path))
    publish_table(rows(b=2), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [("b", 2)]
    assert collect_sorted_rows(read_published(spark, first_version)) == [("a", 1)]


def test_failed_write_leaves_current_version_unchanged(spark, tmp_path, rows, failing):
    publish_table(rows(a=1), str(tmp_path))
    with pytest.raises(PySparkException):
        publish_table(failing, str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [("a", 1)]
    assert collect_sorted_rows(publish_table(rows(c=3), str(tmp_path))) == [("c", 3)]


def test_get_current_version_raises_without_committed_version(spark, tmp_path):
    (tmp_path / "v000001").mkdir()
    with pytest.raises(FileNotFoundError):
        get_current_version(spark, str(tmp_path))


def test_upsert_inserts_updates_and_is_idempotent(spark, tmp_path, rows, failing):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.replace(rows(a=1, b=1))
    table.upsert(rows(b=2, c=2))
    with pytest.raises(PySparkException):
        table.upsert(failing)
    table.upsert(rows(c=None))
    table.upsert(rows(c=None))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", None)]


def test_precedence_columns_override_arrival_order(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], precedence=["value"])
    table.upsert(rows(a=1, b=5))
    table.upsert(rows(a=3, b=4))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 4)]


def test_many_upserts_are_compacted_into_one_snapshot(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for i in range(17):
        table.upsert(rows(**{"latest": i, f"own{i % 3}": i}).coalesce(1))
    assert collect_sorted_rows(table.read()) == [
        ("latest", 16),
        ("own0", 15),
        ("own1", 16),
        ("own2", 14),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def get_input_folders(df):
    return {"/".join(Path(file).parts[-4:-1]) for file in df.inputFiles()}


def test_only_affected_partition_is_read_and_compacted(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], (), "length(key)", max_changes=2
    )
    table.replace(rows(a=1, b=1, cc=1))
    table.upsert(rows(a=2))
    assert get_input_folders(table.read(near=rows(zz=0, new=0))) == {
        "v000001/snapshot/part=2"
    }
    table.upsert(rows(d=3))
    assert get_input_folders(table.read()) == {
        "v000004/snapshot/part=1",
        "v000001/snapshot/part=2",
    }
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("b", 1),
        ("cc", 1),
        ("d", 3),
    ]


def test_bucketing_is_stable_across_session_configs(spark, tmp_path, rows):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    for value, session in enumerate([spark, other_session]):
        table = KeyedTable(
            session, str(tmp_path), SCHEMA, ["key"], partition=hash_partitioning("key")
        )
        table.upsert(rows(**dict.fromkeys("abcdefg", value)))
    assert collect_sorted_rows(table.read()) == [(key, 1) for key in "abcdefg"]


def test_expiry_removes_only_superseded_files_from_current_run(spark, tmp_path, rows):
    folder = str(tmp_path)
    publish_table(rows(earlier=0), folder)
    with expiring_outputs(spark) as outputs:
        for i in range(3):
            publish_table(rows(a=i), folder, partition_by=("key",))
    user_files = [tmp_path / "notes.txt", tmp_path / "v000003" / "key=a" / "mine.txt"]
    for file in user_files:
        file.write_text("the user's own")

    assert outputs.expire(folder) == [f"{folder}/v000002", f"{folder}/v000003"]
    assert outputs.expire(folder) == []
    assert not (tmp_path / "v000002").exists() and user_files[0].exists()
    assert [
        path for path in (tmp_path / "v000003").rglob("*") if path.is_file()
    ] == user_files[1:]
    assert collect_sorted_rows(read_published(spark, folder), "key", "value") == [
        ("a", 2)
    ]
    assert collect_sorted_rows(read_published(spark, f"{folder}/v000001")) == [
        ("earlier", 0)
    ]
    assert f"{folder}/v000001" in list_superseded_versions(spark, folder)


def test_interrupted_expiry_resumes_and_retains_referenced_versions(
    spark, tmp_path, rows, monkeypatch
):
    table = KeyedTable(
        spark, f"{tmp_path}/table", SCHEMA, ["key"], (), "length(key)", 2
    )
    with expiring_outputs(spark) as outputs:
        table.replace(rows(a=0, bb=0))
        for i in range(1, 4):
            table.upsert(rows(a=i))

    def remove_and_interrupt(*args, remove=files.remove_leaf):
        remove(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "remove_leaf", remove_and_interrupt)
        outputs.expire(str(tmp_path))
    outputs.expire(str(tmp_path))
    assert files.list_child_names(spark, table.folder) == [
        "v000001",
        "v000004",
        "v000005",
    ]
    assert collect_sorted_rows(table.read()) == [("a", 3), ("bb", 0)]


def test_temporary_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with temporary_folder(spark, "test") as folder:
        files.write_json(spark, f"{folder}/note.json", {"a": 1})
        assert files.read_json(spark, f"{folder}/note.json") == {"a": 1}
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir", ""))
    assert not files.exists(spark, folder)


def test_metadata_round_trip(spark, tmp_path):
    write_metadata(
        spark, str(tmp_path), freq="1D", prediction_length=14, lags_sequence=[1, 7]
    )
    assert read_metadata(spark, str(tmp_path)) == RunMetadata(
        "TMAX", "D", 14, [1, 7], True
    )
