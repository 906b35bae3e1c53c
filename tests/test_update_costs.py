"""Test that incremental update cost scales with the feed size, not the amount of stored data."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from stationcast import schemas
from stationcast.plans import refresh
from stationcast.sources.keyed_table import KeyedTable
from stationcast.sources.tables import create_local_dataframe
from stationcast.storage.scratch import checkpointed
from stationcast.streaming import feed, forecasts
from stationcast.streaming.sources import read_parquet_stream
from stationcast.streaming.writers import EXPIRE_SETTING
from tests.helpers import collect_sorted_rows, make_series_df


def reports(spark, num_stations: int, num_days: int):
    """Generate raw reports that can be used as either an archive or an update feed."""
    return spark.range(num_stations * num_days).selectExpr(
        "id AS line_id",
        "id AS update_id",
        "timestamp_ntz'2025-01-01' AS issued_at",
        f"concat('S', id % {num_stations}) AS station",
        f"string(date'2020-06-01' + int(id div {num_stations})) AS obs_date",
        *[
            f"string(id % 97) AS {element}"
            for element in ("prcp", "tmax", "tmin", "tavg")
        ],
    )


@pytest.fixture
def scans(monkeypatch) -> list[list[str]]:
    """Record the directories read by each subsequent `KeyedTable` scan."""
    original_scan = KeyedTable._scan
    recorded_scans = []

    def scan_spy(table, paths):
        paths = list(paths)
        recorded_scans.append([f"{table.folder}/{path}" for path in paths])
        return original_scan(table, paths)

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    return recorded_scans


def assert_one_partition_touched(table_dir: Path, scans: list[list[str]]) -> None:
    initial_version, *later_versions = sorted(table_dir.iterdir())
    written_partitions = {
        part.name for version in later_versions for part in version.glob("*/part=*")
    }
    read_partitions = {
        Path(path).name
        for scan in scans
        for path in scan
        if path.startswith(str(table_dir))
    }
    assert len(list(initial_version.glob("*/part=*"))) > 2
    assert len(written_partitions) == 1 and read_partitions == written_partitions


def test_single_station_day_update_touches_one_partition_per_table(
    spark, tmp_path, scans
):
    archive_df = reports(spark, 12, 700).drop("update_id", "issued_at")
    refresh.store_archive(archive_df, str(tmp_path))
    refresh.initialize_series_table(archive_df, str(tmp_path))
    scans.clear()
    refresh.merge_updates(reports(spark, 1, 1).drop("line_id"), str(tmp_path))
    refresh.refresh_series(reports(spark, 1, 1).drop("line_id"), str(tmp_path))
    for table_name in ("station_days", "observed_tmax", "series"):
        assert_one_partition_touched(tmp_path / table_name, scans)


def test_single_message_touches_one_context_window_partition(spark, tmp_path, scans):
    for batch_df in (reports(spark, 12, 5), reports(spark, 1, 1)):
        scans.clear()
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing")
        updates_stream = read_parquet_stream(
            spark, f"{tmp_path}/landing", schemas.DAILY_UPDATES
        )
        feed.track_context(updates_stream, str(tmp_path)).awaitTermination()
    assert_one_partition_touched(tmp_path / "windows", scans)


def test_streaming_path_scoring_keeps_scans_and_storage_bounded(spark, tmp_path, scans):
    session = spark.newSession()
    num_buckets = 2
    num_batches = 21
    session.conf.set("spark.sql.shuffle.partitions", num_buckets)
    session.conf.set(EXPIRE_SETTING, True)
    item_ids = [f"item{i}" for i in range(6)]
    sample_paths = [
        (item_id, i, [float(i)]) for item_id in item_ids for i in range(num_batches)
    ]
    random.Random(0).shuffle(sample_paths)
    (tmp_path / "landing").mkdir()
    for batch_id in range(num_batches):
        table = create_local_dataframe(
            spark, sample_paths[batch_id::num_batches], schemas.FORECAST_PATHS
        ).toArrow()
        pq.write_table(table, tmp_path / "landing" / f"{batch_id}.parquet")

    series_df = checkpointed(make_series_df(session, dict.fromkeys(item_ids, [0, 4])))
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    paths_stream = read_parquet_stream(
        session, f"{tmp_path}/landing", schemas.FORECAST_PATHS, 1
    )
    forecasts.score_arriving_paths(
        paths_stream, series_df, str(tmp_path), horizon=1
    ).awaitTermination()

    assert max(map(len, scans)) <= 5 * num_buckets
    assert set(checkpoint_dir.glob("rdd-*")) <= initial_checkpoints
    assert len(list((tmp_path / "paths").iterdir())) <= 4 * num_buckets
    scores_df = forecasts.running_scores(session, str(tmp_path)).read()
    assert collect_sorted_rows(scores_df, "item_id", "n_paths", "mae") == [
        (item_id, num_batches, 6) for item_id in item_ids
    ]
