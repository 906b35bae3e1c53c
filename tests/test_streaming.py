"""Tests that final streaming output is independent of arrival order, batching and restarts."""

import random
from collections.abc import Callable
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationcast import schemas
from stationcast.operators.cleaning import get_rejected_reports
from stationcast.queries import streams_sql
from stationcast.queries.inputs import read_split_series
from stationcast.sources.keyed_table import KeyedTable
from stationcast.sources.station_csv import read_station_csv
from stationcast.sources.tables import read_table, create_local_dataframe
from stationcast.sources.text_files import ALL_FILES, extract_files
from stationcast.streaming import archive, feed, forecasts
from stationcast.streaming.sources import read_parquet_stream
from tests.helpers import assert_same_table, read_rows, collect_sorted_rows, run_sql


class StreamCase(NamedTuple):
    table: str
    start: Callable
    result: Callable
    sql: str


def stored(table_factory):
    return lambda spark, folder: table_factory(spark, folder).read()


STREAMS = {
    "readiness": StreamCase(
        "observations",
        archive.track_readiness,
        stored(archive.readiness),
        streams_sql.STREAM_STATION_READINESS,
    ),
    "clean feed": StreamCase(
        "daily_updates",
        feed.clean_feed,
        feed.clean_messages,
        streams_sql.STREAM_CLEAN_UPDATES,
    ),
    "context": StreamCase(
        "daily_updates",
        feed.track_context,
        stored(feed.context_windows),
        streams_sql.STREAM_CONTEXT_WINDOWS,
    ),
    "feed audit": StreamCase(
        "daily_updates",
        feed.audit_feed,
        stored(feed.feed_audit),
        streams_sql.STREAM_MISSING_VALUE_AUDIT,
    ),
    "scores": StreamCase(
        "forecast_paths",
        forecasts.score_arriving_paths,
        stored(forecasts.running_scores),
        streams_sql.STREAM_FORECAST_ERRORS,
    ),
}


@pytest.fixture(autouse=True)
def crash_after_second_upsert(monkeypatch):
    """Fail the stream once, after a batch is written but before it is committed to the checkpoint."""
    original_upsert = KeyedTable.upsert
    call_counter = count(1)

    def upsert_and_crash(table, df):
        result = original_upsert(table, df)
        if next(call_counter) == 2:
            raise InterruptedError("planned crash")
        return result

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_crash)


def run_with_restart(start_query):
    try:
        start_query().awaitTermination()
    except StreamingQueryException as error:
        assert "planned crash" in str(error)
        start_query().awaitTermination()


def assert_equals_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_table(df.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    stream = STREAMS[name]
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/output"
    landing_dir.mkdir()
    source_table = pq.read_table(f"{awkward_dir}/{stream.table}.parquet")
    arrival_order = random.Random(4).sample(range(len(source_table)), len(source_table))
    static_dfs = (
        [read_split_series(spark, awkward_dir, "test")] if name == "scores" else []
    )

    for batch_index in range(3):
        pq.write_table(
            source_table.take(arrival_order[batch_index::3]),
            landing_dir / f"{batch_index}.parquet",
        )
        stream_df = read_parquet_stream(
            spark, str(landing_dir), schemas.TABLES[stream.table]
        )
        run_with_restart(
            lambda stream_df=stream_df: stream.start(stream_df, *static_dfs, output_dir)
        )
    assert_equals_sql(stream.result(spark, output_dir), stream.sql, awkward_dir)

    if name == "clean feed":
        rejected_df = get_rejected_reports(
            read_table(spark, awkward_dir, stream.table)
        ).distinct()
        assert collect_sorted_rows(
            feed.read_rejected_messages(spark, output_dir)
        ) == collect_sorted_rows(rejected_df)


def test_deduplication_prefers_first_file_path_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    landing_dir = f"{tmp_path}/landing"
    output_dir = f"{tmp_path}/output"
    pending_files = sorted(
        (tuple(row.values()) for row in read_rows(awkward_dir, "station_files"))
    )
    ingest = partial(
        archive.ingest_station_files,
        spark,
        landing_dir,
        output_dir,
        ALL_FILES,
        "tmax",
        4,
    )
    while pending_files:
        pending_files, batch_files = pending_files[:-6], pending_files[-6:]
        extract_files(
            create_local_dataframe(spark, batch_files, schemas.FILE_BODIES), landing_dir
        )
        run_with_restart(ingest)

    clean_days_df = archive.clean_days_table(spark, output_dir).read()
    assert_equals_sql(clean_days_df, streams_sql.STREAM_STATION_FILES, awkward_dir)
    quarantined_df = archive.quarantined_lines_table(spark, output_dir).read()
    rejected_df = get_rejected_reports(read_station_csv(spark, landing_dir, ALL_FILES))
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        rejected_df, *quarantined_df.columns
    )
