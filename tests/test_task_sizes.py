"""Test that task count, not task size, grows with daily rows, and that shuffles stay minimal."""

import os
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, udf

from stationcast.operators import lookup
from stationcast.operators.cleaning import get_valid_reports
from stationcast.operators.updates import compute_upserts
from stationcast.plans import refresh
from stationcast.queries import archive, filling, forecasting, preparation
from stationcast.queries.inputs import read_raw_reports
from stationcast.settings import ELEMENTS
from stationcast.sources.dataset import save_dataset
from stationcast.sources.tables import read_table
from stationcast.sources.versions import write_parquet
from stationcast.storage.scratch import temporary_tables
from stationcast.streaming.archive import clean_days_table, ingest_station_files
from tests.helpers import collect_sorted_rows
from tests.test_update_costs import reports


def count_files_opened_early(
    spark: SparkSession, folder: Path, write_fn: Callable
) -> int:
    """Write all splits in one task and count the files opened before its input is exhausted."""
    opened_files = spark.sparkContext.accumulator(0)

    def record_opened_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        deadline = time.monotonic() + 10
        while (
            num_files := len(list(folder.rglob("*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.05)
        opened_files.add(num_files)

    series_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(id div 3) AS item_id",
        "array('train', 'validation', 'test')[id % 3] AS split",
        "timestamp_ntz'2020-01-01' AS start_ts",
        "array(float(id)) AS target",
        "array(id) AS feat_static_cat",
        "array(0F, 0F, 0F) AS feat_static_real",
    )
    write_fn(series_df.mapInArrow(record_opened_files, series_df.schema))
    return opened_files.value


def test_write_parquet_partitions_by_split_without_sorting(spark, tmp_path):
    original_conf = spark.conf.getAll
    write_fn = partial(write_parquet, path=f"{tmp_path}/days", partition_by=("split",))
    assert count_files_opened_early(spark, tmp_path, write_fn) == 3
    counts_df = spark.read.parquet(f"{tmp_path}/days").groupBy("split").count()
    assert collect_sorted_rows(counts_df) == [
        ("test", 10_000),
        ("train", 10_000),
        ("validation", 10_000),
    ]
    assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory) -> str:
    """Write synthetic reports for 40 stations, padded to 20 MB with an unused column."""
    folder = tmp_path_factory.mktemp("bulky")
    raw_df = spark.range(0, 40 * 400, numPartitions=5).selectExpr(
        "id AS line_id",
        "id AS update_id",
        "timestamp_ntz'2025-01-01' AS issued_at",
        "concat('S', id % 40) AS station",
        "string(date'2020-01-01' + int(id div 40)) AS obs_date",
        *[f"string(id % 97) AS {element}" for element in ELEMENTS],
    )
    padded_df = raw_df.withColumn(
        "snwd_attributes", expr("repeat(sha2(string(line_id), 256), 20)")
    )
    padded_df.write.parquet(f"{folder}/observations.parquet", compression="none")
    raw_df.filter("line_id < 40").write.parquet(f"{folder}/daily_updates.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def crowded(spark) -> SparkSession:
    """Create a session that maximizes partition size, simulating far more data than cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def get_stage_task_counts(spark: SparkSession, job_group: str) -> list[int]:
    """Return the number of completed tasks for each executed stage in a job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = map(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    return [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    job_group, task_counts = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    task_counts += get_stage_task_counts(spark, job_group)


def count_parallel_stages(query: Callable, spark: SparkSession, data_dir: str) -> int:
    """Run a query and count its stages with at least three tasks."""
    with stage_widths(spark) as task_counts:
        assert query(spark, data_dir).toArrow().num_rows > 0
    return sum(num_tasks >= 3 for num_tasks in task_counts)


def test_seasonal_interpolation_parallelizes_scan_and_both_shuffles(crowded, bulky_dir):
    assert (
        count_parallel_stages(filling.seasonal_interpolation, crowded, bulky_dir) == 3
    )


def test_partition_sizing_inherits_config_without_mutating_caller_session(
    spark, bulky_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    tuned_conf = read_raw_reports(session, bulky_dir).sparkSession.conf
    assert tuned_conf.get("spark.sql.files.maxPartitionBytes") == str(2**20)
    assert tuned_conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        8 * 2**20
    )
    assert tuned_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert session.conf.getAll == original_conf


def test_repeated_reads_reuse_python_daemon(spark, bulky_dir):
    daemon_pid_udf = udf(lambda: os.getppid(), "int")
    assert (
        len(
            {
                read_raw_reports(spark, bulky_dir).select(daemon_pid_udf()).first()[0]
                for _ in range(3)
            }
        )
        == 1
    )


def test_holdout_error_parallelizes_scan_and_daily_shuffles(crowded, bulky_dir):
    assert (
        count_parallel_stages(filling.imputation_holdout_error, crowded, bulky_dir) >= 3
    )


def test_fill_stage_counts_parallelizes_scan_and_both_shuffles(crowded, bulky_dir):
    assert count_parallel_stages(filling.fill_stage_counts, crowded, bulky_dir) == 3


def test_ingestion_avoids_one_listing_task_per_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for i in range(num_files):
        (landing_dir / f"{i}.csv").write_text(
            f"STATION,DATE,TMAX\nS{i},2020-01-01,10\n"
        )
    query = ingest_station_files(spark, str(landing_dir), f"{tmp_path}/days")
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()
    assert max(get_stage_task_counts(spark, query.runId)) < num_files
    assert clean_days_table(spark, f"{tmp_path}/days").read().count() == num_files


def test_forecast_verification_parallelizes_series_preparation(crowded, bulky_dir):
    assert (
        count_parallel_stages(
            forecasting.verify_forecasts_against_feed, crowded, bulky_dir
        )
        >= 8
    )


def test_save_dataset_partitions_by_split_without_sorting(spark, tmp_path):
    assert (
        count_files_opened_early(
            spark, tmp_path, partial(save_dataset, folder=str(tmp_path))
        )
        == 3
    )


def test_dense_calendar_parallelizes_scan_and_both_shuffles(crowded, bulky_dir):
    assert count_parallel_stages(filling.dense_daily_calendar, crowded, bulky_dir) == 3


def test_station_days_are_imputed_and_written_in_parallel(crowded, bulky_dir):
    daily_df = preparation.impute_station_days(crowded, bulky_dir)
    assert len(daily_df.inputFiles()) >= 3 and daily_df.count() == 40 * 400


def test_temporary_daily_table_shuffle_partitions_scale_with_size(crowded):
    hash_exprs = ", ".join(f"unhex(sha2(string(id * 4 + {i}), 512))" for i in range(4))
    padded_df = crowded.range(60_000).selectExpr(
        "id", f"concat({hash_exprs}) AS padding"
    )
    with temporary_tables(crowded, "days", daily=True) as materialize:
        assert materialize(padded_df).groupBy("id").count().rdd.getNumPartitions() >= 3


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_upsert_without_broadcast_does_not_shuffle_unchanged_days(
    spark, tmp_path, bulky_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    refresh.store_archive(
        read_raw_reports(session, bulky_dir, *ELEMENTS), str(tmp_path)
    )
    table = refresh.day_table(session, str(tmp_path))
    updates_df = read_table(session, bulky_dir, "daily_updates")
    assert (
        count_shuffled_rows(
            compute_upserts(table.read(), get_valid_reports(updates_df), ELEMENTS)
        )
        < 400
    )

    refresh.merge_updates(updates_df, str(tmp_path))
    assert count_shuffled_rows(table.read()) < 400
    assert collect_sorted_rows(table.read().groupBy("origin").count()) == [
        ("archive", 15_960),
        ("updated", 40),
    ]


@pytest.mark.parametrize("words", [1, 2**20])
def test_prefiltered_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(lookup, "_SIEVE_WORDS", words)
    left_df = spark.range(900).selectExpr(
        "nullif(id % 300, 6) AS key", "id % 2 AS _found"
    )
    right_df = spark.range(200).selectExpr("nullif(id % 100 * 2, 6) AS key")
    expected = collect_sorted_rows(left_df.join(right_df, "key", "left_anti"))
    assert (
        collect_sorted_rows(lookup.prefiltered_anti_join(left_df, right_df, ["key"]))
        == expected
    )


def test_precipitation_series_are_imputed_and_written_in_parallel(crowded, bulky_dir):
    series_df = preparation.prepare_precipitation_dataset(crowded, bulky_dir)
    assert len(series_df.inputFiles()) >= 3 * 3 and series_df.count() == 3 * 40


def test_legacy_station_days_are_imputed_and_written_in_parallel(crowded, bulky_dir):
    daily_df = preparation.impute_legacy_station_days(crowded, bulky_dir)
    assert len(daily_df.inputFiles()) >= 3 and daily_df.count() == 40 * 400


def test_first_row_per_station_day_parallelizes_scan_and_shuffle(crowded, bulky_dir):
    assert (
        count_parallel_stages(archive.first_row_per_station_day, crowded, bulky_dir)
        == 2
    )


def test_station_catalog_parallelizes_scan(crowded, bulky_dir):
    with stage_widths(crowded) as task_counts:
        assert archive.station_catalog(crowded, bulky_dir).count() == 40
    assert task_counts[0] >= 3


def test_refresh_series_imputes_stored_days_in_small_partitions(
    crowded, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "stationcast.session._DAILY_BYTES_PER_PARTITION", 2**10, raising=False
    )
    refresh.initialize_series_table(
        reports(crowded, 40, 400).drop("update_id", "issued_at"), str(tmp_path)
    )
    original_impute = refresh.impute
    partition_counts = []

    def impute_spy(daily_df, *rules):
        partition_counts.append(daily_df.rdd.getNumPartitions())
        return original_impute(daily_df, *rules)

    monkeypatch.setattr(refresh, "impute", impute_spy)
    refresh.refresh_series(reports(crowded, 40, 1).drop("line_id"), str(tmp_path))
    assert min(partition_counts) >= 3
    assert (
        refresh.series_table(crowded, str(tmp_path)).read().filter("refreshed").count()
        == 40
    )
