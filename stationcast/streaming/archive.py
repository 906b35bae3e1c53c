"""Streaming ingestion of station files and station readiness tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.streaming import StreamingQuery

from stationcast.operators.cleaning import get_rejected_reports, get_usable_reports
from stationcast.operators.daily_calendar import STATION_DAY, station_days
from stationcast.settings import ELEMENTS, MIN_HISTORY_DAYS
from stationcast.sources.keyed_table import KeyedTable, hash_partitioning
from stationcast.sources.station_csv import CSV_PATTERN, READING_ORDER, read_station_csv
from stationcast.storage.scratch import temporary_tables
from stationcast.streaming.sources import FILES_PER_BATCH, read_file_path_stream
from stationcast.streaming.writers import start_foreach_batch


def clean_days_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of ingested station-days, deduplicated to the first line in read order."""
    schema = """
        file_path string, line bigint, station string, obs_date date,
        prcp double, tmax double, tmin double, tavg double
    """
    path = f"{folder}/station_days"
    partition = hash_partitioning("station")
    return KeyedTable(
        spark, path, schema, STATION_DAY, READING_ORDER, partition, daily=True
    )


def quarantined_lines_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of lines quarantined by `ingest_station_files`, with rejection reasons."""
    schema = """
        file_path string, line bigint, station string, obs_date string,
        prcp string, tmax string, tmin string, tavg string, reason string
    """
    return KeyedTable(spark, f"{folder}/set_aside", schema, READING_ORDER)


def ingest_station_files(
    spark: SparkSession,
    landing: str,
    folder: str,
    pattern: str = CSV_PATTERN,
    target: str = "tmax",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert new station CSV files from the landing folder into `clean_days_table`.

    The stream contains only file paths, at most `files_per_batch` per micro-batch. The batch
    reader loads them so that large files are split. Duplicate station-days are resolved by file
    path and line position, regardless of arrival order.
    """

    def process_batch(batch_df: DataFrame) -> None:
        file_paths = [row.path for row in batch_df.collect()]
        if not file_paths:
            return
        lines = read_station_csv(spark, landing, pattern, only=file_paths)
        with temporary_tables(spark, "arrived", daily=True) as materialize:
            raw = materialize(lines.select(*READING_ORDER, *STATION_DAY, *ELEMENTS))
            clean_days = station_days(get_usable_reports(raw, target), READING_ORDER)
            clean_days_table(spark, folder).upsert(clean_days)
            quarantined_lines_table(spark, folder).upsert(get_rejected_reports(raw))

    path_stream = read_file_path_stream(spark, landing, pattern, files_per_batch)
    return start_foreach_batch(path_stream, process_batch, folder, interval)


def readiness(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the per-station status table maintained by `track_readiness`."""
    schema = """
        station string, observed_days int, first_date date, last_date date,
        missing_days int, ready_on date
    """
    path = f"{folder}/readiness"
    return KeyedTable(
        spark, path, schema, ["station"], partition=hash_partitioning("station")
    )


def track_readiness(
    raw: DataFrame,
    folder: str,
    target: str = "tmax",
    min_history: int = MIN_HISTORY_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Update `readiness` with each station's usable days and the date it reached `min_history`.

    The state per station is a set of dates. It is bounded by the station's date range, partial
    aggregation deduplicates resent dates before the shuffle, and late data is never dropped.
    """
    sorted_dates = sort_array(collect_set("obs_date")).alias("days")
    stations = (
        get_usable_reports(raw.select(*STATION_DAY, target), target)
        .groupBy("station")
        .agg(sorted_dates)
    )
    status = stations.selectExpr(
        "station",
        "size(days) AS observed_days",
        "days[0] AS first_date",
        "element_at(days, -1) AS last_date",
        "datediff(element_at(days, -1), days[0]) + 1 - size(days) AS missing_days",
        f"get(days, {min_history - 1}) AS ready_on",
    )
    table = readiness(raw.sparkSession, folder)

    def process_batch(batch_df: DataFrame) -> None:
        table.upsert(table.clustered(batch_df))

    return start_foreach_batch(status, process_batch, folder, interval)
