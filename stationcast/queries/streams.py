"""Backfill queries that replay a stored table through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.daily_calendar import STATION_DAY
from stationcast.queries.inputs import read_split_series, unpacked
from stationcast.settings import ELEMENTS
from stationcast.sources.tables import read_table
from stationcast.sources.text_files import ALL_FILES
from stationcast.storage.scratch import new_scratch_path
from stationcast.streaming import archive, feed, forecasts
from stationcast.streaming.sources import replayed, compute_batch_size


def stream_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all station files in micro-batches and return the cleaned station-days."""
    output_dir = new_scratch_path(spark, "ingest")
    files_per_batch = compute_batch_size(
        read_table(spark, data_dir, "station_files").count()
    )
    with unpacked(spark, data_dir, "station_files") as landing_dir:
        archive.ingest_station_files(
            spark, landing_dir, output_dir, ALL_FILES, files_per_batch=files_per_batch
        ).awaitTermination()
    return (
        archive.clean_days_table(spark, output_dir)
        .read()
        .select(*STATION_DAY, "file_path", *ELEMENTS)
    )


def stream_station_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's usable history and the date it became sufficient for training."""
    output_dir = new_scratch_path(spark, "readiness")
    reports = read_table(spark, data_dir, "observations").select(*STATION_DAY, "tmax")
    with replayed(reports) as stream:
        archive.track_readiness(stream, output_dir).awaitTermination()
    return archive.readiness(spark, output_dir).read()


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, store each valid message exactly once and return the stored messages."""
    output_dir = new_scratch_path(spark, "feed")
    with replayed(read_table(spark, data_dir, "daily_updates")) as stream:
        feed.clean_feed(stream, output_dir).awaitTermination()
    return feed.clean_messages(spark, output_dir)


def stream_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest context window, with all corrections applied."""
    output_dir = new_scratch_path(spark, "context")
    with replayed(read_table(spark, data_dir, "daily_updates")) as stream:
        feed.track_context(stream, output_dir).awaitTermination()
    return feed.context_windows(spark, output_dir).read().drop("messages")


def stream_missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per issue date that are invalid, missing the target or backdated."""
    output_dir = new_scratch_path(spark, "feed-audit")
    with replayed(read_table(spark, data_dir, "daily_updates")) as stream:
        feed.audit_feed(stream, output_dir).awaitTermination()
    return feed.feed_audit(spark, output_dir).read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sample paths and return the final error metrics for each test series."""
    series = read_split_series(spark, data_dir, "test")
    output_dir = new_scratch_path(spark, "scores")
    with replayed(read_table(spark, data_dir, "forecast_paths")) as stream:
        forecasts.score_arriving_paths(stream, series, output_dir).awaitTermination()
    return forecasts.running_scores(spark, output_dir).read()
