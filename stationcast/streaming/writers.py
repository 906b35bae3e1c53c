"""Helpers for starting checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationcast.sources.expiry import PublishedVersionTracker
from stationcast.sources.versions import on_completion
from stationcast.storage.scratch import temporary_checkpoints

# If this session setting is true, a stream expires the table versions it has both written and
# superseded since it started. A reader still using an expired version must retry.
EXPIRE_SETTING = "spark.stationcast.streams.expireReplaced"


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints to its output folder and resumes from that checkpoint.

    The query triggers every `interval`, such as `5 minutes`. Without an interval, it processes
    all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `process_batch`.

    Interrupted batches are retried, so `process_batch` must be idempotent. DataFrame checkpoints
    created during a batch are deleted when it ends.
    """
    spark = stream_df.sparkSession
    expiry_enabled = spark.conf.get(EXPIRE_SETTING, "false").lower() == "true"
    version_tracker = PublishedVersionTracker(spark)

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_checkpoints(spark), (
            on_completion(version_tracker.note) if expiry_enabled else nullcontext()
        ):
            process_batch(batch_df)
        version_tracker.expire(folder)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    return start(writer, folder, interval)
