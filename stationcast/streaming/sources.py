"""File-based streaming sources that monitor a folder or replay a stored table."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationcast.session import session_for_file_listing
from stationcast.storage import files
from stationcast.storage.scratch import temporary_folder

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def read_file_path_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the full `path` of each matching file, listing recursively without opening files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        session_for_file_listing(spark).readStream.format("binaryFile").schema(schema)
    )
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return _bind_to_session(
        spark, reader.load(folder, maxFilesPerTrigger=files_per_batch).select("path")
    )


def _bind_to_session(spark: SparkSession, stream_df: DataFrame) -> DataFrame:
    """Rebind another session's stream so that `spark` runs and lists its queries."""
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def compute_batch_size(count: int, batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size needed to split `count` rows or files into `batches` batches."""
    return max(math.ceil(count / batches), 1)


@contextmanager
def replayed(table: DataFrame, batches: int = REPLAY_BATCHES) -> Iterator[DataFrame]:
    """Replay a table as a stream of about `batches` micro-batches, e.g. for a backfill.

    The stream must be consumed inside the `with` block.
    """
    spark = table.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        landing = f"{temp_dir}/landing"
        rows_per_file = compute_batch_size(table.count(), batches)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(landing)
        n_files = files.count_children(spark, landing, "*.parquet")
        yield read_parquet_stream(
            spark, landing, table.schema, compute_batch_size(n_files, batches)
        )
