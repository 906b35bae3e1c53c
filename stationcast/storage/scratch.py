"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stationcast.session import session_for_daily_rows
from stationcast.storage import files

# Writes a DataFrame to shared storage and returns a scan of the written data.
Materializer = Callable[[DataFrame], DataFrame]

_ROW_GROUP_BYTES = 16 * 2**20

_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "scoped_checkpoints", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stationcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it when the block exits."""
    folder = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoint_paths := _scoped_checkpoints.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that `checkpointed` created within the block."""
    checkpoint_paths: list[str] = []
    token = _scoped_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for path in checkpoint_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str, daily: bool = False
) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet tables, which are deleted on exit.

    Unlike checkpoints, these tables are compressed and support column pruning. If `daily` is set,
    they are read back in a session whose tasks are sized for daily rows.
    """
    with temporary_folder(spark, purpose) as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
            session = (
                session_for_daily_rows(spark, files.total_bytes(spark, path))
                if daily
                else spark
            )
            return session.read.schema(rows.schema).parquet(path)

        yield materialize
