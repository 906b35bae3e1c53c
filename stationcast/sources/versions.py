"""Versioned output folders with atomic commits.

A job writes to a new numbered subfolder and adds a commit marker as its last step. Readers use
the latest committed version, so a failed job leaves the previous output current, and a job can
read the output it is about to replace. Superseded versions are retained until they are expired.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stationcast.session import default_setting
from stationcast.storage import files

COMMIT_MARKER = "_COMPLETE"
_DEPENDENCIES_FILE = "_NEEDS.json"
_MAX_OPEN_FILES = 4

_listeners: ContextVar[tuple[Callable[[str], None], ...]] = ContextVar(
    "listeners", default=()
)


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = files.list_child_names(spark, folder)
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))


def _version_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/v{number:06d}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the folder's next version and commit it if the block succeeds.

    Concurrent writers to the same folder are not supported.
    """
    version = _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    yield version
    files.write_bytes(spark, f"{version}/{COMMIT_MARKER}", b"")
    for listener in _listeners.get():
        listener(version)


@contextmanager
def on_completion(listener: Callable[[str], None]) -> Iterator[None]:
    """Call `listener` with the path of each version committed within the block."""
    token = _listeners.set((*_listeners.get(), listener))
    try:
        yield
    finally:
        _listeners.reset(token)


def declare_dependencies(
    spark: SparkSession, version: str, dependencies: Iterable[str]
) -> None:
    """Record the names of the folder's earlier versions that an uncommitted version depends on."""
    files.write_json(spark, f"{version}/{_DEPENDENCIES_FILE}", sorted(dependencies))


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the folder's committed versions, newest first."""
    for number in reversed(_list_version_numbers(spark, folder)):
        if files.exists(spark, f"{_version_path(folder, number)}/{COMMIT_MARKER}"):
            yield _version_path(folder, number)


def find_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none.

    If `folder` is itself a committed version, it is returned unchanged.
    """
    if files.exists(spark, f"{folder}/{COMMIT_MARKER}"):
        return folder
    return next(iter_committed_versions(spark, folder), None)


def get_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, raising FileNotFoundError if there is none."""
    version = find_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no complete output in {folder}")
    return version


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List older version paths, committed or not, that the current version does not depend on."""
    current = next(iter_committed_versions(spark, folder), None)
    if current is None:
        return []
    dependencies_path = f"{current}/{_DEPENDENCIES_FILE}"
    dependencies = (
        files.read_json(spark, dependencies_path)
        if files.exists(spark, dependencies_path)
        else []
    )
    paths = [
        _version_path(folder, number) for number in _list_version_numbers(spark, folder)
    ]
    return [
        path
        for path in paths[: paths.index(current)]
        if path.rsplit("/", 1)[1] not in dependencies
    ]


def write_parquet(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `rows` as Parquet to a new path and return a scan of the written data.

    Each task uses concurrent file writers for a few output partitions, such as the dataset splits.
    It falls back to sorting only if its rows span more than `_MAX_OPEN_FILES` partitions.
    """
    spark = rows.sparkSession
    with default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def publish_table(
    rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Atomically replace the folder's table with `rows` and return a scan of the written data."""
    with new_version(rows.sparkSession, folder) as version:
        return write_parquet(rows, version, partition_by)


def read_published(spark: SparkSession, folder: str, table_name: str = "") -> DataFrame:
    """Read the folder's current version. Pass `table_name` if it contains multiple tables."""
    return spark.read.parquet(f"{get_current_version(spark, folder)}/{table_name}")
