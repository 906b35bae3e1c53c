"""Reclaim storage by expiring superseded output versions written by the current run.

The library never deletes pre-existing files. Within `expiring_outputs`, it tracks the files of
each version it publishes, and only those can be deleted. Versions left by earlier runs are listed
by `versions.list_superseded_versions`, for the directory's owner to delete.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stationcast.sources import versions
from stationcast.storage import files


class PublishedVersionTracker:
    """Track the versions published by this run and the files written to each."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[str, list[str]] = {}

    def note(self, version_dir: str) -> None:
        """Record the file listing of a newly committed version."""
        self._written[version_dir] = files.walk(self._spark, version_dir)

    def expire(self, folder: str) -> list[str]:
        """Delete this run's superseded versions anywhere under `folder` and return their paths.

        The commit marker is deleted before the data, so an interrupted expiry is safe to retry.
        Files added by other writers are preserved, along with their parent directories.
        DataFrames that still read a deleted version will fail.
        """
        tracked_versions = {
            path for path in self._written if path.startswith(f"{folder.rstrip('/')}/")
        }
        expired_versions = [
            version_dir
            for output_dir in sorted(set(map(posixpath.dirname, tracked_versions)))
            for version_dir in versions.list_superseded_versions(
                self._spark, output_dir
            )
            if version_dir in tracked_versions
        ]
        for version_dir in expired_versions:
            for relative_path in [versions.COMMIT_MARKER, *self._written[version_dir]]:
                files.remove_leaf(self._spark, f"{version_dir}/{relative_path}")
            files.remove_leaf(self._spark, version_dir)
            del self._written[version_dir]
        return expired_versions


@contextmanager
def expiring_outputs(spark: SparkSession) -> Iterator[PublishedVersionTracker]:
    """Track all versions published within the block so that they can be expired."""
    tracker = PublishedVersionTracker(spark)
    with versions.on_completion(tracker.note):
        yield tracker
