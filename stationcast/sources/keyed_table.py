"""A partitioned Parquet table with one row per key and upsert support."""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract

from stationcast.operators.deduplication import first_per_key, last_per_key
from stationcast.operators.lookup import shuffle_partitions, prefiltered_anti_join
from stationcast.session import session_for_daily_rows
from stationcast.sources import versions
from stationcast.sources.tables import create_local_dataframe
from stationcast.storage import files

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MANIFEST_FILE = "contents.json"
_PARTITION_COLUMN = "part"

# A partition is compacted into a new snapshot once it has this many change sets and their total
# size is at least that of its current snapshot.
_COMPACTION_THRESHOLD = 4


def hash_partitioning(column: str) -> str:
    """Return a hash bucketing expression sized by the first writer's shuffle partition count."""
    return f"pmod(xxhash64({column}), {{buckets}})"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores a Parquet snapshot and later change sets per partition.

    `partition` is an integer SQL expression over the keys with bounded cardinality, such as a
    year. An upsert writes only the incoming rows and compacts only the partitions they affect,
    at the latest when a partition reaches `max_changes` change sets. Upserts are atomic and
    idempotent.

    By default, the last write wins for each key. If `precedence` is set, the row that sorts first
    by those columns wins, regardless of write order. If `daily` is set, reads use a session whose
    tasks are sized for daily rows.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    partition: str = "0"
    max_changes: int = 64
    daily: bool = False

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self._store(df, _SNAPSHOT, self._no_contents())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return a scan of the written rows."""
        manifest = self._contents()
        written_paths = self._store(df, _CHANGES, manifest)
        affected = (manifest["parts"][partition] for partition in written_paths)
        to_compact = [
            path for paths in affected if self._is_cluttered(paths) for path in paths
        ]
        if to_compact:
            self._store(
                self._sized_for(to_compact)._merged(to_compact), _SNAPSHOT, manifest
            )
        return self._scan(written_paths.values())

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that a write adds only one file to each affected table partition.

        Intended for micro-batches of a stateful stream, where Spark ignores the rebalance hint
        and every task would otherwise write a file to every partition.
        """
        manifest = self._contents()
        return df.repartitionById(manifest["buckets"], self._part(manifest).cast("int"))

    def read(self, near: DataFrame | None = None, merged: bool = True) -> DataFrame:
        """Return the current row for each key. Later upserts do not affect the result.

        If `near` is given, only the partitions its rows belong to are listed and read. Setting
        `merged=False` avoids a shuffle but may return multiple rows for an updated key.
        """
        manifest = self._contents()
        partitions = list(manifest["parts"])
        if near is not None and partitions:
            partition_rows = near.select(self._part(manifest)).distinct().collect()
            partitions = [
                f"{_PARTITION_COLUMN}={row[_PARTITION_COLUMN]}"
                for row in partition_rows
            ]
        paths = [
            path
            for partition in partitions
            for path in manifest["parts"].get(partition, [])
        ]
        table = self._sized_for(paths)
        return table._merged(paths) if merged else table._scan(paths)

    def _sized_for(self, paths: list[str]) -> "KeyedTable":
        if not self.daily:
            return self
        return replace(
            self, spark=session_for_daily_rows(self.spark, self._bytes(paths))
        )

    def _no_contents(self) -> dict:
        return {"buckets": shuffle_partitions(self.spark), "parts": {}}

    def _contents(self) -> dict:
        """Load the manifest: `buckets` (count) and `parts` (paths per partition, oldest first)."""
        version = versions.find_current_version(self.spark, self.folder)
        if version is None:
            return self._no_contents()
        return files.read_json(self.spark, f"{version}/{_MANIFEST_FILE}")

    def _part(self, manifest: dict) -> Column:
        return expr(self.partition.format(buckets=manifest["buckets"])).alias(
            _PARTITION_COLUMN
        )

    def _store(self, df: DataFrame, kind: str, manifest: dict) -> dict[str, str]:
        """Commit `df`, update `manifest` in place and return each written partition's new path."""
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._part(manifest)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        with versions.new_version(self.spark, self.folder) as version:
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{version}/{kind}"
            )
            names = files.list_child_names(self.spark, f"{version}/{kind}")
            prefix = f"{posixpath.basename(version)}/{kind}"
            written_paths = {
                name: f"{prefix}/{name}"
                for name in names
                if name.startswith(_PARTITION_COLUMN)
            }
            for partition, path in written_paths.items():
                existing_paths = (
                    manifest["parts"].get(partition, []) if kind == _CHANGES else []
                )
                manifest["parts"][partition] = [*existing_paths, path]
            files.write_json(self.spark, f"{version}/{_MANIFEST_FILE}", manifest)
            dependencies = {
                path.split("/")[0]
                for paths in manifest["parts"].values()
                for path in paths
            }
            versions.declare_dependencies(self.spark, version, dependencies)
        return written_paths

    def _merged(self, paths: list[str]) -> DataFrame:
        snapshots = _filter_paths_by_kind(paths, _SNAPSHOT)
        changes = _filter_paths_by_kind(paths, _CHANGES)
        changed_partitions = {posixpath.basename(path) for path in changes}
        stale_snapshots = [
            path for path in snapshots if posixpath.basename(path) in changed_partitions
        ]
        unchanged_df = self._scan(sorted(set(snapshots) - set(stale_snapshots)))
        if not changes:
            return unchanged_df
        if self.precedence:
            deduplicated_df = first_per_key(
                self._scan(stale_snapshots + changes), self.keys, self.precedence
            )
            return deduplicated_df.unionByName(unchanged_df)
        latest_df = self._scan(changes)
        if len(changes) > len(changed_partitions):
            pattern = rf"/v(\d+)/{_CHANGES}/[^/]+/[^/]+\z"
            version = regexp_extract("_metadata.file_path", pattern, 1).cast("bigint")
            versioned_df = latest_df.withColumn("_version", version)
            latest_df = last_per_key(versioned_df, self.keys, ["_version"]).drop(
                "_version"
            )
        if stale_snapshots:
            unmatched_df = prefiltered_anti_join(
                self._scan(stale_snapshots), self._scan(changes), self.keys
            )
            latest_df = latest_df.unionByName(unmatched_df)
        return latest_df.unionByName(unchanged_df)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        folders = [f"{self.folder}/{path}" for path in paths]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _is_cluttered(self, paths: list[str]) -> bool:
        changes = _filter_paths_by_kind(paths, _CHANGES)
        if len(changes) >= self.max_changes:
            return True
        snapshot = _filter_paths_by_kind(paths, _SNAPSHOT)
        return len(changes) >= _COMPACTION_THRESHOLD and self._bytes(
            changes
        ) >= self._bytes(snapshot)

    def _bytes(self, paths: list[str]) -> int:
        return sum(
            files.total_bytes(self.spark, f"{self.folder}/{path}") for path in paths
        )


def _filter_paths_by_kind(paths: list[str], kind: str) -> list[str]:
    return [path for path in paths if path.split("/")[1] == kind]
