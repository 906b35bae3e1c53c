"""Spark session creation and tuning for the stationcast jobs."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A series row holds decades of values, so batch sizes must be smaller than the defaults.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Daily rows compress to a few bytes each, so even small files and partitions are expensive.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep a station's full calendar in memory so window functions avoid the spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Streams accept arbitrarily late messages, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A daily row takes about 7 bytes in Parquet, and 100 or more in each sort or hash table. These
# sizes give each task between half a million and a million rows.
BYTES_PER_DAILY_ROW = 7
_DAILY_TASK_BYTES = 8 * 2**20
_DAILY_BYTES_PER_PARTITION = 4 * 2**20

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str = "stationcast", settings: dict | None = None
) -> SparkSession:
    """Get or create a session; `settings` and `spark-submit` override the recommended settings.

    Unreferenced checkpoints are cleaned up unless `settings` disables this.
    """
    startup_settings = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"} | (
        settings or {}
    )
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    existing_settings = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_settings:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: dict) -> SparkSession:
    """Clone the session with config overrides that apply to all queries on data the clone reads."""
    # With artifact isolation, the clone would start its own Python workers and recompile generated code.
    with default_setting(spark, "spark.sql.artifact.isolation.enabled", "false"):
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def session_for_daily_rows(
    spark: SparkSession, input_bytes: int, row_density: float = 1
) -> SparkSession:
    """Clone the session so that task count, rather than task size, scales with the daily row count.

    Scan and shuffle partition sizes are capped, and the initial shuffle partition count scales
    with the row count. `input_bytes` is the Parquet size, and `row_density` is its rows per byte
    relative to typical daily data. Smaller partition sizes already set on the session are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_sizes = {
        _MAX_PARTITION_BYTES_KEY: math.ceil(_DAILY_TASK_BYTES / row_density),
        _ADVISORY_PARTITION_SIZE_KEY: _DAILY_TASK_BYTES,
    }
    partition_sizes = {
        key: min(parse_bytes(spark.conf.get(key)), size)
        for key, size in max_sizes.items()
    }
    configured_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        int(configured_partitions),
        math.ceil(input_bytes * row_density / _DAILY_BYTES_PER_PARTITION),
    )
    return clone_session(
        spark, partition_sizes | {_INITIAL_PARTITIONS_KEY: num_partitions}
    )


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )


def session_for_file_listing(spark: SparkSession) -> SparkSession:
    """Clone the session with file listing parallelism limited to one task per core.

    By default, Spark launches one task per path, and the task overhead far exceeds the listing work.
    """
    return clone_session(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def without_adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE and use the partition count from `get_initial_shuffle_partitions`."""
    settings = {
        _AQE_ENABLED_KEY: "false",
        _SHUFFLE_PARTITIONS_KEY: get_initial_shuffle_partitions(spark),
    }
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
