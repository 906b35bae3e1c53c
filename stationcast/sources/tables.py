"""Read the standard input tables, stored as `NAME.parquet` in one folder."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast import schemas
from stationcast.session import BYTES_PER_DAILY_ROW, session_for_daily_rows
from stationcast.storage import files

# At typical row density, a file up to this size fits in one task regardless of its row groups.
_SMALL_FILE_BYTES = 8 * 2**20
_SLICE_ROWS = 2_000_000
_FOOTERS_READ = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_daily_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table of daily rows with its declared schema. See `read_daily_rows`."""
    return read_daily_rows(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])


def read_daily_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read daily rows from Parquet using a cloned session with tasks sized for the data."""
    table_bytes = files.total_bytes(spark, path) if files.exists(spark, path) else 0
    density = _estimate_row_density(spark.read.schema(schema).parquet(path))
    df = (
        session_for_daily_rows(spark, table_bytes, density)
        .read.schema(schema)
        .parquet(path)
    )
    threshold_bytes = math.ceil(_SMALL_FILE_BYTES / density)
    if table_bytes > threshold_bytes and files.has_file_larger_than(
        spark, path, threshold_bytes
    ):
        return _split_large_row_groups(df)
    return df


def _estimate_row_density(df: DataFrame) -> float:
    """Estimate a Parquet scan's rows per byte relative to typical daily data, with a minimum of 1.

    Density varies severalfold with codecs, encodings and unreported elements. The estimate is
    only used to size tasks, so sampling a few file footers across the table is sufficient.
    """
    uris = sorted(df.inputFiles())
    sampled_uris = uris[:: len(uris) // _FOOTERS_READ + 1]
    sizes = [
        files.read_parquet_size(df.sparkSession, unquote(uri)) for uri in sampled_uris
    ]
    n_rows = sum(rows for rows, _ in sizes)
    n_bytes = sum(size for _, size in sizes)
    return max(1, n_rows * BYTES_PER_DAILY_ROW / n_bytes) if n_bytes else 1


def _split_large_row_groups(df: DataFrame) -> DataFrame:
    """Split each large row group of a Parquet scan across multiple tasks.

    Spark assigns a whole row group to one task regardless of split size, and a typical row group
    holds 20 million daily rows. Here, several tasks decode it and each keeps its own slice.
    A shuffle would not help, because the map task may buffer all of its rows.
    """
    splits_df = df.groupBy("_metadata.file_path", "_metadata.file_block_start").agg(
        count("*").alias("n_rows"), F.min("_metadata.file_size").alias("file_size")
    )
    oversized_df = splits_df.where(col("n_rows") > _SLICE_ROWS)
    max_rows, min_file_size = oversized_df.agg(
        F.max("n_rows"), F.min("file_size")
    ).first()
    if max_rows is None:
        return df
    n_slices = math.ceil(max_rows / _SLICE_ROWS)
    is_large = col("_metadata.file_size") >= min_file_size
    slice_id = expr(
        f"_metadata.row_index div {math.ceil(max_rows / n_slices)} % {n_slices}"
    )
    slices = [df.where(is_large & (slice_id == i)) for i in range(n_slices)]
    return reduce(DataFrame.union, [*slices, df.where(~is_large)])


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, cast and order columns to match the schema."""
    return rows.select(
        *[col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small driver-local DataFrame (e.g. model weights) that needs no Spark tasks."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few but expensive rows across all cores.

    Packed series and file bodies compress so well that a single file split can take minutes to
    process. A scan with at least one partition per core is returned unchanged, so large inputs
    are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)
