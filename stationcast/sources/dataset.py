"""Read and write datasets: array-valued series partitioned by split, with a sidecar metadata file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationcast import schemas
from stationcast.settings import HORIZON, SPLITS
from stationcast.sources.metadata import (
    DEFAULT_TARGET,
    RunMetadata,
    read_metadata,
    write_metadata,
)
from stationcast.sources.tables import conform_to_schema, spread
from stationcast.sources.versions import get_current_version, new_version, write_parquet

_SERIES_DIR = "dataset"


def write_series(
    series: DataFrame, version_dir: str, target: str, horizon: int
) -> None:
    """Write the series and their metadata to an uncommitted version directory."""
    conformed = conform_to_schema(series, schemas.SERIES)
    write_parquet(conformed, f"{version_dir}/{_SERIES_DIR}", partition_by=("split",))
    write_metadata(
        series.sparkSession,
        version_dir,
        target_column=target.upper(),
        freq="D",
        prediction_length=horizon,
    )


def save_dataset(
    series: DataFrame, folder: str, target: str = DEFAULT_TARGET, horizon: int = HORIZON
) -> None:
    """Publish the series as the new current version of the dataset in `folder`."""
    with new_version(series.sparkSession, folder) as version_dir:
        write_series(series, version_dir, target, horizon)


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load all splits of the current dataset version in `folder`."""
    path = f"{get_current_version(spark, folder)}/{_SERIES_DIR}"
    return conform_to_schema(
        spark.read.schema(schemas.SERIES).parquet(path), schemas.SERIES
    )


def load_dataset_metadata(spark: SparkSession, folder: str) -> RunMetadata:
    """Load the current dataset version's metadata, including its target and horizon."""
    return read_metadata(spark, get_current_version(spark, folder))


def load_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Load the series for one split; partition pruning skips the other splits."""
    return select_split(load_dataset(spark, folder), split)


def select_split(series: DataFrame, split: str) -> DataFrame:
    """Filter a series scan to one split and distribute it across all cores."""
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, not {split!r}")
    return spread(series.filter(col("split") == split), "item_id")
