"""Queries over downloaded station files and metadata files."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.queries.inputs import unpacked
from stationcast.sources.metadata import read_metadata_folder
from stationcast.sources.station_csv import build_file_inventory, read_station_csv
from stationcast.sources.text_files import ALL_FILES
from stationcast.sources.versions import publish_table
from stationcast.storage.scratch import checkpointed, new_scratch_path


def csv_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station file's size, header and missing elements for inspection before ingestion."""
    with unpacked(spark, data_dir, "station_files") as input_dir:
        return build_file_inventory(spark, input_dir, ALL_FILES)


def read_mixed_header_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each station file using its own header and publish all rows as one raw table."""
    with unpacked(spark, data_dir, "station_files") as input_dir:
        raw_reports = read_station_csv(spark, input_dir, ALL_FILES)
        return publish_table(raw_reports.drop("line"), new_scratch_path(spark, "raw"))


def parse_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata of every stored dataset and model into typed settings and a validity flag."""
    with unpacked(spark, data_dir, "run_metadata") as input_dir:
        return checkpointed(read_metadata_folder(spark, input_dir, ALL_FILES))
