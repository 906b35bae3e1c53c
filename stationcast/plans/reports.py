"""Read and write the JSON report stored alongside a job's output."""

import json
import logging

from pyspark.sql import SparkSession

from stationcast.sources.versions import get_current_version
from stationcast.storage import files

log = logging.getLogger("stationcast")

_FILE_NAME = "report.json"


def write_report(spark: SparkSession, version: str, **fields: object) -> dict:
    """Log the report fields and write them to an in-progress version."""
    log.info("%s: %s", version, json.dumps(fields))
    files.write_json(spark, f"{version}/{_FILE_NAME}", fields)
    return fields


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the report for the folder's current version."""
    return files.read_json(spark, f"{get_current_version(spark, folder)}/{_FILE_NAME}")
