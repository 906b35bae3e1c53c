"""Audit a stored dataset for missing values and validate its structure."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import audit
from stationcast.plans.reports import write_report
from stationcast.plans.train import get_window_spec
from stationcast.sources.dataset import load_dataset_metadata, load_dataset
from stationcast.sources.versions import get_current_version, new_version, write_parquet
from stationcast.storage.scratch import checkpointed

DETAILS_DIR = "details"
OVERVIEW_DIR = "split_overview"
NESTING_DIR = "nesting"
PROBLEMS_DIR = "record_problems"


def audit_dataset(
    spark: SparkSession, dataset_folder: str, output_folder: str
) -> DataFrame:
    """Return missing-value counts per split, and write them with a list of the affected series."""
    dataset = get_current_version(spark, dataset_folder)
    missing_counts = checkpointed(audit.count_missing(load_dataset(spark, dataset)))
    summary = audit.missing_by_split(missing_counts)
    with new_version(spark, output_folder) as version:
        audit.missing_details(missing_counts).write.parquet(f"{version}/{DETAILS_DIR}")
        splits = [row.asDict() for row in summary.collect()]
        write_report(spark, version, inputs={"dataset": dataset}, splits=splits)
    return summary


def check_dataset(spark: SparkSession, dataset_folder: str, output_folder: str) -> dict:
    """Write a dataset's split overview, nesting check and record check, and return the report."""
    dataset = get_current_version(spark, dataset_folder)
    series = load_dataset(spark, dataset)
    spec = get_window_spec(load_dataset_metadata(spark, dataset))
    pivoted = checkpointed(audit.pivot_splits(series))
    with new_version(spark, output_folder) as version:
        audit.overview_points(pivoted).write.parquet(f"{version}/{OVERVIEW_DIR}")
        nesting = write_parquet(
            audit.nesting_report(pivoted, spec.horizon), f"{version}/{NESTING_DIR}"
        )
        problems = write_parquet(
            audit.record_problems(series, spec), f"{version}/{PROBLEMS_DIR}"
        )
        return write_report(
            spark,
            version,
            inputs={"dataset": dataset},
            badly_nested=nesting.filter("NOT is_sound").count(),
            problems=dict(problems.groupBy("problem").count().collect()),
        )
