"""Build a daily table and a dataset from CSV files, then validate the written output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    when,
)

from stationcast.operators.packing import with_start_and_length
from stationcast.operators.stations import KEPT
from stationcast.plans import audit, prepare
from stationcast.settings import ELEMENTS, PreparationRules
from stationcast.sources.dataset import load_dataset
from stationcast.sources.station_csv import CSV_PATTERN
from stationcast.sources.versions import get_current_version, read_published


def prepare_and_check(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: PreparationRules = PreparationRules(),
    pattern: str = CSV_PATTERN,
) -> DataFrame:
    """Publish `dataset` (including its daily table) and `checks` to the output folder.

    Returns a summary of every station in the input, built from the written output.
    """
    dataset_folder = f"{output_folder}/dataset"
    checks_folder = f"{output_folder}/checks"
    prepare.prepare_from_files(
        spark, input_folder, dataset_folder, rules, pattern, daily_table=True
    )
    dataset = get_current_version(spark, dataset_folder)
    audit.check_dataset(spark, dataset, checks_folder)
    return _build_station_summary(
        spark, dataset, get_current_version(spark, checks_folder)
    )


def _build_station_summary(spark: SparkSession, dataset: str, checks: str) -> DataFrame:
    station = col("item_id").alias("station")
    summary = read_published(spark, dataset, prepare.STATIONS_DIR).selectExpr(
        "station",
        "n_files",
        "raw_rows AS n_lines",
        "int(usable_days) AS kept_days",
        "status",
    )
    days_by_station = read_published(
        spark, dataset, prepare.PROCESSED_DAYS_DIR
    ).groupBy("station")
    means = [avg(element).alias(f"mean_{element}") for element in ELEMENTS]
    end_dates = [
        expr(
            f"max(start_date + (n_days - 1)) FILTER (WHERE split = '{split}') AS {split}_end"
        )
        for split in ("train", "validation")
    ]
    problems_by_station = read_published(spark, checks, audit.PROBLEMS_DIR).groupBy(
        station
    )
    metric_dfs = [
        days_by_station.agg(expr("int(count(*)) AS n_days"), *means),
        with_start_and_length(load_dataset(spark, dataset))
        .groupBy(station)
        .agg(*end_dates),
        read_published(spark, checks, audit.NESTING_DIR).select(station, "is_sound"),
        problems_by_station.agg(sort_array(collect_set("problem")).alias("problems")),
    ]
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, "station", "left")
    problems = when(col("status") == KEPT, coalesce("problems", array()))
    return summary.withColumn("problems", problems)
