"""Run preparation, audit, training and backtesting as one resumable pipeline."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import audit, backtest, prepare, train
from stationcast.plans.reports import log, read_report
from stationcast.settings import PreparationRules
from stationcast.sources.station_csv import CSV_PATTERN
from stationcast.sources.versions import (
    get_current_version,
    find_current_version,
    read_published,
)


def run_pipeline(
    spark: SparkSession,
    input_folder: str,
    run_folder: str,
    rules: PreparationRules = PreparationRules(),
    pattern: str = CSV_PATTERN,
) -> DataFrame:
    """Run all stages on a folder of station CSV files and return scores per prepared station.

    Stages exchange data only through the run folder. A stage is skipped if it has already completed
    with the same inputs and settings, so new or changed files trigger a full rerun.
    """
    dataset_folder, audit_folder, model_folder, backtest_folder = (
        f"{run_folder}/{stage}" for stage in ("dataset", "audit", "model", "backtest")
    )
    fingerprint = prepare.fingerprint_inputs(spark, input_folder, rules, pattern)
    if not _is_stage_complete(spark, dataset_folder, fingerprint):
        prepare.prepare_from_files(spark, input_folder, dataset_folder, rules, pattern)
    dataset = get_current_version(spark, dataset_folder)

    if not _is_stage_complete(spark, audit_folder, {"dataset": dataset}):
        audit.audit_dataset(spark, dataset, audit_folder)

    if not _is_stage_complete(
        spark, model_folder, {"dataset": dataset, "split": "train"}
    ):
        train.train(spark, dataset, model_folder)
    model = get_current_version(spark, model_folder)

    if not _is_stage_complete(
        spark, backtest_folder, {"dataset": dataset, "model": model}
    ):
        backtest.backtest(spark, model, dataset, backtest_folder)

    scores = read_published(spark, backtest_folder, backtest.SCORES_DIR)
    missing_counts = read_published(spark, audit_folder, audit.DETAILS_DIR).filter(
        "split = 'test'"
    )
    audited_scores = scores.join(
        missing_counts.select("item_id", "nan_count"), "item_id", "left"
    )
    return audited_scores.fillna({"nan_count": 0})


def _is_stage_complete(spark: SparkSession, folder: str, inputs: dict) -> bool:
    version = find_current_version(spark, folder)
    if version is None or read_report(spark, version)["inputs"] != inputs:
        return False
    log.info("reusing %s", version)
    return True
