"""Build and publish a dataset of gap-free daily series from raw station reports."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, expr, isnotnull

from stationcast.operators import cleaning, stations
from stationcast.operators.daily_calendar import (
    STATION_DAY,
    partition_station_days,
    densify,
    collect_station_arrays,
    explode_station_arrays,
)
from stationcast.operators.imputation import impute
from stationcast.operators.lookup import LookupTable
from stationcast.operators.packing import as_floats, to_series_records
from stationcast.operators.splits import split_series
from stationcast.plans.reports import write_report
from stationcast.schemas import MULTIVARIATE_SERIES
from stationcast.session import without_adaptive_plans
from stationcast.settings import (
    ELEMENTS,
    LOCATION_COLUMNS,
    PRECIPITATION,
    SPLITS,
    STATION_ATTRIBUTES,
    TEMPERATURES,
    PreparationRules,
)
from stationcast.sources.dataset import write_series
from stationcast.sources.station_csv import CSV_PATTERN, READING_ORDER, read_station_csv
from stationcast.sources.tables import conform_to_schema
from stationcast.sources.text_files import list_files, summarize_files
from stationcast.sources.versions import new_version, publish_table, write_parquet
from stationcast.storage.scratch import checkpointed, temporary_tables

REJECTED_STATIONS_DIR = "rejected_stations"
QUARANTINE_DIR = "set_aside"
PROCESSED_DAYS_DIR = "days"
STATIONS_DIR = "stations"


class _ScreeningResult(NamedTuple):
    """All stations with their status, plus the catalog and daily rows of the accepted stations."""

    stations: DataFrame
    catalog: DataFrame
    days: DataFrame


def fingerprint_inputs(
    spark: SparkSession, input_folder: str, rules: PreparationRules, pattern: str
) -> dict:
    """Fingerprint the input files and rules. Adding, removing or rewriting a file changes it."""
    file_summary = summarize_files(list_files(spark, input_folder, pattern))
    return {
        "folder": input_folder,
        "pattern": pattern,
        "files": file_summary,
        **asdict(rules),
    }


def prepare_from_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: PreparationRules = PreparationRules(),
    pattern: str = CSV_PATTERN,
    daily_table: bool = False,
) -> dict:
    """Publish a new dataset version from a folder of station CSV files and return the report.

    Rows without a station or valid date are quarantined, and rejected stations are listed with a
    reason. Both are written alongside the dataset. With `daily_table`, also writes the processed
    daily rows for all elements and a station summary. Raises ValueError if no station qualifies.
    """
    inputs = fingerprint_inputs(spark, input_folder, rules, pattern)
    columns = (
        (*STATION_ATTRIBUTES, *ELEMENTS) if daily_table else _dataset_columns(rules)
    )
    lines = read_station_csv(spark, input_folder, pattern)
    with (
        temporary_tables(spark, "lines", daily=True) as materialize,
        new_version(spark, output_folder) as version,
    ):
        # Parse the CSV once, so later passes read only the columns they need.
        raw = materialize(lines.select(*READING_ORDER, *STATION_DAY, *columns))
        # Use a single scan for both the quarantined rows and the file count per station.
        file_refs = checkpointed(_get_station_file_refs(raw)) if daily_table else raw
        quarantined = cleaning.get_rejected_reports(
            file_refs.filter("line IS NOT NULL")
        )
        quarantined.write.parquet(f"{version}/{QUARANTINE_DIR}")
        screening = _deduplicate_and_screen(raw, columns, rules, READING_ORDER)
        counts = _write_rejected_stations(screening, version, rules)
        elements = ELEMENTS if daily_table else [rules.target]
        imputed = impute(screening.days, elements, rules.fill, rules.legacy)
        if daily_table:
            imputed = materialize(imputed)
            _write_days(imputed, screening, version)
            _build_station_summary(file_refs, screening).write.parquet(
                f"{version}/{STATIONS_DIR}"
            )
        counts |= _write_dataset(imputed, screening, version, rules, counts)
        return write_report(spark, version, inputs=inputs, **counts)


def prepare_from_reports(
    raw: DataFrame,
    output_folder: str,
    rules: PreparationRules = PreparationRules(),
    order_by: Sequence[str] = ("line_id",),
) -> dict:
    """Like `prepare_from_files`, for a DataFrame of raw reports whose read order is `order_by`."""
    with new_version(raw.sparkSession, output_folder) as version:
        screening = _deduplicate_and_screen(
            raw, _dataset_columns(rules), rules, order_by
        )
        counts = _write_rejected_stations(screening, version, rules)
        imputed = impute(screening.days, [rules.target], rules.fill, rules.legacy)
        counts |= _write_dataset(imputed, screening, version, rules, counts)
        return write_report(raw.sparkSession, version, inputs=asdict(rules), **counts)


def write_processed_days(
    raw: DataFrame,
    output_folder: str,
    rules: PreparationRules = PreparationRules(),
    order_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Write and return accepted stations' daily rows in the clean schema, imputing all elements."""
    with new_version(raw.sparkSession, output_folder) as version:
        screening = _deduplicate_and_screen(
            raw, (*STATION_ATTRIBUTES, *ELEMENTS), rules, order_by, by_station=True
        )
        counts = _write_rejected_stations(screening, version, rules)
        imputed = impute(screening.days, ELEMENTS, rules.fill, rules.legacy)
        saved_days = _write_days(imputed, screening, version)
        write_report(raw.sparkSession, version, inputs=asdict(rules), **counts)
    return saved_days


def write_multivariate_series(
    raw: DataFrame,
    output_folder: str,
    rules: PreparationRules = PreparationRules(),
    elements: Sequence[str] = (*TEMPERATURES, PRECIPITATION),
    order_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Write and return one record per accepted station, with one target array per element.

    Missing values are not imputed. They remain NaN for models that mask them.
    """
    screening = _deduplicate_and_screen(
        raw, (*LOCATION_COLUMNS, *elements), rules, order_by
    )
    arrays = collect_station_arrays(densify(screening.days), elements)
    series = to_series_records(
        arrays, screening.catalog, array(*map(as_floats, elements))
    )
    return publish_table(conform_to_schema(series, MULTIVARIATE_SERIES), output_folder)


def _dataset_columns(rules: PreparationRules) -> list[str]:
    return [
        *LOCATION_COLUMNS,
        *sorted({rules.target, "tmax", "tmin"} if rules.legacy else {rules.target}),
    ]


def _deduplicate_and_screen(
    raw: DataFrame,
    columns: Sequence[str],
    rules: PreparationRules,
    order_by: Sequence[str],
    by_station: bool = False,
) -> _ScreeningResult:
    """Deduplicate and count reports by station-day, then screen stations against the rules."""
    projected = raw.select(
        *order_by, *STATION_DAY, *dict.fromkeys([*columns, rules.target])
    )
    deduplicated = stations.deduplicate_with_counts(
        projected, rules.target, order_by, by_station
    )
    # Checkpointing an adaptive (AQE) plan loses its partitioning and sort order metadata.
    with without_adaptive_plans(raw.sparkSession) if by_station else nullcontext():
        deduplicated = checkpointed(deduplicated)
    screened = checkpointed(stations.screen_deduplicated_days(deduplicated, rules))
    accepted = screened.filter(col("status") == stations.KEPT)
    days = deduplicated.select(
        *STATION_DAY, *(name for name in ELEMENTS if name in projected.columns)
    )
    accepted_days = partition_station_days(
        accepted, days.filter("obs_date IS NOT NULL"), in_place=by_station
    )
    return _ScreeningResult(screened, stations.catalog(screened), accepted_days)


def _write_rejected_stations(
    screening: _ScreeningResult, version: str, rules: PreparationRules
) -> dict:
    """Write the rejected stations and return row and station counts per stage."""
    stations.rejected(screening.stations).write.parquet(
        f"{version}/{REJECTED_STATIONS_DIR}"
    )
    stages = stations.count_by_stage(screening.stations, rules.horizon).collect()
    counts = {
        "rows": {stage.stage: stage.n_rows for stage in stages},
        "stations": {stage.stage: stage.n_stations for stage in stages},
    }
    if counts["stations"]["dense"] == 0:
        raise ValueError(
            f"no station qualifies; the reasons are in {version}/{REJECTED_STATIONS_DIR}"
        )
    return counts


def _get_station_file_refs(raw: DataFrame) -> DataFrame:
    """Keep rows without a station or valid date, and deduplicate the rest by file and station.

    In the deduplicated rows, all other columns are null, including `line`.
    """
    detail_columns = [
        name for name in raw.columns if name not in ("file_path", "station")
    ]
    flagged = raw.withColumn("_faulty", isnotnull(cleaning.rejection_reason()))
    masked = flagged.withColumns(
        {name: expr(f"if(_faulty, {name}, NULL)") for name in detail_columns}
    )
    # Strings must be keys to get a hash rather than sort aggregate; numeric keys would lose -0.0.
    dedup_keys = [name for name in raw.columns if name not in LOCATION_COLUMNS]
    return masked.drop("_faulty").dropDuplicates(dedup_keys)


def _build_station_summary(
    file_refs: DataFrame, screening: _ScreeningResult
) -> DataFrame:
    """Return each station's history, status and source file count."""
    file_counts = file_refs.groupBy("station").agg(
        count_distinct("file_path").alias("n_files")
    )
    return screening.stations.join(file_counts, "station")


def _write_days(
    imputed: DataFrame, screening: _ScreeningResult, version: str
) -> DataFrame:
    attributes = LookupTable(
        screening.catalog.select("station", *STATION_ATTRIBUTES), ["station"]
    )
    days = explode_station_arrays(attributes.join_series(imputed), ELEMENTS)
    return write_parquet(
        cleaning.to_clean_schema(days), f"{version}/{PROCESSED_DAYS_DIR}"
    )


def _write_dataset(
    imputed: DataFrame,
    screening: _ScreeningResult,
    version: str,
    rules: PreparationRules,
    counts: dict,
) -> dict:
    series = to_series_records(imputed, screening.catalog, as_floats(rules.target))
    write_series(
        split_series(series, rules.horizon), version, rules.target, rules.horizon
    )
    return {"series": dict.fromkeys(SPLITS, counts["stations"]["dense"])}
