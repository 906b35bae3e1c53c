"""Incrementally update stored station-days and prepared series from the daily feed.

The archive is parsed once. Each subsequent feed reads only the affected years or station buckets,
writes only the changed days, and rebuilds only the series of its own stations. Every step is
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import updates
from stationcast.operators.cleaning import (
    get_valid_reports,
    get_rejected_reports,
    get_usable_reports,
)
from stationcast.operators.daily_calendar import (
    STATION_DAY,
    station_days,
    filter_by_min_history,
)
from stationcast.operators.imputation import impute
from stationcast.schemas import DAILY_UPDATES
from stationcast.settings import ELEMENTS, PreparationRules
from stationcast.sources.keyed_table import KeyedTable, hash_partitioning
from stationcast.storage.scratch import temporary_tables


def day_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the station-day table: all elements plus `origin` (archive, updated or inserted)."""
    path = f"{folder}/station_days"
    schema = updates.layout(ELEMENTS)
    return KeyedTable(
        spark, path, schema, STATION_DAY, partition="year(obs_date)", daily=True
    )


def quarantined_updates_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of messages rejected by `merge_updates`, with the rejection reason."""
    schema = f"{DAILY_UPDATES}, reason string"
    return KeyedTable(spark, f"{folder}/set_aside", schema, ["update_id"])


def series_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of prepared series, where `refreshed` flags those rebuilt from the feed."""
    schema = "item_id string, start_date date, target array<float>, refreshed boolean"
    return KeyedTable(
        spark,
        f"{folder}/series",
        schema,
        ["item_id"],
        partition=hash_partitioning("item_id"),
    )


def store_archive(raw: DataFrame, folder: str) -> None:
    """Initialize `day_table` with the first report for each station-day in the archive."""
    days = station_days(get_valid_reports(raw))
    day_table(raw.sparkSession, folder).replace(updates.to_archive_rows(days, ELEMENTS))


def merge_updates(feed: DataFrame, folder: str) -> None:
    """Upsert valid feed messages into `day_table` and quarantine the rest."""
    quarantined_updates_table(feed.sparkSession, folder).upsert(
        get_rejected_reports(feed).distinct()
    )
    table = day_table(feed.sparkSession, folder)
    with temporary_tables(feed.sparkSession, "feed") as materialize:
        messages = materialize(get_valid_reports(feed))
        table.upsert(
            updates.compute_upserts(table.read(near=messages), messages, ELEMENTS)
        )


def initialize_series_table(
    raw: DataFrame, folder: str, rules: PreparationRules = PreparationRules()
) -> None:
    """Initialize `series_table` from the archive and save the observed values for refreshes."""
    observed = _observed_values_table(raw.sparkSession, folder, rules)
    days = station_days(get_usable_reports(raw, rules.target))
    observed.replace(updates.to_archive_rows(days, [rules.target]))
    series = _prepare_series(observed.read(), rules, refreshed=False)
    series_table(raw.sparkSession, folder).replace(series)


def refresh_series(
    feed: DataFrame, folder: str, rules: PreparationRules = PreparationRules()
) -> None:
    """Upsert feed messages that have a target value and rebuild the affected stations' series.

    Afterwards, `series_table` matches a full rebuild from the archive and all feeds so far.
    """
    observed = _observed_values_table(feed.sparkSession, folder, rules)
    with temporary_tables(feed.sparkSession, "feed") as materialize:
        messages = materialize(get_usable_reports(feed, rules.target))
        observed.upsert(
            updates.compute_upserts(observed.read(messages), messages, [rules.target])
        )
        affected_stations = messages.select("station").distinct()
        days = observed.read(near=messages).join(
            affected_stations, "station", "left_semi"
        )
        series_table(feed.sparkSession, folder).upsert(
            _prepare_series(days, rules, refreshed=True)
        )


def _observed_values_table(
    spark: SparkSession, folder: str, rules: PreparationRules
) -> KeyedTable:
    if rules.legacy:
        raise ValueError(
            "the legacy rules count repeated reports, which stored days do not keep"
        )
    path = f"{folder}/observed_{rules.target}"
    schema = updates.layout([rules.target])
    return KeyedTable(
        spark,
        path,
        schema,
        STATION_DAY,
        partition=hash_partitioning("station"),
        daily=True,
    )


def _prepare_series(
    days: DataFrame, rules: PreparationRules, refreshed: bool
) -> DataFrame:
    eligible_days = filter_by_min_history(
        days.select(*STATION_DAY, rules.target), rules.min_history
    )
    return impute(eligible_days, [rules.target], rules.fill).selectExpr(
        "station AS item_id",
        "start_date",
        f"CAST({rules.target} AS array<float>) AS target",
        f"{refreshed} AS refreshed",
    )
