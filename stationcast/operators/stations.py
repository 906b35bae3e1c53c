"""Summarize each station's report history and check that it is sufficient to build a series.

Distinct days are counted with a bitmap, 64 days per word. Duplicate reports are pre-aggregated
before the shuffle, and a station's words are distributed across tasks, so a station with a very
large number of reports does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from stationcast.operators.cleaning import parse_reports
from stationcast.operators.daily_calendar import calendar_partition_count, station_days
from stationcast.operators.ranking import with_rank
from stationcast.settings import STATION_ATTRIBUTES, PreparationRules
from stationcast.storage.scratch import checkpointed

KEPT = "kept"
SHORT_HISTORY = "short_history"
DUPLICATE_DATE = "duplicate_date"
TOO_SHORT_TO_SPLIT = "too_short_to_split"

# A station is a hot key if its usable report count exceeds its calendar days by more than this.
_SPARE_REPORTS = 1000
# Maximum number of hot stations to filter by ID with an IN list.
_MAX_RESENDERS = 1000


def aggregate_station_histories(
    reports: DataFrame, target: str = "tmax", order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Count parsed reports per station. Reports with a null station form their own group.

    A report is usable if it has a date and a target value. The date range and `calendar_days` cover
    usable reports only. Name and location, if those columns exist, come from the first report by
    `order_by` on the earliest usable day.
    """
    attributes = [name for name in STATION_ATTRIBUTES if name in reports.columns]
    report_sql = (
        f"if(day IS NULL, NULL, struct(day, {', '.join([*order_by, *attributes])}))"
    )
    # Aggregate in two stages: per station and bitmap word, then per station.
    aggregations = {
        "raw_rows": ("count(*)", F.sum),
        "dated_rows": ("count(obs_date)", F.sum),
        "usable_rows": ("count(day)", F.sum),
        "usable_days": (
            "nvl(bit_count(bit_or(1L << (unix_date(day) & 63))), 0)",
            F.sum,
        ),
        "first_date": ("min(day)", F.min),
        "last_date": ("max(day)", F.max),
        "first_report": (f"min({report_sql})", F.min),
    }
    return (
        reports.withColumn("day", expr(f"if({target} IS NULL, NULL, obs_date)"))
        .groupBy("station", expr("unix_date(day) >> 6"))
        .agg(
            *[
                expr(f"{partial_agg} AS {name}")
                for name, (partial_agg, _) in aggregations.items()
            ]
        )
        .groupBy("station")
        .agg(
            *[
                final_agg(name).alias(name)
                for name, (_, final_agg) in aggregations.items()
            ]
        )
        .selectExpr(
            "* EXCEPT (first_report)",
            "nvl(datediff(last_date, first_date) + 1, 0) AS calendar_days",
            *[f"first_report.{name}" for name in attributes],
        )
    )


def station_status(rules: PreparationRules) -> Column:
    """Return `kept` or the rejection reason for a row of `aggregate_station_histories`."""
    history_length = col("usable_rows" if rules.legacy else "usable_days")
    status = when(history_length < rules.min_history, SHORT_HISTORY)
    if rules.legacy:
        status = status.when(expr("usable_rows > usable_days"), DUPLICATE_DATE)
    no_training_day = col("calendar_days") <= 2 * rules.horizon
    return status.when(no_training_day, TOO_SHORT_TO_SPLIT).otherwise(KEPT)


def screen_raw_reports(
    raw: DataFrame,
    rules: PreparationRules = PreparationRules(),
    order_by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Return each station's history and `status`. The null-station group has a null status."""
    return _with_status(
        aggregate_station_histories(parse_reports(raw), rules.target, order_by), rules
    )


def deduplicate_with_counts(
    raw: DataFrame, target: str, order_by: Sequence[str], by_station: bool = False
) -> DataFrame:
    """Parse reports and keep the first usable one per station-day, with source row counts.

    A station's unusable reports are counted in an extra row with a null date. The result has
    everything preparation needs from the raw reports, so later steps do not parse them again.

    With `by_station`, reports are counted first and then deduplicated in the tasks that will
    densify their stations' calendars. This adds a three-column scan but avoids reshuffling the days.
    """
    usable_date = when(isnotnull(target), col("obs_date"))
    has_date = isnotnull("obs_date").cast("int")
    reports = parse_reports(raw).withColumns(
        {"dated": has_date, "obs_date": usable_date}
    )
    raw_rows = count("*")
    if by_station:
        totals = checkpointed(_count_station_reports(reports))
        reports = _repartition_by_station(
            parse_reports(raw, "obs_date", target), totals, order_by
        )
        raw_rows = F.sum("copies")
    days = station_days(reports, order_by, raw_rows=raw_rows, dated_rows=F.sum("dated"))
    return days.drop("copies", "dated", *order_by)


def _count_station_reports(reports: DataFrame) -> DataFrame:
    """Count reports per station. Expects `obs_date` to be null for unusable reports."""
    return reports.groupBy("station").agg(
        expr("count(obs_date) AS usable"),
        expr("count(*) - count(obs_date) AS unusable"),
        expr("sum(dated) - count(obs_date) AS without_target"),
        expr("nvl(datediff(max(obs_date), min(obs_date)) + 1, 0) AS calendar_days"),
    )


def _repartition_by_station(
    usable_df: DataFrame, totals: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Repartition by station. Each row represents `copies` reports, of which `dated` have a date.

    To limit skew, no station contributes many more rows than it has calendar days: its unusable
    reports collapse to one row, and hot stations are first deduplicated to one row per day. If
    there are too many hot stations for an IN list, every station is deduplicated first.
    """
    is_hot = col("usable") > col("calendar_days") + _SPARE_REPORTS
    hot_stations = [
        row.station for row in totals.filter(is_hot).take(_MAX_RESENDERS + 1)
    ]
    estimated_rows = greatest("calendar_days", when(~is_hot, col("usable")), lit(1))
    total_rows, n_unusable = totals.agg(
        F.sum(estimated_rows), F.sum("unusable")
    ).first()

    needs_dedup = (
        _is_in_stations(hot_stations)
        if len(hot_stations) <= _MAX_RESENDERS
        else lit(True)
    )
    deduplicated_df = station_days(
        usable_df.filter(needs_dedup), order_by, copies=count("*")
    )
    remaining_df = usable_df.filter(~needs_dedup.eqNullSafe(True)).withColumn(
        "copies", lit(1)
    )
    df = remaining_df.unionByName(deduplicated_df).withColumn("dated", col("copies"))
    unusable_df = totals.filter("unusable > 0").selectExpr(
        "station", "unusable AS copies", "without_target AS dated"
    )
    if n_unusable:
        df = df.unionByName(unusable_df, allowMissingColumns=True)
    return df.repartition(
        calendar_partition_count(df.sparkSession, total_rows or 0), "station"
    )


def _is_in_stations(stations: Sequence[str | None]) -> Column:
    is_listed = col("station").isin(
        [station for station in stations if station is not None]
    )
    return is_listed | isnull("station") if None in stations else is_listed


def screen_deduplicated_days(days: DataFrame, rules: PreparationRules) -> DataFrame:
    """Compute the result of `screen_raw_reports` from the output of `deduplicate_with_counts`."""
    attributes = [name for name in STATION_ATTRIBUTES if name in days.columns]
    aggregations = [
        "sum(raw_rows) AS raw_rows",
        "sum(dated_rows) AS dated_rows",
        "sum(if(obs_date IS NULL, 0, raw_rows)) AS usable_rows",
        "count(obs_date) AS usable_days",
        "min(obs_date) AS first_date",
        "max(obs_date) AS last_date",
        "nvl(datediff(max(obs_date), min(obs_date)) + 1, 0) AS calendar_days",
        *[f"min_by({name}, obs_date) AS {name}" for name in attributes],
    ]
    return _with_status(days.groupBy("station").agg(*map(expr, aggregations)), rules)


def _with_status(histories: DataFrame, rules: PreparationRules) -> DataFrame:
    return histories.withColumn(
        "status", when(isnotnull("station"), station_status(rules))
    )


def catalog(screened_df: DataFrame) -> DataFrame:
    """Return the stations that passed screening, with their rank by station ID as `category`."""
    return with_rank(screened_df.filter(f"status = '{KEPT}'"), "station", "category")


def rejected(screened_df: DataFrame) -> DataFrame:
    """Return the stations that failed screening."""
    return screened_df.filter(f"status != '{KEPT}'")


def count_by_stage(screened_df: DataFrame, horizon: int) -> DataFrame:
    """Count the rows and stations left after each preparation stage, from screening output only."""
    stages = {
        "raw": ("raw_rows", "true"),
        "identified": ("dated_rows", "station IS NOT NULL"),
        "has_target": ("usable_rows", "station IS NOT NULL"),
        "distinct_days": ("usable_days", "station IS NOT NULL"),
        "long_enough": ("usable_days", f"status = '{KEPT}'"),
        "dense": ("calendar_days", f"status = '{KEPT}'"),
        "validation": (f"calendar_days - {horizon}", f"status = '{KEPT}'"),
        "train": (f"calendar_days - {2 * horizon}", f"status = '{KEPT}'"),
    }
    totals = [
        f"""('{stage}' AS stage,
            nvl(sum({row_count}) FILTER (WHERE {condition}), 0) AS n_rows,
            count(station) FILTER (WHERE {condition} AND {row_count} > 0) AS n_stations)"""
        for stage, (row_count, condition) in stages.items()
    ]
    return screened_df.selectExpr(f"array({', '.join(totals)}) AS stages").select(
        inline("stages")
    )
