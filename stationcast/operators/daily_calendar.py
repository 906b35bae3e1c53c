"""Deduplicate reports into station-days and build dense daily calendars.

Reports are first deduplicated by station and date, a key that distributes even heavily skewed
stations across all partitions. After that, a station's row count is bounded by its calendar
length, and all window functions over it share one shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    first,
    lead,
    percentile,
)

from stationcast.functions.arrays import collect_sorted
from stationcast.operators.deduplication import first_per_key
from stationcast.session import get_initial_shuffle_partitions
from stationcast.settings import ELEMENTS, MIN_HISTORY_DAYS, STATION_ATTRIBUTES

STATION_DAY = ("station", "obs_date")

_CALENDAR_DAYS_PER_TASK = 400_000


def station_date_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by date."""
    return Window.partitionBy("station").orderBy("obs_date")


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set a whole-partition frame, evaluated in the same pass as the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def station_median(value: Column | str) -> Column:
    """Return a window expression for the exact per-station median of `value`."""
    return percentile(value, 0.5).over(with_unbounded_frame(station_date_window()))


def station_days(
    reports: DataFrame, order_by: Sequence[str] = ("line_id",), **aggregates: Column
) -> DataFrame:
    """Keep the first report per station and date, with `aggregates` over all that day's reports."""
    return first_per_key(reports, STATION_DAY, order_by, **aggregates)


def filter_by_min_history(
    days: DataFrame, min_history: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Keep the rows of stations with at least `min_history` days."""
    with_counts = days.withColumn(
        "_days", count("*").over(with_unbounded_frame(station_date_window()))
    )
    return with_counts.filter(col("_days") >= min_history).drop("_days")


def calendar_partition_count(spark: SparkSession, calendar_days: int) -> int:
    """Return the partition count for the given total number of calendar days."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_initial_shuffle_partitions(spark)
    )
    return max(math.ceil(calendar_days / _CALENDAR_DAYS_PER_TASK), min_partitions)


def partition_station_days(
    histories: DataFrame, days: DataFrame, in_place: bool = False
) -> DataFrame:
    """Filter `days` to the stations in `histories`, sizing partitions by total calendar length.

    `histories` has one row per station, with its `calendar_days`. Spark would size partitions by
    the compressed bytes of the observed days, a poor estimate of the dense calendars to be sorted.
    Set `in_place` if `days` is already partitioned by station using `calendar_partition_count`.
    """
    if in_place:
        return days.join(
            histories.select("station").hint("shuffle_hash"), "station", "left_semi"
        )
    total_days = histories.agg(F.sum("calendar_days")).first()[0] or 0
    station_ids = histories.select("station")
    num_partitions = math.ceil(total_days / _CALENDAR_DAYS_PER_TASK)
    if num_partitions <= 1:
        return days.join(station_ids, "station", "left_semi")
    parallelism = days.sparkSession.sparkContext.defaultParallelism
    repartitioned = days.repartition(max(num_partitions, parallelism), "station")
    # Use an inner join: Spark would push a semi join below the repartition and shuffle twice.
    return repartitioned.join(station_ids.hint("shuffle_hash"), "station")


def densify(days: DataFrame) -> DataFrame:
    """Return one row per day from each station's first date to its last.

    Added rows have `observed` set to false and null elements. The first day's station name and
    location apply to all rows. Each row is exploded over the following gap, avoiding a calendar join.
    """
    elements = [name for name in ELEMENTS if name in days.columns]
    attributes = [name for name in STATION_ATTRIBUTES if name in days.columns]
    window = station_date_window()
    spans = days.withColumns(
        {"_next": lead("obs_date").over(window)}
        | {name: first(name).over(with_unbounded_frame(window)) for name in attributes}
    )
    day_offsets = F.expr(
        "explode(sequence(0, coalesce(datediff(_next, obs_date) - 1, 0)))"
    )
    return (
        spans.withColumn("_step", day_offsets)
        .withColumns(
            {"obs_date": date_add("obs_date", "_step"), "observed": F.expr("_step = 0")}
            | {name: F.expr(f"if(_step = 0, {name}, NULL)") for name in elements}
        )
        .drop("_next", "_step")
    )


def collect_station_arrays(
    calendar: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate a dense calendar to one row per station, with `start_date` and date-ordered arrays."""
    arrays = collect_sorted("obs_date", **{name: name for name in columns})
    # Extract the arrays inside the aggregation. In a later projection, they would be re-extracted
    # at every use, even once per day inside a lambda.
    return calendar.groupBy("station").agg(
        F.min("obs_date").alias("start_date"),
        *[arrays[name].alias(name) for name in columns],
        *[expr.alias(name) for name, expr in aggregates.items()],
    )


def explode_station_arrays(stations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode station arrays to one row per `obs_date`; the inverse of `collect_station_arrays`."""
    days = stations.withColumn(
        "_t", F.expr(f"explode(sequence(0, size({columns[0]}) - 1))")
    )
    values = {name: F.expr(f"{name}[_t]") for name in columns}
    return days.withColumns({"obs_date": date_add("start_date", "_t"), **values}).drop(
        "_t"
    )


def find_gaps(days: DataFrame, element: str = "tmax") -> DataFrame:
    """Return each station's missing date ranges, with the values before and after each gap."""
    window = station_date_window()
    candidate_gaps = days.select(
        "station",
        date_add("obs_date", 1).alias("gap_start"),
        lead(date_sub("obs_date", 1)).over(window).alias("gap_end"),
        col(element).alias(f"{element}_before"),
        lead(element).over(window).alias(f"{element}_after"),
    )
    return candidate_gaps.filter("gap_start <= gap_end").selectExpr(
        "station",
        "gap_start",
        "gap_end",
        "datediff(gap_end, gap_start) + 1 AS gap_days",
        f"{element}_before",
        f"{element}_after",
    )
