"""Nested train, validation and test splits.

All three start on a station's first day. Test ends on its last day, validation one horizon earlier
and train two horizons earlier, so each split's last horizon is held out from the previous split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr

from stationcast.operators.daily_calendar import (
    station_date_window,
    densify,
    with_unbounded_frame,
)
from stationcast.settings import HORIZON, SPLITS


def _explode_splits(horizon: int) -> Column:
    """Generate one row per `split`, with the number of trailing days to drop in `held_back`."""
    holdout_days = {split: i * horizon for i, split in enumerate(reversed(SPLITS))}
    map_entries = ", ".join(f"'{split}', {holdout_days[split]}" for split in SPLITS)
    return explode(expr(f"map({map_entries})")).alias("split", "held_back")


def split_series(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row per series and split. Each series must be longer than two horizons."""
    return (
        series.select("*", _explode_splits(horizon))
        .withColumn("target", expr("slice(target, 1, size(target) - held_back)"))
        .drop("held_back")
    )


def split_days(days: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the dense calendar for each split, for stations with at least one training day.

    `t` is the offset in days from the station's first date. `is_new` flags the days that are not in
    any smaller split; filtering on it gives disjoint splits.
    """
    station_window = with_unbounded_frame(station_date_window())
    days_with_bounds = days.withColumns(
        {
            "_first": F.min("obs_date").over(station_window),
            "_last": F.max("obs_date").over(station_window),
        }
    )
    days_left = datediff("_last", "obs_date")
    is_new = (col("split") == SPLITS[0]) | (days_left < col("held_back") + horizon)
    return (
        densify(days_with_bounds.filter(datediff("_last", "_first") >= 2 * horizon))
        .select("*", _explode_splits(horizon))
        .filter(days_left >= col("held_back"))
        .withColumns({"t": datediff("obs_date", "_first"), "is_new": is_new})
        .drop("_first", "_last", "held_back")
    )
