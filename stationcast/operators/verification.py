"""Verify published forecasts against later station observations rather than imputed values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from stationcast.operators.cleaning import get_usable_reports
from stationcast.operators.daily_calendar import STATION_DAY
from stationcast.operators.ranking import exact_medians
from stationcast.operators.updates import UPDATE_ORDER, get_latest_updates


def with_actual_values(
    forecasts: DataFrame, feed: DataFrame, target: str = "tmax"
) -> DataFrame:
    """Add `actual`, `abs_error` and `in_band` to each forecast day.

    The actual value comes from the day's latest raw update with a numeric target. The band is
    `median` +/- `std`. All three columns are null for days without an observation.
    """
    updates = get_usable_reports(
        feed.select(*STATION_DAY, *UPDATE_ORDER, target), target
    )
    actuals = get_latest_updates(updates).selectExpr(
        "station AS item_id", "obs_date AS forecast_date", f"{target} AS actual"
    )
    return forecasts.join(actuals, ["item_id", "forecast_date"], "left").selectExpr(
        *forecasts.columns,
        "actual",
        "abs(median - actual) AS abs_error",
        "abs(median - actual) <= std AS in_band",
    )


def summarize_verification_by_step(verified_df: DataFrame) -> DataFrame:
    """Compute the verified row count, median absolute error and band coverage per step `h`."""
    observed_df = verified_df.filter("abs_error IS NOT NULL")
    counts = observed_df.groupBy("h").agg(
        count("*").alias("n_verified"), expr("avg(int(in_band))").alias("share_in_band")
    )
    return counts.join(
        exact_medians(observed_df, ["h"], "abs_error", "median_error"), "h"
    )
