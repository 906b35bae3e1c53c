"""Build and convert series records, which store a station's full daily history in one array."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    get,
    posexplode,
    transform,
)
from pyspark.sql.types import ArrayType

from stationcast.functions.arrays import nan_to_null, null_to_nan
from stationcast.operators.lookup import LookupTable
from stationcast.operators.ranking import with_rank
from stationcast.settings import LOCATION_COLUMNS


def as_floats(values: Column | str) -> Column:
    """Convert an array to its storage format: floats, with nulls replaced by NaN."""
    return transform(values, null_to_nan)


def to_series_records(
    stations: DataFrame, catalog: DataFrame, target: Column
) -> DataFrame:
    """Build series records with the given target for the aggregated stations in the catalog."""
    static_features = LookupTable(
        catalog.select("station", "category", *LOCATION_COLUMNS), ["station"]
    )
    return static_features.join_series(stations).select(
        col("station").alias("item_id"),
        col("start_date").cast("timestamp_ntz").alias("start_ts"),
        target.alias("target"),
        array("category").alias("feat_static_cat"),
        as_floats(array(*LOCATION_COLUMNS)).alias("feat_static_real"),
    )


def is_multivariate(df: DataFrame, column: str) -> bool:
    """Return whether the column is a nested array, with one daily series per weather element."""
    return isinstance(df.schema[column].dataType.elementType, ArrayType)


def map_variates(
    df: DataFrame, column: str, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to the column's array of daily values, or to each array if multivariate."""
    if is_multivariate(df, column):
        return transform(column, lambda values: func(values))
    return func(col(column))


def with_start_and_length(series: DataFrame) -> DataFrame:
    """Add `start_date`, the date of each series' first value, and its length `n_days`."""
    values_sql = "get(target, 0)" if is_multivariate(series, "target") else "target"
    return series.withColumns(
        {"start_date": expr("date(start_ts)"), "n_days": expr(f"size({values_sql})")}
    )


def explode_series(series: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode to one row per value, with its index `t` and date. Missing values become null."""
    days = with_start_and_length(series).select(
        "*", posexplode("target").alias("t", "value")
    )
    return days.select(
        *keep_columns,
        "t",
        date_add("start_date", "t").alias("obs_date"),
        nan_to_null("value").alias("value"),
    )


def to_forecast_records(series: DataFrame) -> DataFrame:
    """Convert one split's series to forecaster input, with dates, NaN for gaps and one category.

    A missing category defaults to the series' rank by `item_id`.
    """
    stored_category = get("feat_static_cat", 0)
    ranks = with_rank(
        series.select("item_id", stored_category.alias("stored")), "item_id", "rank"
    )
    defaults = LookupTable(
        ranks.filter("stored IS NULL").select("item_id", "rank"), ["item_id"]
    )
    return with_start_and_length(defaults.join(series, "left", ["item_id"])).select(
        "item_id",
        "start_date",
        expr("date_add(start_date, nullif(n_days, 0) - 1)").alias("end_date"),
        "n_days",
        as_floats("target").alias("target"),
        array(coalesce(stored_category, "rank")).alias("feat_static_cat"),
        "feat_static_real",
    )
