"""Model inputs derived from whole series: masks, time features and lags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    date_add,
    expr,
    posexplode,
    size,
    transform,
)

from stationcast.functions.arrays import (
    is_present,
    last_non_missing,
    nan_to_null,
    observed_mask,
    index_range,
    non_missing_mean,
    zero_filled,
)
from stationcast.functions.calendar import TIME_FEATURES, age
from stationcast.operators.packing import (
    map_variates,
    explode_series,
    with_start_and_length,
)
from stationcast.operators.windows import (
    COVARIATES,
    extract_windows,
    every_horizon,
    static_fields,
)
from stationcast.settings import DAILY_LAGS, WindowSpec


def with_time_features(series: DataFrame, extend_by: int = 0) -> DataFrame:
    """Add `time_features`: one array per feature, covering each series plus `extend_by` days.

    Calendar features and age come first, followed by any daily covariates. Covariates are
    zero-filled where missing and zero-padded to the full length.
    """
    length = col("n_days") + extend_by

    def build_feature_array(feature_fn) -> Column:
        return transform(
            index_range(length), lambda t: feature_fn("start_date", t).cast("float")
        )

    def pad_or_truncate(covariate: Column) -> Column:
        padding = array_repeat(expr("0F"), length - size(covariate))
        return concat(zero_filled(F.slice(covariate, 1, length)), padding)

    features = array(*[build_feature_array(feature_fn) for feature_fn in TIME_FEATURES])
    if COVARIATES in series.columns:
        features = concat(features, transform(COVARIATES, pad_or_truncate))
    return with_start_and_length(series).withColumn("time_features", features)


def model_inputs(
    series: DataFrame, spec: WindowSpec = WindowSpec(), extend_by: int = 0
) -> DataFrame:
    """Return each series' zero-filled values, observed mask, time features and static features."""
    return with_time_features(series, extend_by).select(
        "item_id",
        "start_date",
        map_variates(series, "target", zero_filled).alias("values"),
        map_variates(series, "target", observed_mask).alias("observed_mask"),
        "time_features",
        *[
            col(source_col).alias(field)
            for field, source_col in static_fields(spec).items()
        ],
    )


def build_lag_rows(series: DataFrame, lags: Sequence[int] = DAILY_LAGS) -> DataFrame:
    """Return one row per series and day, with lagged values read directly from the target array."""
    return explode_series(_nan_to_null(series), "item_id", "target").select(
        "item_id",
        "t",
        "obs_date",
        "value",
        _lagged_values("target", "t", lags).alias("lags"),
    )


def build_multi_horizon_rows(
    series: DataFrame, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Build one labelled row per forecast origin and step, for tabular models.

    Features use only values before the origin, which prevents target leakage.
    """
    context = F.slice("past", -spec.context, spec.context)
    origins = extract_windows(
        _nan_to_null(series), "train", spec, every_horizon
    ).withColumns(
        {
            "last_value": last_non_missing(context),
            "context_mean": non_missing_mean(context),
        }
    )
    return (
        origins.select("*", posexplode("future").alias("step", "label"))
        .filter(is_present(col("label")))
        .select(
            "item_id",
            "split_point",
            expr("step + 1").alias("h"),
            date_add("forecast_start", "step").alias("label_date"),
            "label",
            age(expr("split_point + step")).alias("age"),
            "last_value",
            "context_mean",
            _lagged_values("past", f"{spec.past_length} + step", spec.lags).alias(
                "lags"
            ),
        )
    )


def _nan_to_null(series: DataFrame) -> DataFrame:
    """Replace NaN with null in `target` up front, to avoid repeating the check for each lag."""
    return series.withColumn("target", transform("target", nan_to_null))


def _lagged_values(array_col: str, index_sql: str, lags: Sequence[int]) -> Column:
    """Return the array's value at each lag before the given index, or null if out of bounds."""
    entries = ", ".join(f"get({array_col}, {index_sql} - {lag})" for lag in lags)
    return expr(f"array({entries})")
