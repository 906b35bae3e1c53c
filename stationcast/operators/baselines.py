"""Baseline forecasts for benchmarking models."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    date_add,
    element_at,
    explode,
    expr,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_divide,
)

from stationcast.functions import errors
from stationcast.functions.arrays import (
    evaluate_once,
    last_non_missing,
    non_missing_sum_and_count,
    value_at,
    slice_before,
)
from stationcast.operators.packing import with_start_and_length
from stationcast.settings import HORIZON, NUM_SAMPLE_PATHS, WindowSpec


def seasonal_naive(
    series: DataFrame, periods: Sequence[int] = (1, 7, 365), horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series' last horizon by repeating the `period` days before it."""
    value_columns = {
        "prediction": value_at("target", expr("origin - period + (h - 1) % period")),
        "actual": value_at("target", expr("origin + h - 1")),
    }
    return (
        with_start_and_length(series)
        .withColumn("origin", col("n_days") - horizon)
        .withColumn("period", explode(lit(list(periods))))
        .filter("origin >= period")
        .withColumn("h", expr(f"explode(sequence(1, {horizon}))"))
        .withColumns(
            {name: value.cast("double") for name, value in value_columns.items()}
        )
        .selectExpr(
            "item_id",
            "period",
            "h",
            "date_add(start_date, origin + h - 1) AS forecast_date",
            *value_columns,
            "abs(prediction - actual) AS abs_error",
        )
    )


def rolling_origin_scores(
    series: DataFrame, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Score the last-value forecast at each rolling origin preceded by a full context.

    Origins are one horizon apart. Each block of days is aggregated once, and running totals over
    earlier blocks give each origin's MASE scale and last value. This is computed within each
    series' row, so no shuffle is needed.
    """
    horizon = spec.horizon
    origins = (
        with_start_and_length(series)
        .filter(col("n_days") >= spec.context + horizon)
        .withColumn("pasts", _cumulative_history_stats(horizon))
        .select("*", posexplode_outer("pasts").alias("blocks_before", "past"))
        .withColumn("fold", expr(f"int(n_days div {horizon}) + 1 - blocks_before"))
        .withColumn("origin", expr(f"n_days - {horizon} * fold"))
        .filter(col("origin") >= spec.context)
        .withColumn("truth", F.slice("target", col("origin") + 1, horizon))
    )
    forecast = array_repeat("past.last", horizon)
    return (
        origins.withColumn("mase_scale", try_divide("past.sum", "past.count"))
        .select(
            "item_id",
            "fold",
            date_add("start_date", "origin").alias("forecast_start"),
            errors.mae(forecast, "truth").alias("mae"),
            errors.smape(forecast, "truth").alias("smape"),
            "mase_scale",
        )
        .withColumn("mase", errors.mase(col("mae"), col("mase_scale")))
    )


def _cumulative_history_stats(horizon: int) -> Column:
    """Return cumulative statistics for each origin, oldest first, after an initial empty entry.

    Each entry holds the `sum` and `count` of day-to-day changes and the `last` non-missing value.
    """

    def summarize_block(values: Column) -> Column:
        change_stats = non_missing_sum_and_count(errors.changes(values))
        return struct(
            change_stats.alias("change"), last_non_missing(values).alias("last")
        )

    def append_running_stats(acc: Column, block: Column) -> Column:
        previous = element_at(acc, -1)
        totals = (
            (previous[name] + block["change"][name]).alias(name)
            for name in ("sum", "count")
        )
        last_value = coalesce(block["last"], previous["last"]).alias("last")
        return concat(acc, array(struct(*totals, last_value)))

    origins = expr(f"sequence(n_days % {horizon}, n_days - {horizon}, {horizon})")
    blocks = transform(
        origins, lambda end: summarize_block(slice_before("target", end, horizon + 1))
    )
    initial_stats = expr(
        "array(named_struct('sum', 0D, 'count', 0, 'last', double(NULL)))"
    )
    return aggregate(blocks, initial_stats, append_running_stats)


def replay_history(
    batch: dict[str, np.ndarray], paths: int = NUM_SAMPLE_PATHS
) -> np.ndarray:
    """Forecast by replaying history: path `s` is the window ending `s` days before the origin."""
    horizon = batch["future_time_features"].shape[1]
    history_windows = sliding_window_view(batch["past_values"], horizon, axis=1)
    return history_windows[:, ::-1][:, :paths]
