"""Inference and evaluation for linear lag models saved as `(model_name, lag_days, weight)` rows.

A prediction is the weighted sum of lagged values, zero-filled where they are missing or precede
the start of the series. The weight at lag 0 is the intercept.
"""

import json
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)

from stationcast.functions.arrays import slice_before
from stationcast.functions.errors import mae
from stationcast.functions.tensors import iter_arrays
from stationcast.models.lag_regression import INTERCEPT, iter_example_blocks
from stationcast.operators.deduplication import first_per_key
from stationcast.operators.packing import with_start_and_length
from stationcast.settings import HORIZON

# Maximum number of models sent to the tasks at once; the rest are applied in additional passes.
MODELS_PER_PASS = 128

# Validation errors within this tolerance are treated as tied.
_TIE = 1e-9

# Maps model name to {lag: weight}.
Models = dict[str, dict[int, float]]


def forecast_recursively(
    series: DataFrame, models: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return each model's `forecast` and the `truth` for the last `horizon` days of each series.

    Lags within the horizon use the model's own predictions, so there is no target leakage.
    """
    past_value_sql = "nanvl(nvl(get(past, size(past) + step - term.lag), 0F), 0F)"
    value = f"""CASE
        WHEN term.lag = {INTERCEPT} THEN 1
        WHEN term.lag <= step THEN made[step - term.lag]
        ELSE {past_value_sql}
    END"""
    forecast_sql = f"""aggregate(
        sequence(0, {horizon - 1}),
        CAST(array() AS array<double>),
        (made, step) ->
            array_append(made, aggregate(terms, 0D, (total, term) -> total + term.weight * {value}))
    )"""
    schema = "array<struct<model_name: string, terms: array<struct<lag: int, weight: double>>>>"
    origin = col("n_days") - horizon

    def attach_models(group: Models) -> DataFrame:
        model_records = [
            {
                "model_name": name,
                "terms": [{"lag": k, "weight": w} for k, w in weights.items()],
            }
            for name, weights in group.items()
        ]
        windows = with_start_and_length(series).filter(origin > 0)
        return windows.select(
            "item_id",
            "split",
            date_add("start_date", origin).alias("forecast_start"),
            F.slice("target", -horizon, horizon).alias("truth"),
            slice_before("target", origin, max(_distinct_lags(group), default=0)).alias(
                "past"
            ),
        ).select("*", inline(from_json(lit(json.dumps(model_records)), schema)))

    forecasts = _apply_in_batches(models, attach_models).withColumn(
        "forecast", expr(forecast_sql)
    )
    return forecasts.drop("past", "terms")


def select_on_validation(
    series: DataFrame, models: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Select the model with the lowest validation MAE for each item and report its test MAE.

    Ties are broken by model name in ascending order.
    """
    forecasts = forecast_recursively(
        series.filter("split IN ('validation', 'test')"), models, horizon
    )
    errors = (
        forecasts.withColumn("mae", mae("forecast", "truth"))
        .groupBy("item_id", "model_name")
        .agg(
            expr("max(if(split = 'validation', mae, NULL))").alias("validation_mae"),
            expr("max(if(split = 'test', mae, NULL))").alias("test_mae"),
        )
    )
    min_mae = F.min("validation_mae").over(Window.partitionBy("item_id"))
    best = errors.withColumn("is_best", col("validation_mae") <= min_mae + _TIE).filter(
        "is_best"
    )
    return first_per_key(best.drop("is_best"), ["item_id"], ["model_name"])


def compute_one_step_loss(series: DataFrame, models: DataFrame) -> DataFrame:
    """Compute one-day-ahead MSE and MAE per model and split over all observed days."""

    def score_models(group: Models) -> DataFrame:
        names, lags = list(group), _distinct_lags(group)
        weights = np.array(
            [[group[name].get(lag, 0.0) for lag in lags] for name in names]
        )

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[str, np.ndarray] = {}
            for batch in batches if names else ():
                for split, target in zip(
                    batch["split"].to_pylist(), iter_arrays(batch["target"])
                ):
                    n_points, sum_sq, sum_abs = sums.setdefault(
                        split, np.zeros((3, len(names)))
                    )
                    for features, labels in iter_example_blocks(target, lags):
                        errors = weights @ features - labels
                        n_points += len(labels)
                        sum_sq += np.square(errors).sum(axis=1)
                        sum_abs += np.abs(errors).sum(axis=1)
            for split, totals in sums.items():
                columns = ["model_name", "split", "points", "squared", "absolute"]
                yield pa.record_batch([names, [split] * len(names), *totals], columns)

        schema = "model_name string, split string, points double, squared double, absolute double"
        return series.select("split", "target").mapInArrow(sum_errors, schema)

    return (
        _apply_in_batches(models, score_models)
        .filter("points > 0")
        .groupBy("model_name", "split")
        .agg(
            expr("sum(bigint(points))").alias("n_points"),
            expr("sum(squared) / sum(points)").alias("mse"),
            expr("sum(absolute) / sum(points)").alias("mae"),
        )
    )


def _distinct_lags(group: Models) -> list[int]:
    return sorted({lag for weights in group.values() for lag in weights})


def _apply_in_batches(
    models: DataFrame, apply_fn: Callable[[Models], DataFrame]
) -> DataFrame:
    """Call `apply_fn` on batches of up to `MODELS_PER_PASS` models and union the results."""
    weights = sort_array(collect_set(struct("lag_days", "weight")))
    rows = models.groupBy("model_name").agg(weights).toLocalIterator()
    named_models = ((name, dict(terms)) for name, terms in rows)
    results = [
        apply_fn(dict(group)) for group in batched(named_models, MODELS_PER_PASS)
    ]
    return reduce(DataFrame.unionByName, results or [apply_fn({})])
