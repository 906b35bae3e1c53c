"""Outlier detection and replacement using interquartile range (IQR) fences."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, get, size, struct, transform, when

from stationcast.functions.arrays import evaluate_once

# Fences are inclusive. The tolerance stops rounding errors from flagging boundary values.
_TOLERANCE = 1e-9


def fences(q1: Column, q3: Column, multiplier: float) -> tuple[Column, Column]:
    """Return the fences `q1 - multiplier * IQR` and `q3 + multiplier * IQR`."""
    margin = multiplier * (q3 - q1)
    return (q1 - margin).alias("lower_fence"), (q3 + margin).alias("upper_fence")


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether a value lies outside the fences."""
    return (value < lower - _TOLERANCE) | (value > upper + _TOLERANCE)


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Compute a quantile of a sorted array using linear interpolation."""
    position = (size(values) - 1) * quantile
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))


def sorted_fences(values: Column, multiplier: float) -> Column:
    """Return a struct with the `lower_fence` and `upper_fence` of a sorted array."""
    return struct(
        *fences(
            sorted_quantile(values, 0.25), sorted_quantile(values, 0.75), multiplier
        )
    )


def replace_outliers(column: str, bounds: Column, replacement: Column) -> Column:
    """Replace array values outside `bounds`, a struct returned by `sorted_fences`."""

    def apply_replacement(params: Column) -> Column:
        is_outlier = _outlier_predicate(params["bounds"])
        return transform(
            column, lambda x: when(is_outlier(x), params["instead"]).otherwise(x)
        )

    return evaluate_once(
        struct(bounds.alias("bounds"), replacement.alias("instead")), apply_replacement
    )


def count_outliers(column: str, bounds: Column) -> Column:
    """Count array values outside `bounds`, a struct returned by `sorted_fences`."""
    return evaluate_once(
        bounds, lambda b: size(F.filter(column, _outlier_predicate(b)))
    )


def _outlier_predicate(bounds: Column) -> Callable[[Column], Column]:
    return lambda value: is_outside(value, bounds["lower_fence"], bounds["upper_fence"])
