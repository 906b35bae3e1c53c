"""Impute nulls in arrays of daily values from neighbouring values.

Each function takes the name of an array column. Estimates are computed only for null elements.
Arrays with no nulls, or with no values to impute from, are returned unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    nvl,
    sort_array,
    transform,
    when,
)

from stationcast.functions.arrays import evaluate_once, sorted_median


def fill_with_rolling_median(column: str, radius: int) -> Column:
    """Fill nulls with the median of a centred window extending `radius` days on each side."""

    def window_median(index: Column) -> Column:
        window = transform(
            _steps(-radius, radius), lambda offset: get(column, index + offset)
        )
        return evaluate_once(sort_array(array_compact(window)), sorted_median)

    return _fill_with_estimate(column, window_median)


def forward_fill(column: str, limit: int) -> Column:
    """Fill nulls with the previous non-null value within `limit` days."""
    return _fill_with_estimate(
        column, lambda i: _first_non_null(column, i, _steps(0, -limit))
    )


def backward_fill(column: str, limit: int) -> Column:
    """Fill nulls with the next non-null value within `limit` days."""
    return _fill_with_estimate(
        column, lambda i: _first_non_null(column, i, _steps(0, limit))
    )


def fill_with_constant(column: str, fill_value: Column) -> Column:
    """Fill all nulls with `fill_value`."""
    filled = evaluate_once(
        fill_value, lambda fill: transform(column, lambda x: coalesce(x, fill))
    )
    return when(has_gaps(column), filled).otherwise(col(column))


def has_gaps(column: str) -> Column:
    """Check whether an array contains a null."""
    # When the search value is absent, `array_contains` is null if and only if the array has a null.
    return expr(f"array_contains({column}, double('nan')) IS NULL")


def _fill_with_estimate(column: str, estimate: Callable[[Column], Column]) -> Column:
    filled = transform(column, lambda value, i: coalesce(value, estimate(i)))
    is_fillable = has_gaps(column) & isnotnull(array_max(column))
    return when(is_fillable, filled).otherwise(col(column))


def _steps(first: int, last: int) -> Column:
    """Return window offsets. Inside a lambda, `slice` would copy the whole array per element."""
    return expr(f"sequence({first}, {last})")


def _first_non_null(column: str, index: Column, offsets: Column) -> Column:
    initial = expr("double(NULL)")
    return aggregate(
        offsets, initial, lambda acc, offset: nvl(acc, get(column, index + offset))
    )
