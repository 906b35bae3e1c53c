"""Expressions over arrays of daily values. Positions are 0-based; null and NaN count as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    named_struct,
    nanvl,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)


def float_nan() -> Column:
    """Return the float NaN that marks missing values in stored arrays."""
    return expr("float('nan')")


def is_present(value: Column) -> Column:
    """Check whether a value is neither null nor NaN. Never returns null."""
    return isnotnull(nan_to_null(value))


def is_finite(value: Column) -> Column:
    """Check whether a value is neither missing nor infinite. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a float or double column."""
    return nanvl(value, expr("float(NULL)"))


def null_to_nan(value: Column | str) -> Column:
    """Replace null with NaN and cast to float."""
    return coalesce(value, float_nan()).cast("float")


def value_at(values: Column | str, position: Column) -> Column:
    """Return the value at `position`, or null if it is missing or out of bounds."""
    return nan_to_null(get(values, position))


def index_range(length: Column) -> Column:
    """Return the indices in [0, `length`), or an empty array if `length` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def slice_before(values: Column | str, position: Column, count: int) -> Column:
    """Return up to `count` values immediately before `position`, oldest first."""
    available = least(position, lit(count))
    return F.slice(values, position - available + 1, available)


def padded_slice_before(values: Column | str, position: Column, count: int) -> Column:
    """Return exactly `count` values before `position`, left-padded with nulls if needed."""
    padding = array_repeat(expr("float(NULL)"), count - position)
    return concat(padding, slice_before(values, position, count))


def zero_filled(values: Column | str) -> Column:
    """Replace missing values with 0."""
    return transform(values, lambda value: coalesce(nan_to_null(value), expr("0F")))


def observed_mask(values: Column | str) -> Column:
    """Return a float mask with 1 for observed values and 0 for missing values."""
    return transform(values, lambda value: is_present(value).cast("float"))


def missing_count(values: Column | str) -> Column:
    """Count the missing values."""
    return size(F.filter(values, lambda value: isnull(nan_to_null(value))))


def last_non_missing(values: Column | str) -> Column:
    """Return the last non-missing value, or null if there is none."""
    return try_element_at(F.filter(values, is_present), lit(-1))


def non_missing_sum_and_count(values: Column | str) -> Column:
    """Return a struct with the double-precision `sum` and the `count` of non-missing values."""
    return aggregate(
        F.filter(values, is_present),
        expr("named_struct('sum', 0D, 'count', 0)"),
        lambda acc, value: struct(
            (acc["sum"] + value).alias("sum"), (acc["count"] + 1).alias("count")
        ),
    )


def non_missing_mean(values: Column | str) -> Column:
    """Return the double-precision mean of non-missing values, or null if there are none."""
    return evaluate_once(
        F.filter(values, is_present),
        lambda non_missing: try_divide(array_sum(non_missing), size(non_missing)),
    )


def array_sum(values: Column | str) -> Column:
    """Sum the values in double precision."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def sorted_median(ordered: Column) -> Column:
    """Return the double-precision median of a sorted, null-free array, or null if it is empty."""
    count = size(ordered)
    lower = get(ordered, shiftright(count - 1, 1)).cast("double")
    return (lower + get(ordered, shiftright(count, 1))) / 2


def evaluate_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return get(transform(array(value), func), 0)


def collect_sorted(order_by: Column | str, **values: Column | str) -> Column:
    """Aggregate a group's rows into an array of structs, sorted by `order_by`.

    Use only for groups known to be small, such as one station's calendar or one batch.
    """
    fields = [part for name, value in values.items() for part in (lit(name), value)]
    return sort_array(collect_list(named_struct(lit("_order"), order_by, *fields)))
