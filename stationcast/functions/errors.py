"""Forecast error metrics. Missing actuals are skipped; a metric with no inputs is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit, size, when, zip_with

from stationcast.functions.arrays import non_missing_mean

# Double-precision machine epsilon, used as the minimum denominator for MASE and sMAPE.
EPSILON = 2.0**-52


def absolute_error(forecast: Column, truth: Column) -> Column:
    """Compute |forecast - truth| in double precision."""
    return F.abs(forecast.cast("double") - truth)


def symmetric_error(forecast: Column, truth: Column) -> Column:
    """Compute the sMAPE term: absolute error over the mean magnitude of both values, in [0, 2]."""
    abs_sum = F.abs(forecast.cast("double")) + F.abs(truth)
    return 2 * absolute_error(forecast, truth) / greatest(abs_sum, lit(EPSILON))


def mae(forecast: Column | str, truth: Column | str) -> Column:
    """Compute the mean absolute error of an array of forecasts."""
    return non_missing_mean(zip_with(forecast, truth, absolute_error))


def smape(forecast: Column | str, truth: Column | str) -> Column:
    """Compute the symmetric mean absolute percentage error of an array of forecasts."""
    return non_missing_mean(zip_with(forecast, truth, symmetric_error))


def changes(values: Column | str, period: int = 1) -> Column:
    """Compute the absolute differences at a lag of `period` days."""
    num_pairs = greatest(size(values) - period, lit(0))
    current = F.slice(values, period + 1, num_pairs)
    lagged = F.slice(values, 1, num_pairs)
    return zip_with(current, lagged, absolute_error)


def mase_scale(history: Column | str, period: int = 1) -> Column:
    """Compute the in-sample MAE of a seasonal naive forecast with a lag of `period` days."""
    return non_missing_mean(changes(history, period))


def mase(error: Column, scale: Column) -> Column:
    """Compute the mean absolute scaled error from the MAE and `mase_scale`."""
    return when(isnotnull(scale), error / greatest(scale, lit(EPSILON)))
