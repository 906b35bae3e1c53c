"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationcast.queries import (
    archive,
    datasets,
    evaluation,
    features,
    filling,
    forecasting,
    lag_models,
    preparation,
    streams,
    text_files,
)

_QUERY_MODULES = (
    text_files,
    archive,
    filling,
    preparation,
    datasets,
    features,
    lag_models,
    forecasting,
    evaluation,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
