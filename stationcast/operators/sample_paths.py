"""Process sample paths and compute their per-step median, mean and standard deviation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    transform,
    zip_with,
)

from stationcast.functions.arrays import array_sum, collect_sorted, sorted_median
from stationcast.operators.lookup import LookupTable
from stationcast.operators.ranking import exact_medians
from stationcast.settings import HORIZON
from stationcast.storage.scratch import checkpointed

# Maximum number of rows per item to collect in a single task.
MAX_COLLECTED_PATHS = 20_000

SUMMARY_COLUMNS = ("n_paths", "median", "mean", "std")


def filter_valid_paths(paths: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Keep the paths that have exactly one finite value per step."""
    # `array_contains` is false only for an array with neither NaN nor null.
    return paths.filter(
        f"""size(sample_path) = {horizon}
        AND NOT array_contains(sample_path, float('nan'))
        AND array_min(sample_path) > float('-inf') AND array_max(sample_path) < float('inf')"""
    )


def deduplicate_paths(paths: DataFrame) -> DataFrame:
    """Deduplicate paths by `item_id` and `sample_id`, as rows may be written more than once."""
    return paths.dropDuplicates(["item_id", "sample_id"])


def aggregate_paths_by_item(
    paths: DataFrame,
    collected_agg: Callable[[DataFrame], DataFrame],
    distributed_agg: Callable[[DataFrame], DataFrame],
    horizon: int = HORIZON,
    max_gathered: int = MAX_COLLECTED_PATHS,
) -> DataFrame:
    """Aggregate each item's distinct valid paths to one row, in one of two equivalent ways.

    An item's paths are normally collected in one task with a single shuffle: `collected_agg`
    receives rows of `item_id`, `n_paths` and `paths`. Items with more than `max_gathered` rows stay
    distributed: `distributed_agg` receives one row of `item_id`, `step` and `value` per value.
    """

    def collect_and_aggregate(df: DataFrame) -> DataFrame:
        grouped = deduplicate_paths(df.repartition("item_id")).groupBy("item_id")
        path_count = count("*").alias("n_paths")
        path_list = collect_list("sample_path").alias("paths")
        return collected_agg(grouped.agg(path_count, path_list))

    counts = paths.groupBy("item_id").count()
    hot_items = LookupTable(
        counts.filter(col("count") > max_gathered).select("item_id"), ["item_id"]
    )
    valid_paths = filter_valid_paths(paths, horizon)
    if hot_items.size == 0:
        return collect_and_aggregate(valid_paths)
    values = checkpointed(
        deduplicate_paths(hot_items.join(valid_paths, "left_semi"))
    ).selectExpr(
        "item_id", "posexplode(CAST(sample_path AS array<double>)) AS (step, value)"
    )
    return collect_and_aggregate(hot_items.join(valid_paths, "left_anti")).unionByName(
        distributed_agg(values)
    )


def summarize_paths(
    paths: DataFrame, horizon: int = HORIZON, max_gathered: int = MAX_COLLECTED_PATHS
) -> DataFrame:
    """Compute exact `SUMMARY_COLUMNS` over each item's distinct valid paths.

    The median, mean and standard deviation are arrays with one entry per step.
    """
    return aggregate_paths_by_item(
        paths,
        lambda items: with_path_summary(items, horizon),
        _summarize_values,
        horizon,
        max_gathered,
    )


def with_path_summary(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Replace `paths` with `SUMMARY_COLUMNS`; `std` is the population standard deviation."""

    def get_sorted_values(step: Column) -> Column:
        return sort_array(transform("paths", lambda path: get(path, step)))

    def compute_stddev(values: Column, mean: Column) -> Column:
        sum_squares = aggregate(
            values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return sqrt(sum_squares / size(values))

    steps = transform(expr(f"sequence(0, {horizon - 1})"), get_sorted_values)
    return (
        forecasts.withColumns(
            {"n_paths": size("paths").cast("bigint"), "_steps": steps}
        )
        .withColumn("median", transform("_steps", sorted_median))
        .withColumn(
            "mean", transform("_steps", lambda step: array_sum(step) / size(step))
        )
        .withColumn("std", zip_with("_steps", "mean", compute_stddev))
        .drop("paths", "_steps")
    )


def _summarize_values(values: DataFrame) -> DataFrame:
    moments = values.groupBy("item_id", "step").agg(
        count("*").alias("n_paths"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("std"),
    )
    medians = exact_medians(values, ["item_id", "step"], "value", "median")
    steps = collect_sorted("step", median="median", mean="mean", std="std")
    return (
        moments.join(medians, ["item_id", "step"])
        .groupBy("item_id", "n_paths")
        .agg(steps.alias("steps"))
        .select("item_id", "n_paths", "steps.median", "steps.mean", "steps.std")
    )


def explode_paths(forecasts: DataFrame) -> DataFrame:
    """Explode the `paths` array to one row per path, with a zero-based `sample_id`."""
    exploded_df = forecasts.select(
        "*", posexplode("paths").alias("sample_id", "sample_path")
    )
    return exploded_df.selectExpr(
        "item_id", "bigint(sample_id) AS sample_id", "forecast_start", "sample_path"
    )


def explode_steps(summaries: DataFrame, *other_arrays: str) -> DataFrame:
    """Explode to one row per one-based step `h`, with a band `lo` to `hi` of `mean` +/- `std`.

    The summary arrays and `other_arrays` are replaced by their values at that step.
    """
    array_columns = ["median", "mean", "std", *other_arrays]
    return (
        summaries.withColumn("h", expr("explode(sequence(1, size(median)))"))
        .withColumns({name: expr(f"{name}[h - 1]") for name in array_columns})
        .withColumns({"lo": expr("mean - std"), "hi": expr("mean + std")})
    )
