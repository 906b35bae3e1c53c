"""Global ranks, running totals and exact medians, computed without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from stationcast.operators.lookup import LookupTable
from stationcast.settings import QUANTILE_ACCURACY
from stationcast.storage.scratch import checkpointed


def with_cumulative_offset(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows. `order_by` must be a unique sort key.

    Rows are range-partitioned and summed in parallel; the driver collects one total per partition.
    Range bounds are sampled, so the partitioned data is checkpointed before it is read twice.
    Sampling recomputes any transformations that follow the input's last shuffle.
    """
    weighted_df = df.withColumn("_weight", weight.cast("bigint"))
    partitioned_df = checkpointed(
        weighted_df.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = dict(partitioned_df.groupBy("_range").sum("_weight").collect())
    starts = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    range_start = expr(f"array({', '.join(f'{start}L' for start in starts)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = range_start + F.sum("_weight").over(window) - col("_weight")
    return partitioned_df.select(*df.columns, offset.alias(output_col))


def with_rank(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a zero-based rank ordered by a unique key. Strings sort by code point."""
    return with_cumulative_offset(df, [key], lit(1), output_col)


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a double column per key, for groups of any size.

    The built-in `median` collects each group in one task. Here approximate percentiles bound each
    median. Values outside the bounds are only counted, and the rest are ranked across the cluster.
    The input is scanned twice.
    """
    margin = 5 / QUANTILE_ACCURACY
    bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], QUANTILE_ACCURACY
    )
    valid_df = df.dropna(subset=[value_col])
    bounds_lookup = LookupTable(
        valid_df.groupBy(*keys).agg(bounds.alias("_bracket")), keys
    )
    bucketed_value = expr(f"""CASE
        WHEN {value_col} < _bracket[0] THEN double('-inf')
        WHEN {value_col} > _bracket[1] THEN double('inf')
        ELSE {value_col}
    END""")
    value_counts = (
        bounds_lookup.join(valid_df)
        .groupBy(*keys, bucketed_value.alias("_value"))
        .count()
    )
    offsets_df = with_cumulative_offset(
        value_counts, [*keys, "_value"], col("count"), "_first"
    )
    median_ranks = offsets_df.groupBy(*keys).agg(
        expr("min(_first) + (sum(count) - 1) div 2").alias("_lower"),
        expr("min(_first) + sum(count) div 2").alias("_upper"),
    )
    ranked_df = LookupTable(median_ranks, keys).join(offsets_df)
    middle_values = ranked_df.filter("_first <= _upper AND _lower < _first + count")
    return middle_values.groupBy(*keys).agg(avg("_value").alias(output_col))
