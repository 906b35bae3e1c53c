"""Group windows into batches for training and backtesting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.types import ArrayType

from stationcast.functions.arrays import collect_sorted
from stationcast.functions.draws import uniform_index
from stationcast.operators.lookup import LookupTable
from stationcast.operators.packing import with_start_and_length
from stationcast.operators.ranking import with_cumulative_offset, with_rank
from stationcast.settings import BACKTEST_BATCH_SIZE, WindowSpec
from stationcast.storage.scratch import checkpointed


@dataclass(frozen=True)
class BatchSchedule:
    """Window sampling and batching settings for a training run."""

    epochs: int = 40
    batches_per_epoch: int = 100
    batch_size: int = 256
    seed: int = 0


def sample_split_points(
    series: DataFrame, spec: WindowSpec, count: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `count` windows uniformly with replacement, numbered by `draw`.

    Windows are indexed globally across all series, and each draw picks an index. The range join to
    series uses bins sized to the average window count, so each draw has about two candidates.
    """
    ranges = (
        with_start_and_length(series)
        .selectExpr("item_id", "start_date", f"n_days - {spec.horizon} + 1 AS offered")
        .filter("offered > 0")
    )
    ranges = with_cumulative_offset(
        checkpointed(ranges), ["item_id"], col("offered"), "first"
    )
    total, bin_size = ranges.selectExpr(
        "nvl(sum(offered), 0)", "nvl(ceil(avg(offered)), 1)"
    ).first()
    bins_sql = f"sequence(first div {bin_size}, (first + offered - 1) div {bin_size})"
    samples = (
        series.sparkSession.range(count)
        .select(
            col("id").alias("draw"),
            uniform_index(total, lit(seed), "id").alias("number"),
        )
        .withColumn("stretch", expr(f"number div {bin_size}"))
    )
    return (
        samples.join(ranges.withColumn("stretch", explode(expr(bins_sql))), "stretch")
        .filter("number >= first AND number < first + offered")
        .withColumn("split_point", expr("int(number - first)"))
        .selectExpr(
            "draw",
            "item_id",
            "split_point",
            "start_date + split_point AS forecast_start",
        )
    )


def plan_batches(
    series: DataFrame,
    spec: WindowSpec = WindowSpec(),
    schedule: BatchSchedule = BatchSchedule(),
) -> DataFrame:
    """Assign sampled windows, identified by item and split point, to training batches.

    Sampling is with replacement, so batches are already shuffled and series can repeat.
    """
    num_windows = schedule.epochs * schedule.batches_per_epoch * schedule.batch_size
    windows = collect_sorted(
        "draw",
        item_ids="item_id",
        split_points="split_point",
        forecast_starts="forecast_start",
    )
    return (
        sample_split_points(series, spec, num_windows, schedule.seed)
        .groupBy(expr(f"draw div {schedule.batch_size}").alias("batch"))
        .agg(windows.alias("windows"))
        .selectExpr(
            f"int(batch div {schedule.batches_per_epoch}) AS epoch",
            f"int(batch % {schedule.batches_per_epoch}) AS batch_id",
            "windows.item_ids",
            "windows.split_points",
            "windows.forecast_starts",
        )
    )


def stack_batches(
    windows: DataFrame,
    column_mapping: Mapping[str, str],
    batch_size: int = BACKTEST_BATCH_SIZE,
) -> DataFrame:
    """Stack windows, one per item, into consecutive batches ordered by `item_id`.

    `column_mapping` maps each output array column to its source column.
    """
    ranks = with_rank(checkpointed(windows.select("item_id")), "item_id", "rank")
    return (
        LookupTable(ranks, ["item_id"])
        .join(windows, "inner", ["item_id"])
        .groupBy(expr(f"rank div {batch_size}").alias("batch_id"))
        .agg(collect_sorted("rank", **column_mapping).alias("windows"))
        .select("batch_id", *[f"windows.{name}" for name in column_mapping])
    )


def field_shapes(windows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count windows by shape for each 1D or 2D array field.

    `length` is null for a null field. `min_inner` and `max_inner` are the minimum and maximum
    lengths of its inner arrays, if any. A field can be stacked only if it has a single shape, with
    equal inner lengths and no nulls.
    """

    def build_shape_sql(name: str) -> str:
        dtype = windows.schema[name].dataType.elementType
        inner_lengths = "CAST(NULL AS array<int>)"
        is_null = "x IS NULL"
        if isinstance(dtype, ArrayType):
            dtype = dtype.elementType
            inner_lengths = f"transform({name}, x -> array_size(x))"
            is_null = "x IS NULL OR exists(x, y -> y IS NULL)"
        return f"""'{name}', '{dtype.simpleString()}', array_size({name}),
            array_min({inner_lengths}), array_max({inner_lengths}),
            coalesce(exists({name}, x -> {is_null}), true)"""

    stack_sql = f"stack({len(fields)}, {', '.join(map(build_shape_sql, fields))})"
    columns = "field, element_type, length, min_inner, max_inner, has_nulls"
    shapes = windows.selectExpr(f"{stack_sql} AS ({columns})")
    return shapes.groupBy(*shapes.columns).agg(F.count("*").alias("n_windows"))
