"""Distributed aggregation of fixed-size sufficient statistics for fitting linear models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.tensors import slice_batches

_ROWS_PER_SLICE = 256


def sum_statistics(
    df: DataFrame,
    stats_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `stats_fn` to each batch and sum the resulting arrays of the given shape.

    Each partition emits its partial sum once, as one row per nonzero element. These are summed in
    a shuffle, so the driver collects a single array regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map(stats_fn, slice_batches(batches, _ROWS_PER_SLICE)), np.zeros(shape)
        )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total.flat[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, amount double")
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return result
