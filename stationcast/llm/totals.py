"""Distributed sum of one large fixed-length array per task, such as hashed counts or weights."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from stationcast.functions.tensors import iter_arrays
from stationcast.llm.words import to_list_array

_CELLS_PER_CHUNK = 2**12
# Pre-aggregate the chunks of this many tasks, so that no group holds a row from every task.
_TASKS_PER_REDUCE_GROUP = 1024


def sum_over_tasks(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Return the element-wise sum of `aggregate_partition` over all non-empty partitions.

    The arrays are split into chunks and summed on the executors, so the driver collects a single
    array regardless of the number of tasks.
    """
    chunk_sizes = np.diff([*range(0, length, _CELLS_PER_CHUNK), length])
    schema = "chunk bigint, cells array<double>"

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            total = aggregate_partition(chain([first_batch], batches)).astype(
                np.float64
            )
            yield pa.record_batch(
                {
                    "chunk": np.arange(len(chunk_sizes)),
                    "cells": to_list_array(total, chunk_sizes),
                }
            )

    def sum_chunks(group: pa.Table) -> pa.Table:
        values = (
            group["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(group.num_rows, -1)
        )
        return pa.table({"chunk": group["chunk"][:1], "cells": [values.sum(axis=0)]})

    reduce_group = floor(spark_partition_id() / _TASKS_PER_REDUCE_GROUP)
    chunks = df.mapInArrow(emit_chunks, schema).withColumn("lane", reduce_group)
    partial_sums = chunks.groupBy("chunk", "lane").applyInArrow(sum_chunks, schema)
    total = np.zeros(length)
    for batch in (
        partial_sums.groupBy("chunk")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
        .to_batches()
    ):
        for chunk_id, values in zip(
            batch["chunk"].to_pylist(), iter_arrays(batch["cells"])
        ):
            total[chunk_id * _CELLS_PER_CHUNK :][: len(values)] = values
    return total
