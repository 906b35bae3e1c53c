"""Deduplicate rows by key.

Uses aggregations rather than ranking windows, so duplicates of a hot key are combined map-side
instead of all being shuffled to one partition.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct
from pyspark.sql.types import NumericType


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, with `aggregates` over all rows for that key.

    Rows that tie on `order_by` must be exact duplicates.
    """
    return _select_row_per_key(rows, keys, order_by, min_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row per key."""
    return _select_row_per_key(rows, keys, order_by, max_by, aggregates)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, regardless of how late duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to its key's partition. Each Arrow
    batch is therefore deduplicated first, since streams do not support stateless aggregation.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = rows.groupBy(*keys)
    types = {field.name: field.dataType for field in rows.schema}
    if len(order_by) == 1 and all(
        isinstance(types[name], NumericType) for name in value_cols
    ):
        # Aggregating numeric columns separately allows hash aggregation (no sort) and column pruning.
        deduped = grouped.agg(
            *[agg_fn(name, order_by[0]).alias(name) for name in value_cols], *extra_aggs
        )
    else:
        selected_row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_winner")
        deduped = grouped.agg(selected_row, *extra_aggs).select(
            *keys, "_winner.*", *aggregates
        )
    return deduped.select(*rows.columns, *aggregates)
