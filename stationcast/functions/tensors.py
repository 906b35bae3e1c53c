"""Convert between Arrow columns of fixed-shape arrays and the NumPy arrays used inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array with one row per value. Null floats become NaN."""
    shape = [len(column)]
    while pa.types.is_list(column.type):
        flattened = column.flatten()
        shape.append(len(flattened) // max(len(column), 1))
        column = flattened
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one (possibly nested) value per row."""
    column = pa.array(values.reshape(-1))
    for width in reversed(values.shape[1:]):
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def slice_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches of at most `batch_size` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield batch.slice(start, batch_size)


def iter_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each row of a variable-length list column as a NumPy array. Null floats become NaN."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
    for start, end in pairwise(offsets):
        yield values[start:end]
