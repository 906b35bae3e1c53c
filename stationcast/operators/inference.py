"""Run batch inference over forecast windows on the executors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get

from stationcast.functions.arrays import null_to_nan
from stationcast.functions.tensors import slice_batches, to_arrow, to_numpy
from stationcast.operators.windows import prediction_fields, with_model_fields
from stationcast.settings import BACKTEST_BATCH_SIZE, LOCATION_COLUMNS, WindowSpec

# Takes a batch's input arrays keyed by field name and returns an array shaped (window, path, step).
ModelFunction = Callable[[dict[str, np.ndarray]], np.ndarray]

NO_CATEGORY = -1


def category_or_default() -> Column:
    """Return a series' category, or `NO_CATEGORY` if missing."""
    return expr(f"coalesce(get(feat_static_cat, 0), {NO_CATEGORY})")


def position_or_nan() -> Column:
    """Return a series' latitude, longitude and elevation, with NaN for missing values."""
    return array(
        *[null_to_nan(get("feat_static_real", i)) for i in range(len(LOCATION_COLUMNS))]
    )


def forecast_with_model(
    windows: DataFrame,
    model: ModelFunction,
    spec: WindowSpec = WindowSpec(),
    batch_size: int = BACKTEST_BATCH_SIZE,
) -> DataFrame:
    """Generate sample `paths` for each window with the given model function.

    The model receives only the `prediction_fields`, never the future values. Static fields are
    first padded or truncated to a fixed length so that irregular records can be stacked.
    """
    normalized = windows.withColumns(
        {
            "feat_static_cat": array(category_or_default()),
            "feat_static_real": position_or_nan(),
        }
    )
    fields = prediction_fields(spec)
    inputs = with_model_fields(normalized, spec, fields)
    return run_model(
        inputs, model, fields, ["item_id", "forecast_start"], spec.horizon, batch_size
    )


def run_model(
    df: DataFrame,
    model: ModelFunction,
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    horizon: int,
    batch_size: int = BACKTEST_BATCH_SIZE,
) -> DataFrame:
    """Apply the model to `input_cols` and return `passthrough_cols` with the predicted `paths`."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_size):
            fields = {name: to_numpy(batch[name]).copy() for name in input_cols}
            paths = np.asarray(model(fields), dtype=np.float32)
            if (
                paths.ndim != 3
                or paths.size == 0
                or paths.shape[::2] != (len(batch), horizon)
            ):
                raise ValueError(
                    f"a model must answer {len(batch)} windows with paths of {horizon} values,"
                    f" shaped (window, path, step), but its answer has shape {paths.shape}"
                )
            yield batch.select(list(passthrough_cols)).append_column(
                "paths", to_arrow(paths)
            )

    schema = f"{df.select(*passthrough_cols).schema.toDDL()}, paths array<array<float>>"
    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        predict, schema
    )
