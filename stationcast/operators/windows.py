"""Extract fixed-length past and future windows from series at sampled split points.

A split point is the index of the first day to forecast. Split points are sampled before the arrays
are sliced, so only the sampled windows are materialized and no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    date_add,
    expr,
    floor,
    get,
    lit,
    log1p,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stationcast.functions.arrays import observed_mask, padded_slice_before, zero_filled
from stationcast.functions.calendar import TIME_FEATURES, time_features_at
from stationcast.functions.draws import uniform
from stationcast.operators.packing import map_variates, with_start_and_length
from stationcast.settings import WindowSpec

# Optional series column that holds one array of daily values per covariate.
COVARIATES = "feat_dynamic_real"

_POINTS_PER_BLOCK = 64

# Maps series with an `n_days` column to one row per sampled `split_point`.
Sampler = Callable[[DataFrame, WindowSpec], DataFrame]


def last_horizon(series: DataFrame, spec: WindowSpec) -> DataFrame:
    """Select the split point exactly one horizon before the end of each series."""
    split_points = series.withColumn("split_point", col("n_days") - spec.horizon)
    return split_points.filter("split_point >= 0")


def after_the_end(series: DataFrame, spec: WindowSpec) -> DataFrame:
    """Select the split point just after the last value, for out-of-sample forecasting."""
    return series.withColumn("split_point", col("n_days"))


def every_horizon(series: DataFrame, spec: WindowSpec) -> DataFrame:
    """Select split points one horizon apart from the end, giving contiguous future windows."""
    split_points = expr(f"explode(sequence(split_point, 0, {-spec.horizon}))")
    return last_horizon(series, spec).withColumn("split_point", split_points)


@dataclass(frozen=True)
class RandomPointSampler:
    """Sample split points independently, averaging `per_series` per series in each pass.

    All points have the same probability, so longer series yield more windows. Series too short for
    a window are excluded. Adds a 1-based `pass_no` column. One geometric draw per block of points
    skips to the first sampled point, so most blocks are never expanded.
    """

    passes: int = 1
    per_series: float = 1.0
    seed: int = 0

    def __call__(self, series: DataFrame, spec: WindowSpec) -> DataFrame:
        last_points = last_horizon(series, spec)
        probability = last_points.selectExpr(
            f"{self.per_series}D / avg(split_point + 1)"
        ).scalar()
        offset = try_divide(log1p(-uniform("_stream")), log1p(-col("_chance")))
        first_point = col("_block") + when(col("_chance") >= 1, 0).otherwise(
            floor(offset)
        )
        is_sampled = uniform("_stream", "split_point") < col("_chance")
        return (
            last_points.withColumn("_chance", probability)
            .withColumn("pass_no", expr(f"explode(sequence(1, {self.passes}))"))
            .withColumn(
                "_block",
                expr(f"explode(sequence(0, split_point, {_POINTS_PER_BLOCK}))"),
            )
            .withColumn(
                "_stream", xxhash64(lit(self.seed), "item_id", "pass_no", "_block")
            )
            .withColumn("_first", first_point)
            .withColumn(
                "_last", expr(f"least(_block + {_POINTS_PER_BLOCK - 1}, split_point)")
            )
            .filter("_first <= _last")
            .withColumn("split_point", expr("explode(sequence(int(_first), _last))"))
            .filter(expr("split_point = _first") | is_sampled)
            .drop("_chance", "_block", "_stream", "_first", "_last")
        )


SAMPLERS: dict[str, Sampler] = {
    "train": RandomPointSampler(),
    "validation": last_horizon,
    "test": after_the_end,
}


def extract_windows(
    series: DataFrame,
    mode: str,
    spec: WindowSpec = WindowSpec(),
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return one row per window, with `split_point`, `forecast_start`, `past` and `future`.

    Unless a sampler is given, the mode selects the windows: random for `train`, the last known
    horizon for `validation`, and the days after the series ends for `test`. `past` is null-padded.
    """
    if mode not in SAMPLERS:
        raise ValueError(f"mode must be one of {tuple(SAMPLERS)}, not {mode!r}")
    point = col("split_point")
    past = map_variates(
        series, "target", lambda v: padded_slice_before(v, point, spec.past_length)
    )
    future = map_variates(
        series, "target", lambda v: F.slice(v, point + 1, spec.horizon)
    )
    split_points = (sampler or SAMPLERS[mode])(with_start_and_length(series), spec)
    return split_points.withColumns(
        {
            "forecast_start": date_add("start_date", point),
            "past": past,
            "future": future,
        }
    ).drop("target")


def static_fields(spec: WindowSpec) -> dict[str, str]:
    """Map each static field enabled in the spec to its source column."""
    fields = {}
    if spec.static_categorical:
        fields["static_categorical_features"] = "feat_static_cat"
    if spec.static_real:
        fields["static_real_features"] = "feat_static_real"
    return fields


def prediction_fields(spec: WindowSpec) -> list[str]:
    """Return the model input fields available at prediction time."""
    dynamic = [
        "past_values",
        "past_observed_mask",
        "past_time_features",
        "future_time_features",
    ]
    return [*dynamic, *static_fields(spec)]


def training_fields(spec: WindowSpec) -> list[str]:
    """Return the model input fields available during training."""
    return [*prediction_fields(spec), "future_values", "future_observed_mask"]


def with_model_fields(
    windows: DataFrame, spec: WindowSpec, fields: Sequence[str]
) -> DataFrame:
    """Add the requested model fields to extracted windows.

    Missing values and padding are 0 in both values and masks. Time features hold one array per
    day, with all zeros for padded days. `past_is_pad` flags padded days with 1.
    """
    builders = {
        "past_values": lambda: map_variates(windows, "past", zero_filled),
        "past_observed_mask": lambda: map_variates(windows, "past", observed_mask),
        "past_is_pad": lambda: _padding_flags(spec.past_length),
        "past_time_features": lambda: window_time_features(
            windows, -spec.past_length, 0
        ),
        "future_time_features": lambda: window_time_features(windows, 0, spec.horizon),
        "future_values": lambda: map_variates(windows, "future", zero_filled),
        "future_observed_mask": lambda: map_variates(windows, "future", observed_mask),
    }
    statics = static_fields(spec)
    return windows.withColumns(
        {
            name: col(statics[name]) if name in statics else builders[name]()
            for name in fields
        }
    )


def _padding_flags(length: int) -> Column:
    unpadded = f"least(split_point, {length})"
    return expr(
        f"concat(array_repeat(1F, {length} - {unpadded}), array_repeat(0F, {unpadded}))"
    )


def window_time_features(windows: DataFrame, start: int, stop: int) -> Column:
    """Build time features for day offsets in `[start, stop)`, relative to the split point."""

    def build_features(position: Column) -> Column:
        values = time_features_at("start_date", position)
        width = lit(len(TIME_FEATURES))
        if COVARIATES in windows.columns:
            covariates = transform(
                COVARIATES, lambda covariate: get(covariate, position)
            )
            values = concat(values, zero_filled(covariates))
            width = width + size(COVARIATES)
        return when(position < 0, array_repeat(expr("0F"), width)).otherwise(values)

    positions = expr(f"sequence(split_point + {start}, split_point + {stop - 1})")
    return transform(positions, build_features)
