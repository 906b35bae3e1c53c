"""Test window extraction, random sampling and batching."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, desc, expr, lit, reverse

from stationcast.operators import batching
from stationcast.operators.baselines import replay_history
from stationcast.operators.features import model_inputs
from stationcast.operators.inference import forecast_with_model
from stationcast.operators.windows import (
    RandomPointSampler,
    extract_windows,
    training_fields,
    with_model_fields,
)
from stationcast.queries import features, forecasting
from stationcast.queries.inputs import read_split_series
from stationcast.settings import WindowSpec
from stationcast.sources.tables import create_local_dataframe
from tests.brute_force import slice_window
from tests.helpers import NAN, read_series, collect_sorted_rows, make_series_df

SMALL_WINDOW_SPEC = WindowSpec(horizon=2, context=2, lags=(1,))


def assert_count_close(count, expected, num_stddevs):
    assert abs(count - expected) <= num_stddevs * (math.sqrt(expected) + 1)


def offered(series):
    return {
        item_id: len(values) - 29
        for item_id, (_, values) in series.items()
        if len(values) >= 30
    }


def test_extract_windows_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode must be one of"):
        extract_windows(make_series_df(spark, {"a": [1.0]}), "predict")


def test_custom_sampler_selects_split_points(spark):
    def sample_second_day(series_df, spec):
        return series_df.withColumn("split_point", lit(1))

    windows_df = extract_windows(
        make_series_df(spark, {"a": [5.0, NAN, 7.0]}),
        "train",
        SMALL_WINDOW_SPEC,
        sample_second_day,
    )
    fields = ("past_values", "past_is_pad", "future_values", "future_observed_mask")
    assert collect_sorted_rows(
        with_model_fields(windows_df, SMALL_WINDOW_SPEC, fields), *fields
    ) == [([0, 0, 5], [1, 1, 0], [0, 7], [0, 1])]


def test_static_features_can_be_disabled(spark):
    series_df = make_series_df(spark, {"a": [1.0]})
    no_static_real_df = model_inputs(series_df, WindowSpec(static_real=False))
    assert [name for name in no_static_real_df.columns if "static" in name] == [
        "static_categorical_features"
    ]
    no_static_spec = WindowSpec(static_categorical=False, static_real=False)
    assert not any("static" in name for name in training_fields(no_static_spec))


def test_multivariate_targets_and_covariates_are_sliced_consistently(spark):
    series_df = make_series_df(spark, {"a": [1.0, None, 3.0, 4.0]}).withColumns(
        {
            "target": array("target", reverse("target")),
            "feat_dynamic_real": expr("array(array(9F, NULL, 7F))"),
        }
    )
    inputs = model_inputs(series_df, SMALL_WINDOW_SPEC, extend_by=2).first()
    assert inputs.observed_mask == [[1, 0, 1, 1], [1, 1, 0, 1]]
    assert inputs.time_features[4] == [9, 0, 7, 0, 0, 0]

    windows_df = extract_windows(series_df, "validation", SMALL_WINDOW_SPEC)
    window = with_model_fields(
        windows_df, SMALL_WINDOW_SPEC, training_fields(SMALL_WINDOW_SPEC)
    ).first()
    assert (window.past_values, window.future_values) == (
        [[0, 1, 0], [0, 4, 3]],
        [[3, 4], [0, 1]],
    )
    features_by_day = np.array(inputs.time_features).T.tolist()
    assert window.past_time_features + window.future_time_features == [
        [0] * 5,
        *features_by_day[:4],
    ]


def test_sampled_windows_match_source_slices_and_are_uniformly_distributed(
    spark, data_dir
):
    series = read_series(data_dir, "train")
    rows = features.sample_training_windows(spark, data_dir).collect()
    for row in rows:
        start, values = series[row.item_id]
        assert 0 <= row.split_point <= len(values) - 30
        assert row.forecast_start == start + dt.timedelta(row.split_point)
        expected = slice_window(values, row.split_point - 1153, row.split_point + 30)
        assert row.past_values + row.future_values == np.nan_to_num(expected).tolist()
        assert (
            row.past_observed_mask + row.future_observed_mask
            == (~np.isnan(expected)).tolist()
        )

    candidate_counts = offered(series)
    probability = len(candidate_counts) / sum(candidate_counts.values())
    assert len({(row.pass_no, row.item_id, row.split_point) for row in rows}) == len(
        rows
    )
    assert_count_close(len(rows), 10 * len(candidate_counts), 4)
    assert_count_close(
        sum(2 * row.split_point < candidate_counts[row.item_id] for row in rows),
        5 * len(candidate_counts),
        4,
    )
    for pass_no in range(1, 11):
        assert_count_close(
            sum(row.pass_no == pass_no for row in rows), len(candidate_counts), 4
        )
    for item_id, count in candidate_counts.items():
        assert_count_close(
            sum(row.item_id == item_id for row in rows), 10 * probability * count, 4
        )


def test_sampling_is_independent_of_partitioning(spark, sample_dir):
    def collect_samples(series_df):
        windows_df = extract_windows(
            series_df, "train", sampler=RandomPointSampler(passes=3)
        )
        batch_plan_df = batching.plan_batches(
            series_df, schedule=batching.BatchSchedule(2, 3, 16)
        )
        return collect_sorted_rows(
            windows_df, "pass_no", "item_id", "split_point"
        ), collect_sorted_rows(batch_plan_df)

    series_df = read_split_series(spark, sample_dir, "train")
    assert collect_samples(series_df) == collect_samples(
        series_df.repartition(3).sortWithinPartitions(desc("item_id"))
    )


def test_training_batches_sample_all_windows_uniformly(spark, awkward_dir):
    series = read_series(awkward_dir, "train")
    batch_plan = features.training_epoch_batches(spark, awkward_dir).toArrow()
    batch_keys = sorted(
        zip(batch_plan["epoch"].to_pylist(), batch_plan["batch_id"].to_pylist())
    )
    assert batch_keys == [
        (epoch, batch_id) for epoch in range(40) for batch_id in range(100)
    ]
    column_names = ("item_ids", "split_points", "forecast_starts")
    list_columns = [batch_plan[name].combine_chunks() for name in column_names]
    assert all(
        set(column.value_lengths().to_pylist()) == {256} for column in list_columns
    )

    sample_counts = Counter(
        zip(*(column.flatten().to_pylist() for column in list_columns))
    )
    expected_windows = [
        (item_id, split_point, series[item_id][0] + dt.timedelta(split_point))
        for item_id, count in offered(series).items()
        for split_point in range(count)
    ]
    assert sample_counts.keys() == set(expected_windows)
    for count in sample_counts.values():
        assert_count_close(count, sample_counts.total() / len(expected_windows), 5)


def test_batches_are_consecutive_and_only_last_is_partial(spark):
    targets = {item_id: [float(ord(item_id))] * 3 for item_id in "gbeafc"} | {
        "d": [0.0]
    }
    windows_df = extract_windows(
        make_series_df(spark, targets), "validation", SMALL_WINDOW_SPEC
    )
    batches_df = batching.stack_batches(
        windows_df, {"items": "item_id", "pasts": "past"}, batch_size=4
    )
    assert collect_sorted_rows(batches_df) == [
        (batch_id, list(item_ids), [[None, None, ord(item_id)] for item_id in item_ids])
        for batch_id, item_ids in enumerate(["abce", "fg"])
    ]


def test_sampling_returns_no_rows_without_valid_split_points(spark, empty_dir):
    assert features.sample_training_windows(spark, empty_dir).isEmpty()
    assert batching.plan_batches(make_series_df(spark, {"short": [1.0] * 29})).isEmpty()


def test_model_receives_each_window_once(spark, data_dir):
    series = {k: v for k, v in read_series(data_dir, "test").items() if len(v[1]) >= 30}
    rows = forecasting.score_user_model(spark, data_dir).collect()
    assert (
        len({(row.item_id, row.sample_id) for row in rows})
        == len(rows)
        == 100 * len(series)
    )
    for row in rows:
        start, values = series[row.item_id]
        end = len(values) - 30 - row.sample_id
        assert (
            row.sample_path
            == np.nan_to_num(slice_window(values, end - 30, end)).tolist()
        )
        assert row.forecast_start == start + dt.timedelta(len(values) - 30)


def test_model_receives_bounded_dense_batches_without_future_targets(
    spark, awkward_dir
):
    def model(batch):
        batch_size = len(batch["past_values"])
        shapes = {name: field.shape for name, field in batch.items()}
        expected_shapes = {
            "past_values": (batch_size, 1153),
            "past_observed_mask": (batch_size, 1153),
            "past_time_features": (batch_size, 1153, 4),
            "future_time_features": (batch_size, 30, 4),
            "static_categorical_features": (batch_size, 1),
            "static_real_features": (batch_size, 3),
        }
        return np.full(
            (batch_size, 1, 30), batch_size if shapes == expected_shapes else -1
        )

    windows_df = extract_windows(
        read_split_series(spark, awkward_dir, "test").coalesce(1), "validation"
    )
    batch_sizes = {
        row.paths[0][0]
        for row in forecast_with_model(windows_df, model, batch_size=8).collect()
    }
    assert max(batch_sizes) == 8 and min(batch_sizes) > 0


@pytest.mark.parametrize(
    "model",
    [
        lambda batch: replay_history(batch)[:, :, :29],
        lambda batch: replay_history(batch)[:, 0],
        lambda batch: replay_history(batch)[:0],
    ],
)
def test_invalid_model_output_shape_fails_job(spark, model):
    windows_df = extract_windows(make_series_df(spark, {"a": range(50)}), "validation")
    with pytest.raises(PythonException, match="paths of 30 values"):
        forecast_with_model(windows_df, model).collect()


def test_field_shapes_distinguishes_ragged_null_and_empty_arrays(spark):
    arrays = [
        [[1, 2], [3, 4]],
        [[5, 6], [7, 8]],
        [[1, 2], [1]],
        [[1, 2], None],
        [],
        None,
    ]
    windows_df = create_local_dataframe(spark, zip(arrays), "days array<array<int>>")
    shapes_df = batching.field_shapes(windows_df, ["days"])
    assert collect_sorted_rows(
        shapes_df, "length", "min_inner", "max_inner", "has_nulls", "n_windows"
    ) == [
        (None, None, None, True, 1),
        (0, None, None, False, 1),
        (2, 1, 2, False, 1),
        (2, 2, 2, False, 2),
        (2, 2, 2, True, 1),
    ]
