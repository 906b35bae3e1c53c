"""Test the imputation stages with worked examples and a brute-force reference implementation."""

import numpy as np
import pytest

from stationcast.operators import imputation
from stationcast.operators.daily_calendar import densify
from stationcast.operators.fill_diagnostics import count_fill_stages
from stationcast.queries import archive_sql, filling, preparation
from stationcast.settings import ELEMENTS, STATION_ATTRIBUTES, FillRules
from stationcast.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import day, collect_sorted_rows, run_sql


def make_station_days_df(spark, **elements):
    """Build one station's daily rows from 2020-01-01, omitting days with a null first element."""
    readings = enumerate(zip(*elements.values()))
    rows = [("S", day(t), *values) for t, values in readings if values[0] is not None]
    element_schema = ", ".join(f"{name} double" for name in elements)
    return create_local_dataframe(
        spark, rows, f"station string, obs_date date, {element_schema}"
    )


def collect_by_station(df):
    return dict(list(df.orderBy("station", "obs_date").toPandas().groupby("station")))


def assert_close(actual, expected, precision=1e-9):
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), precision, 1e-9
    )


def test_interpolation_is_limited_to_seven_days_and_forward_fills_trailing_gap(spark):
    tmin = [None, 1, *[None] * 9, 11, None, None]
    calendar = densify(make_station_days_df(spark, tmax=[20] * len(tmin), tmin=tmin))
    filled = (
        imputation.fill_within_month_of_year(calendar, ["tmin"])
        .orderBy("obs_date")
        .collect()
    )
    assert [row.tmin for row in filled] == [6, 1, 2, 3, 4, 5, 6, 7, 8, 6, 6, 11, 11, 11]
    assert "".join(row.tmin_source[0] for row in filled) == "moiiiiiiimmoii"


def test_interpolation_spans_same_month_across_years(spark):
    february_end, next_february_start = 59, 397
    tmax = [None] * (next_february_start + 1)
    tmax[february_end - 1], tmax[next_february_start] = 0, 10
    filled = imputation.fill_within_month_of_year(
        densify(make_station_days_df(spark, tmax=tmax)), ["tmax"]
    )
    interpolated = filled.where("tmax_source = 'interpolation'")
    assert collect_sorted_rows(interpolated, "obs_date", "tmax") == [
        (day(february_end), 5.0)
    ]


def test_unobserved_months_fall_back_to_all_later_fill_stages(spark):
    tmax = [None if 5 <= day(t).month <= 9 else t % 9 for t in range(366)]
    counts = count_fill_stages(make_station_days_df(spark, tmax=tmax))
    stages = ("month_median", "rolling_median", "forward", "backward", "station_median")
    assert collect_sorted_rows(counts, *[f"by_{stage}" for stage in stages]) == [
        (0, 14, 60, 60, 19)
    ]


@pytest.mark.parametrize(
    ("legacy", "tmin", "replacement"),
    [(False, [0, 1, 2, 3, 4], 3), (True, [0, 1, 2, 3, 4], 1), (True, [None] * 5, 3)],
)
def test_outliers_are_replaced_with_median_or_legacy_range(
    spark, legacy, tmin, replacement
):
    days = make_station_days_df(spark, tmax=[1, 2, 3, 4, 100], tmin=tmin)
    filled = imputation.impute(days, ["tmax"], legacy=legacy)
    assert filled.first().tmax == [1, 2, 3, 4, replacement]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    tmax = [0.1, 0.2, 0.3, 0.4, 0.7]
    assert (
        imputation.impute(make_station_days_df(spark, tmax=tmax), ["tmax"]).first().tmax
        == tmax
    )


@pytest.mark.parametrize(
    ("remove", "expected"), [(False, [0.01, 5.01, 0]), (True, [0, 5, 0])]
)
def test_precipitation_offset_removal_is_configurable(spark, remove, expected):
    rules = FillRules(remove_precipitation_offset=remove)
    filled = imputation.impute(
        make_station_days_df(spark, prcp=[0, 5, -0.5]), ["prcp"], rules
    )
    assert_close(filled.first().prcp, expected)


def test_spline_fill_matches_brute_force(spark, data_dir):
    result = collect_by_station(filling.precipitation_spline_fill(spark, data_dir))
    calendars = brute_force.build_station_calendars(data_dir, "prcp")
    assert result.keys() == calendars.keys()
    for station, calendar in calendars.items():
        amounts = [report.get("prcp") for report in calendar.values()]
        log_values, rows = brute_force.interpolate_log_amounts(amounts), result[station]
        assert list(rows.obs_date) == list(calendar)
        assert_close(rows.log_value, log_values)
        assert_close(rows.prcp, brute_force.invert_log_transform(log_values))
        assert list(rows.source) == [
            (
                "none"
                if y is None
                else "observed" if x is not None and x > -1.01 else "spline"
            )
            for x, y in zip(amounts, log_values)
        ]


def test_processed_days_match_brute_force(spark, data_dir):
    result = collect_by_station(preparation.impute_station_days(spark, data_dir))
    calendars = brute_force.build_station_calendars(data_dir, "tmax", min_days=365)
    assert result.keys() == calendars.keys()
    for station, calendar in calendars.items():
        rows = result[station]
        first = calendar[min(calendar)]
        assert list(rows.obs_date) == list(calendar)
        assert list(rows.day_of_year) == [date.timetuple().tm_yday for date in calendar]
        for element in ELEMENTS:
            assert_close(rows[element], brute_force.impute_element(calendar, element))
        assert_close(rows.temp_range, rows.tmax - rows.tmin)
        for name in STATION_ATTRIBUTES:
            assert (
                rows[name].isna() if first[name] is None else rows[name] == first[name]
            ).all()


def test_legacy_processed_days_match_brute_force(spark, data_dir):
    result = collect_by_station(preparation.impute_legacy_station_days(spark, data_dir))
    screened = run_sql(archive_sql.SCREEN_STATIONS, data_dir).to_pylist()
    assert result.keys() == {
        row["station"] for row in screened if row["status_as_coded"] == "kept"
    }
    calendars = brute_force.build_station_calendars(data_dir, "tmax")
    for station, rows in result.items():
        calendar = calendars[station]
        ranges = [
            r["tmax"] - r["tmin"]
            for r in calendar.values()
            if r.get("tmin") is not None
        ]
        replacement = np.median(ranges) if ranges else None
        for element in ELEMENTS:
            assert_close(
                rows[element],
                brute_force.impute_element(calendar, element, replacement),
            )


def test_precipitation_dataset_matches_brute_force(spark, data_dir):
    rows = preparation.prepare_precipitation_dataset(spark, data_dir).collect()
    calendars = brute_force.build_station_calendars(data_dir, "prcp", min_days=365)
    expected = {
        station: brute_force.impute_element(days, "prcp")
        for station, days in calendars.items()
    }
    assert (
        len({(row.item_id, row.split) for row in rows})
        == len(rows)
        == 3 * len(calendars)
    )
    for row in rows:
        end = {"train": -60, "validation": -30, "test": None}[row.split]
        assert_close(row.target, expected[row.item_id][:end], precision=2e-7)
        assert row.start_ts.date() == min(calendars[row.item_id])
        assert row.feat_static_cat == [sorted(calendars).index(row.item_id)]
