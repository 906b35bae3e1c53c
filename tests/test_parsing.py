"""Tests for number parsing, date parsing and the clean schema."""

import datetime as dt

import pytest

from stationcast.functions.parsing import number, valid_date
from stationcast.operators import cleaning
from stationcast.settings import PreparationRules, WindowSpec
from stationcast.sources.tables import create_local_dataframe
from tests.awkward_tables import INVALID_DATES
from tests.helpers import collect_sorted_rows

# The malformed values are synthetic test data.
VALID_NUMBERS = {
    "  -35": -35.0,
    "+45": 45.0,
    "87.": 87.0,
    ".5": 0.5,
    "1e3": 1000.0,
    "1.5E-1  ": 0.15,
    "-9999": -9999.0,
    "007": 7.0,
    "12345678901": 12345678901.0,
}
INVALID_NUMBERS = [
    "",
    "  ",
    "nan",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "1d",
    "7f",
    "0x1F",
    "0x1p3",
    "12,5",
    "1 2",
    "--",
    "-",
    ".",
    "e3",
    "1e",
    "\t5",
    "5\n",
    "−12",
    "٣",
    "1" * 50_000 + "x",
]


def run_parser(spark, parser, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parser_accepts_only_finite_decimals(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = VALID_NUMBERS | dict.fromkeys([*INVALID_NUMBERS, None])
    assert run_parser(session, number, expected) == expected


def test_date_parser_accepts_only_valid_iso_dates(spark):
    expected = {"2020-02-29": dt.date(2020, 2, 29), "9999-12-31": dt.date.max}
    expected |= dict.fromkeys([*INVALID_DATES, "1900-02-29"])
    assert run_parser(spark, valid_date, expected) == expected


def test_clean_schema_adds_missing_columns_and_drops_unknown_columns(spark):
    raw = create_local_dataframe(
        spark,
        [("S", "2020-12-31", "   77", "    5", ",,E", "12")],
        "station string, obs_date string, tmax string, prcp string,"
        " tmax_attributes string, snwd string",
    )
    clean = cleaning.to_clean_schema(cleaning.parse_reports(raw))
    assert tuple(clean.columns) == cleaning.CLEAN_COLUMNS
    columns = (
        "prcp",
        "tmax",
        "tmin",
        "temp_range",
        "station_name",
        "day_of_year",
        "season",
    )
    assert collect_sorted_rows(clean, *columns) == [
        (5.0, 7.7, None, None, None, 366, 1)
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: PreparationRules(target="snwd"),
        lambda: PreparationRules(horizon=0),
        lambda: WindowSpec(lags=()),
        lambda: WindowSpec(lags=(0, 1)),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
