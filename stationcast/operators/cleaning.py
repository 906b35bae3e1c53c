"""Parse raw text reports into typed columns and identify invalid rows and fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stationcast.functions.calendar import calendar_columns
from stationcast.functions.parsing import (
    parse_element_value,
    is_blank,
    number,
    valid_date,
)
from stationcast.settings import ELEMENTS, LOCATION_COLUMNS

CLEAN_COLUMNS = (
    "station",
    "obs_date",
    *LOCATION_COLUMNS,
    "station_name",
    *ELEMENTS,
    "temp_range",
    "month",
    "day",
    "year",
    "day_of_year",
    "season",
)

NO_STATION = "no_station"
BAD_DATE = "bad_date"
NOT_NUMERIC = "not_numeric"


def parse_reports(raw: DataFrame, *required: str) -> DataFrame:
    """Parse the date and element columns, dropping rows with a null in any `required` column.

    Text that cannot be parsed becomes null. Other columns pass through.
    """
    parsers = {
        element: parse_element_value(element)
        for element in ELEMENTS
        if element in raw.columns
    }
    parsers["obs_date"] = valid_date("obs_date")
    pre_filter = {
        name: parsers.pop(name) for name in ("obs_date", *required) if name in parsers
    }
    # Use a generator to parse only once: predicate pushdown would duplicate a projection's work.
    generator = inline(
        array(struct(*[parser.alias(name) for name, parser in pre_filter.items()]))
    )
    reports = raw.select(
        *[name for name in raw.columns if name not in pre_filter], generator
    )
    for name in required:
        reports = reports.filter(isnotnull(name))
    return reports.withColumns(parsers).select(*raw.columns)


def get_valid_reports(raw: DataFrame) -> DataFrame:
    """Return parsed reports that have a station and a valid date."""
    return parse_reports(raw, "station", "obs_date")


def get_usable_reports(raw: DataFrame, target: str = "tmax") -> DataFrame:
    """Return valid reports that have a numeric value for the target element."""
    return parse_reports(raw, "station", "obs_date", target)


def rejection_reason() -> Column:
    """Return a raw report's rejection reason (missing station or invalid date), or null if valid."""
    return when(isnull("station"), NO_STATION).when(
        isnull(valid_date("obs_date")), BAD_DATE
    )


def get_rejected_reports(raw: DataFrame) -> DataFrame:
    """Return raw reports with a missing station or an invalid date, adding a `reason` column."""
    return raw.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def get_invalid_date_reports(raw: DataFrame) -> DataFrame:
    """Return raw reports without a valid date, unchanged."""
    return raw.filter(isnull(valid_date("obs_date")))


def to_clean_schema(reports: DataFrame, *leading_cols: str) -> DataFrame:
    """Conform parsed reports to the clean schema, with `leading_cols` first.

    The temperature range and calendar columns are recomputed. Missing columns are added as nulls,
    and extra columns, such as source flags, are dropped.
    """
    types = dict.fromkeys((*LOCATION_COLUMNS, *ELEMENTS), "double") | {
        "station_name": "string"
    }
    missing = {
        name: lit(None).cast(types[name])
        for name in types.keys() - set(reports.columns)
    }
    derived = {"temp_range": expr("tmax - tmin"), **calendar_columns("obs_date")}
    return (
        reports.withColumns(missing)
        .withColumns(derived)
        .select(*leading_cols, *CLEAN_COLUMNS)
    )


def find_invalid_fields(raw: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per missing station, invalid date, or non-blank, non-numeric element value."""
    checks = [
        ("station", NO_STATION, isnull("station")),
        ("obs_date", BAD_DATE, isnull(valid_date("obs_date"))),
        *[
            (name, NOT_NUMERIC, isnull(number(name)) & ~is_blank(name))
            for name in ELEMENTS
        ],
    ]
    violations = [
        when(
            failed,
            expr(f"('{field}' AS field, '{reason}' AS reason, {field} AS raw_value)"),
        )
        for field, reason, failed in checks
    ]
    return (
        raw.select(*id_cols, explode(array(*violations)).alias("finding"))
        .filter("finding IS NOT NULL")
        .select(*id_cols, "finding.*")
    )
