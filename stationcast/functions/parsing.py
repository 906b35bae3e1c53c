"""Strict parsers for the string fields of station reports. Each takes a column name."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stationcast.settings import TEMPERATURES

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def number(column: str) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces. Return null if invalid.

    A plain cast would also accept `1d`, `inf` and `NaN`. Nearly all fields are padded integers,
    which take a fast path that skips the regex.
    """
    value = f"try_cast({column} AS double)"
    is_plain_integer = f"CAST(try_cast({value} AS int) AS string) = ltrim({column})"
    is_finite_decimal = (
        f"abs({value}) < double('inf') AND {column} RLIKE r'{_DECIMAL_PATTERN}'"
    )
    return expr(f"CASE WHEN {is_plain_integer} OR {is_finite_decimal} THEN {value} END")


def parse_element_value(element: str) -> Column:
    """Parse a weather element, converting temperatures from tenths to degrees Celsius."""
    return number(element) / 10 if element in TEMPERATURES else number(element)


def valid_date(column: str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format. Return null if invalid."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({column} AS date) END"
    )


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return expr(f"{column} IS NULL OR ltrim({column}) = ''")
