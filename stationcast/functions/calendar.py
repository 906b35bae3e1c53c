"""Calendar columns and the time features used as model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    dayofmonth,
    dayofyear,
    lit,
    log10,
    make_date,
    month,
    weekday,
)


def season(date: Column | str) -> Column:
    """Return the meteorological season: 1 = Dec-Feb, 2 = Mar-May, 3 = Jun-Aug, 4 = Sep-Nov."""
    return (month(date) % 12 / 3).cast("int") + 1


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return the calendar columns of the clean schema, keyed by column name."""
    return {
        "month": month(date),
        "day": dayofmonth(date),
        "year": F.year(date),
        "day_of_year": dayofyear(date),
        "season": season(date),
    }


def days_in_year(year: Column | str) -> Column:
    """Return the number of days in the year (365 or 366)."""
    return dayofyear(make_date(year, lit(12), lit(31)))


def day_of_week_feature(start: Column | str, position: Column) -> Column:
    """Scale the day of the week (Monday to Sunday) to [-0.5, 0.5]."""
    return weekday(date_add(start, position)) / 6 - 0.5


def day_of_month_feature(start: Column | str, position: Column) -> Column:
    """Scale the day of the month (1 to 31) to [-0.5, 0.5]."""
    return (dayofmonth(date_add(start, position)) - 1) / 30 - 0.5


def day_of_year_feature(start: Column | str, position: Column) -> Column:
    """Scale the day of the year (1 to 366) to [-0.5, 0.5]."""
    return (dayofyear(date_add(start, position)) - 1) / 365 - 0.5


def age(position: Column) -> Column:
    """Return the log-scaled offset from the start of the series."""
    return log10(position + 2)


# Each function takes a series' start date and a position. Models expect features in this order.
TIME_FEATURES = (
    day_of_week_feature,
    day_of_month_feature,
    day_of_year_feature,
    lambda _, position: age(position),
)


def time_features_at(start: Column | str, position: Column) -> Column:
    """Return all time features at `position` as a float array."""
    return array(*[feature(start, position).cast("float") for feature in TIME_FEATURES])
