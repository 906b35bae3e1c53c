"""Multi-stage imputation of missing values in station calendars.

Each stage fills the values that earlier stages left missing:

1. linear interpolation of short gaps within each month of the year,
2. the median for that month of the year,
3. a rolling median for temperatures, or a spline for precipitation,
4. forward fill, then backward fill,
5. the station median.

The first two stages are window functions over daily rows. They leave gaps only in months that a
station never observed, so later stages operate on one array per station and can skip complete
arrays. All stages run after a single shuffle by station.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    month,
    percentile,
    sort_array,
    when,
)

from stationcast.functions import gap_filling
from stationcast.functions.outliers import sorted_fences, replace_outliers
from stationcast.functions.spline import fill_with_spline
from stationcast.operators.daily_calendar import (
    densify,
    collect_station_arrays,
    station_median,
    with_unbounded_frame,
)
from stationcast.settings import PRECIPITATION, TEMPERATURES, FillRules

OBSERVED = "observed"
INTERPOLATION = "interpolation"
MONTH_MEDIAN = "month_median"

# Day index within the same month concatenated across all years. February accounts for the leap
# days of earlier years.
_MONTH_OF_YEAR_INDEX_SQL = """
    dayofmonth(obs_date) + CASE month(obs_date)
        WHEN 2 THEN 28 * year(obs_date) + unix_date(trunc(obs_date, 'year')) - 365 * year(obs_date)
        ELSE dayofmonth(last_day(obs_date)) * year(obs_date)
    END
"""


def impute(
    days: DataFrame,
    elements: Sequence[str],
    rules: FillRules = FillRules(),
    legacy: bool = False,
) -> DataFrame:
    """Return one row per station with its `start_date` and an imputed daily array per element.

    An element that a station never observed stays null. Temperature outliers are replaced with the
    station's observed median or, in `legacy` mode, its median temperature range if available.
    """
    medians = observed_medians(elements)
    if legacy:
        medians["range_median"] = station_median(expr("tmax - tmin"))
    calendar = densify(days.withColumns(medians))
    calendar = fill_within_month_of_year(calendar, elements, rules.interpolation_limit)
    stations = collect_station_arrays(
        calendar, elements, **{name: first(name) for name in medians}
    )
    for name in elements:
        if name == PRECIPITATION:
            stations = fill_precipitation(stations, rules)
        for filled in long_gap_stages(name, rules).values():
            stations = stations.withColumn(name, filled)
        if name == PRECIPITATION:
            stations = stations.withColumn(
                name, expr(f"transform({name}, x -> if(x < 0, 0, x))")
            )
        else:
            element_median = col(f"{name}_median")
            replacement = (
                coalesce("range_median", element_median) if legacy else element_median
            )
            cleaned = replace_outliers(name, col("fences"), replacement)
            stations = with_fences(stations, name, rules.fence_width).withColumn(
                name, cleaned
            )
    return stations.select("station", "start_date", *elements)


def observed_medians(elements: Sequence[str]) -> dict[str, Column]:
    """Return per-station `<element>_median` expressions, to be applied before imputation."""
    return {f"{name}_median": station_median(name) for name in elements}


def fill_within_month_of_year(
    calendar: DataFrame,
    elements: Sequence[str],
    limit: int = FillRules.interpolation_limit,
) -> DataFrame:
    """Interpolate short gaps and fill the rest with the median, within each month of the year.

    The same month across all years forms one sequence, so 31 January is followed by the next
    1 January. The first `limit` days of a gap are linearly interpolated, or forward-filled if no
    later value exists. `<element>_source` records the source of each value.
    """
    month_window = Window.partitionBy("station", "_month").orderBy("obs_date")
    running_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    helper_cols, filled = {}, {}
    for name in elements:
        y0, x0, y1, x1, median = (
            f"_{name}_{suffix}" for suffix in ("a", "a_at", "b", "b_at", "median")
        )
        observed_index = f"CASE WHEN {name} IS NOT NULL THEN _place END"
        helper_cols |= {
            y0: expr(f"last({name}) IGNORE NULLS").over(running_window),
            x0: expr(f"last({observed_index}) IGNORE NULLS").over(running_window),
            # `lead` runs in linear time; an unbounded following frame would be quadratic.
            y1: expr(f"lead({name}) IGNORE NULLS").over(month_window),
            x1: expr(f"lead({observed_index}) IGNORE NULLS").over(month_window),
            median: percentile(name, 0.5).over(with_unbounded_frame(month_window)),
        }
        within_limit = f"_place - {x0} <= {limit}"
        interpolated = (
            f"{y0} + coalesce(({y1} - {y0}) * (_place - {x0}) / ({x1} - {x0}), 0)"
        )
        filled[name] = expr(
            f"coalesce({name}, CASE WHEN {within_limit} THEN {interpolated} END, {median})"
        )
        filled[f"{name}_source"] = expr(f"""CASE
            WHEN {name} IS NOT NULL THEN '{OBSERVED}'
            WHEN {within_limit} THEN '{INTERPOLATION}'
            WHEN {median} IS NOT NULL THEN '{MONTH_MEDIAN}'
        END""")
    index_cols = {"_month": month("obs_date"), "_place": expr(_MONTH_OF_YEAR_INDEX_SQL)}
    result = (
        calendar.withColumns(index_cols).withColumns(helper_cols).withColumns(filled)
    )
    return result.drop(*index_cols, *helper_cols)


def fill_precipitation(
    stations: DataFrame, rules: FillRules = FillRules()
) -> DataFrame:
    """Fill short interior gaps in each station's precipitation array with a spline in log space.

    All values, including observed ones, are log-transformed, back-transformed and clipped at zero.
    Values too negative for the transform count as missing. Adds the log values before filling as
    `known_logs` and after filling as `logs`. Only arrays with gaps are sent to Python.
    """
    shift = 1 + rules.precipitation_offset
    inverse_shift = shift if rules.remove_precipitation_offset else 1.0
    incomplete = when(gap_filling.has_gaps("known_logs"), col("known_logs"))
    log_sql = f"transform({PRECIPITATION}, amount -> ln(amount + {shift}D))"
    inverse_sql = f"transform(logs, y -> if(y IS NULL, NULL, greatest(exp(y) - {inverse_shift}D, 0)))"
    return (
        stations.withColumn("known_logs", expr(log_sql))
        .withColumn(
            "logs",
            coalesce(fill_with_spline(incomplete, rules.spline_limit), "known_logs"),
        )
        .withColumn(PRECIPITATION, expr(inverse_sql))
    )


def long_gap_stages(element: str, rules: FillRules = FillRules()) -> dict[str, Column]:
    """Return the long-gap fill expressions by stage name, in order; each replaces the array."""
    stages = {}
    if element in TEMPERATURES:
        stages["rolling_median"] = gap_filling.fill_with_rolling_median(
            element, rules.rolling_radius
        )
    return stages | {
        "forward": gap_filling.forward_fill(element, rules.carry_limit),
        "backward": gap_filling.backward_fill(element, rules.carry_limit),
        "station_median": gap_filling.fill_with_constant(
            element, col(f"{element}_median")
        ),
    }


def with_fences(stations: DataFrame, element: str, width: float) -> DataFrame:
    """Add the outlier `fences` of each station's filled array."""
    with_sorted_values = stations.withColumn("fences", sort_array(element))
    return with_sorted_values.withColumn("fences", sorted_fences(col("fences"), width))
