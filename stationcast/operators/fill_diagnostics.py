"""Imputation diagnostics: fallback medians, fill counts per stage, outliers and holdout error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    expr,
    first,
    flatten,
    get,
    inline,
    lit,
    month,
    percentile,
    size,
    sort_array,
    struct,
    when,
)

from stationcast.functions.arrays import missing_count, sorted_median
from stationcast.functions.outliers import count_outliers, fences, is_outside
from stationcast.operators import imputation
from stationcast.operators.daily_calendar import (
    STATION_DAY,
    station_date_window,
    densify,
    collect_station_arrays,
    with_unbounded_frame,
)
from stationcast.settings import ELEMENTS, HORIZON, TEMPERATURES, FillRules


def fallback_medians(days: DataFrame) -> DataFrame:
    """Compute exact medians per station and element, by month of the year and overall."""
    elements = (*ELEMENTS, "temp_range")
    element_structs = [f"('{name}' AS element, {name} AS ordered)" for name in elements]
    monthly_values = (
        days.withColumn("temp_range", expr("tmax - tmin"))
        .repartition("station")
        .groupBy("station", month("obs_date").alias("month"))
        .agg(*[sort_array(collect_list(name)).alias(name) for name in elements])
        .selectExpr("station", "month", f"inline(array({', '.join(element_structs)}))")
        .filter("size(ordered) > 0")
    )
    month_stats = struct(
        "month",
        size("ordered").cast("bigint").alias("n_values"),
        sorted_median(col("ordered")).alias("month_median"),
    )
    stations = monthly_values.groupBy("station", "element").agg(
        collect_list(month_stats).alias("months"),
        sort_array(flatten(collect_list("ordered"))).alias("ordered"),
    )
    medians = stations.withColumn("station_median", sorted_median(col("ordered")))
    return medians.select("station", "element", inline("months"), "station_median")


def count_fill_stages(
    days: DataFrame,
    element: str = "tmax",
    horizon: int = HORIZON,
    rules: FillRules = FillRules(),
) -> DataFrame:
    """Count a temperature element's outliers and values imputed by each stage, per station.

    `filled_in_horizon` counts the imputed days in the last `horizon` days, which a backtest treats
    as ground truth.
    """
    medians = imputation.observed_medians([element])
    last_date = F.max("obs_date").over(with_unbounded_frame(station_date_window()))
    calendar = densify(days.withColumns(medians | {"last_date": last_date}))
    conditions = {
        "calendar_days": "true",
        "observed_days": "observed",
        "by_interpolation": f"{element}_source = '{imputation.INTERPOLATION}'",
        "by_month_median": f"{element}_source = '{imputation.MONTH_MEDIAN}'",
        "empty": f"{element} IS NULL",
        "filled_in_horizon": f"NOT observed AND datediff(last_date, obs_date) < {horizon}",
    }
    stations = collect_station_arrays(
        imputation.fill_within_month_of_year(
            calendar, [element], rules.interpolation_limit
        ),
        [element],
        **{name: first(name) for name in medians},
        **{
            name: expr(f"int(count_if({condition}))")
            for name, condition in conditions.items()
        },
    )
    for stage, filled in imputation.long_gap_stages(element, rules).items():
        still_missing = when(col("empty") > 0, missing_count(element)).otherwise(0)
        counts = {f"by_{stage}": col("empty") - still_missing, "empty": still_missing}
        stations = stations.withColumn(element, filled).withColumns(counts)
    outlier_count = count_outliers(element, col("fences")).alias("outliers")
    stage_cols = [name for name in stations.columns if name.startswith("by_")]
    return imputation.with_fences(stations, element, rules.fence_width).select(
        "station",
        "calendar_days",
        "observed_days",
        *stage_cols,
        outlier_count,
        "filled_in_horizon",
    )


def outlier_report(
    days: DataFrame,
    elements: Sequence[str] = TEMPERATURES,
    width: float = FillRules.fence_width,
) -> DataFrame:
    """Flag observations outside their station's fences; `cleaned` replaces them with the median."""
    window = with_unbounded_frame(station_date_window())
    quantiles = [0.25, 0.5, 0.75]
    quartiles = {
        f"{name}_q": percentile(name, quantiles).over(window) for name in elements
    }
    readings = [
        f"('{name}' AS element, {name} AS observed, {name}_q AS q)" for name in elements
    ]
    is_outlier = is_outside(col("observed"), col("lower_fence"), col("upper_fence"))
    return (
        days.withColumns(quartiles)
        .selectExpr(*STATION_DAY, f"inline(array({', '.join(readings)}))")
        .filter("observed IS NOT NULL")
        .select("*", *fences(get("q", 0), get("q", 2), width))
        .withColumn("is_outlier", is_outlier)
        .withColumn("cleaned", expr("if(is_outlier, q[1], observed)"))
        .drop("q")
    )


def holdout_error(
    days: DataFrame,
    element: str = "tmax",
    holdout_days: tuple[int, int] = (10, 19),
    limit: int = FillRules.interpolation_limit,
) -> DataFrame:
    """Hold out a range of days in every month and score seasonal imputation by month and stage."""
    is_holdout = dayofmonth("obs_date").between(*holdout_days)
    masked = densify(days).withColumns(
        {
            "hidden": when(is_holdout, col(element)),
            element: when(~is_holdout, col(element)),
        }
    )
    error = col(element) - col("hidden")
    return (
        imputation.fill_within_month_of_year(masked, [element], limit)
        .filter("hidden IS NOT NULL")
        .groupBy(
            month("obs_date").alias("month"),
            coalesce(f"{element}_source", lit("unfilled")).alias("stage"),
        )
        .agg(
            count("*").alias("n_hidden"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("bias"),
        )
    )
