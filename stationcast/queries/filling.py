"""Queries that report gaps in station calendars and the results of each imputation method."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, median, when

from stationcast.functions.gap_filling import (
    backward_fill,
    forward_fill,
    fill_with_rolling_median,
)
from stationcast.operators import fill_diagnostics, imputation
from stationcast.operators.daily_calendar import (
    STATION_DAY,
    densify,
    find_gaps,
    collect_station_arrays,
    explode_station_arrays,
    filter_by_min_history,
)
from stationcast.queries.inputs import kept_days
from stationcast.settings import (
    ELEMENTS,
    HORIZON,
    STATION_ATTRIBUTES,
    TEMPERATURES,
    FillRules,
)


def dense_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily calendar per station, with null measurements on unreported days."""
    calendar = densify(kept_days(spark, data_dir, *ELEMENTS, *STATION_ATTRIBUTES))
    return calendar.select(*STATION_DAY, "observed", *ELEMENTS, *STATION_ATTRIBUTES)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive days with no maximum temperature."""
    return find_gaps(kept_days(spark, data_dir))


def seasonal_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `tmax` as observed, after month-of-year interpolation and after monthly median fill."""
    calendar = densify(kept_days(spark, data_dir))
    return imputation.fill_within_month_of_year(calendar, ["tmax"]).selectExpr(
        *STATION_DAY,
        "if(observed, tmax, NULL) AS tmax",
        f"if(tmax_source = '{imputation.MONTH_MEDIAN}', NULL, tmax) AS interpolated",
        "tmax AS filled",
    )


def monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medians used to impute long gaps, per station, element and month of the year."""
    return fill_diagnostics.fallback_medians(kept_days(spark, data_dir, *ELEMENTS))


def rolling_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures with a rolling median over seven days on either side."""
    stations = collect_station_arrays(
        densify(kept_days(spark, data_dir, *TEMPERATURES)), TEMPERATURES
    )
    array_columns = {f"{name}_observed": col(name) for name in TEMPERATURES}
    array_columns |= {
        name: fill_with_rolling_median(name, FillRules.rolling_radius)
        for name in TEMPERATURES
    }
    was_filled = [
        f"int({name}_observed IS NULL AND {name} IS NOT NULL)" for name in TEMPERATURES
    ]
    return explode_station_arrays(
        stations.withColumns(array_columns), list(array_columns)
    ).selectExpr(*STATION_DAY, *TEMPERATURES, f"{' + '.join(was_filled)} AS n_filled")


def precipitation_spline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute short precipitation gaps by cubic spline interpolation in log space."""
    stations = collect_station_arrays(
        densify(kept_days(spark, data_dir, target="prcp")), ["prcp"]
    )
    days = explode_station_arrays(
        imputation.fill_precipitation(stations), ["known_logs", "logs", "prcp"]
    )
    source = _source(observed="known_logs", spline="logs", otherwise="none")
    return days.select(*STATION_DAY, col("logs").alias("log_value"), "prcp", source)


def bounded_carry_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute `tmax` by bounded forward and backward fill, falling back to the station median."""
    stations = (
        collect_station_arrays(
            densify(kept_days(spark, data_dir)), ["tmax"], median=median("tmax")
        )
        .withColumn("forward", forward_fill("tmax", FillRules.carry_limit))
        .withColumn("backward", backward_fill("forward", FillRules.carry_limit))
    )
    return explode_station_arrays(stations, ["tmax", "forward", "backward"]).select(
        *STATION_DAY,
        coalesce("backward", "median").alias("tmax"),
        _source(
            observed="tmax", forward="forward", backward="backward", otherwise="median"
        ),
    )


def replace_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each observed temperature against its station's IQR fences and replace outliers."""
    return fill_diagnostics.outlier_report(kept_days(spark, data_dir, *TEMPERATURES))


def fill_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each prepared station's values by imputation stage."""
    counts = fill_diagnostics.count_fill_stages(
        filter_by_min_history(kept_days(spark, data_dir))
    )
    return counts.withColumnRenamed("filled_in_horizon", f"filled_in_last_{HORIZON}")


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the seasonal imputation error on held-out temperature observations."""
    return fill_diagnostics.holdout_error(kept_days(spark, data_dir))


def _source(otherwise: str, **columns_by_label: str) -> Column:
    """Return the label of the first non-null column, or `otherwise` if all are null."""
    label_exprs = [
        when(isnotnull(column), label) for label, column in columns_by_label.items()
    ]
    return coalesce(*label_exprs, lit(otherwise)).alias("source")
