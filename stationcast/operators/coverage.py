"""Profile the raw archive without preprocessing: exact coverage and approximate statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from stationcast.functions.calendar import days_in_year
from stationcast.functions.outliers import fences
from stationcast.functions.parsing import is_blank
from stationcast.operators.cleaning import get_valid_reports
from stationcast.settings import ELEMENTS, QUANTILE_ACCURACY, TEMPERATURES, FillRules

# Log2 of the HyperLogLog register count, giving a standard error of 0.6%.
_SKETCH_BITS = 15


def coverage_by_year(raw: DataFrame) -> DataFrame:
    """Count numeric, blank and unparseable rows and observed days per station, year and element."""
    blank_flags = {f"{element}_is_blank": is_blank(element) for element in ELEMENTS}
    reports = get_valid_reports(raw.withColumns(blank_flags))
    aggregates = {"all_rows": count("*")}
    for element in ELEMENTS:
        day_bit = f"if({element} IS NULL, 0L, 1L << dayofmonth(obs_date))"
        aggregates[f"{element}_numeric"] = count(element)
        aggregates[f"{element}_blank"] = count_if(f"{element}_is_blank")
        aggregates[f"{element}_days"] = F.expr(f"bit_count(bit_or({day_bit}))")
    yearly_counts = (
        reports.groupBy("station", trunc("obs_date", "month").alias("month"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .groupBy("station", year("month").alias("year"))
        .agg(*[F.sum(name).alias(name) for name in aggregates])
    )
    element_structs = [F.expr(f"""(
            '{element}' AS element,
            {element}_numeric AS numeric_rows,
            {element}_blank AS blank_rows,
            all_rows - {element}_numeric - {element}_blank AS junk_rows,
            int({element}_days) AS days_observed
        )""") for element in ELEMENTS]
    element_counts = yearly_counts.select(
        "station", "year", inline(array(*element_structs))
    )
    return element_counts.withColumn(
        "coverage", col("days_observed") / days_in_year("year")
    )


def estimate_fences(
    reports: DataFrame, width: float = FillRules.fence_width
) -> DataFrame:
    """Estimate temperature quartiles and outlier fences per station, without deduplicating."""
    values = reports.unpivot("station", TEMPERATURES, "element", "value").filter(
        "value IS NOT NULL"
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        values.groupBy("station", "element")
        .agg(count("*").alias("n_values"), quartiles.alias("q"))
        .selectExpr(
            "station",
            "element",
            "n_values",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
        )
        .select("*", *fences(col("q1"), col("q3"), width))
    )


def estimate_network_coverage(reports: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-days per element, by year and overall (`all`).

    Reports are scanned once; the totals come from merging the yearly HyperLogLog sketches.
    """
    hashed = reports.withColumns(
        {
            "stations": xxhash64("station"),
            "station_days": xxhash64("station", "obs_date"),
        }
    )
    hash_cols = ("stations", "station_days")

    def build_sketches(element: str) -> Column:
        keys = {name: when(isnotnull(element), col(name)) for name in hash_cols}
        return struct(
            count(element).alias("n_rows"),
            *[
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in keys.items()
            ],
        ).alias(element)

    yearly = hashed.groupBy(year("obs_date").alias("year")).agg(
        *map(build_sketches, ELEMENTS)
    )
    return (
        yearly.unpivot("year", ELEMENTS, "element", "sketch")
        .filter("sketch.n_rows > 0")
        .withColumn(
            "period", F.expr("explode(array(lpad(string(year), 4, '0'), 'all'))")
        )
        .groupBy("element", "period")
        .agg(
            F.sum("sketch.n_rows").alias("n_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(f"sketch.{n}")).alias(n)
                for n in hash_cols
            ],
        )
    )
