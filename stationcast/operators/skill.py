"""Score probabilistic forecasts and compare them with a climatology baseline.

The continuous ranked probability score (CRPS) of a sample is its mean absolute error minus half
its mean pairwise absolute difference. For sorted values, the second term reduces to a weighted
sum, which avoids generating pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    flatten,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)

from stationcast.functions.arrays import (
    array_sum,
    collect_sorted,
    evaluate_once,
    is_present,
    nan_to_null,
    non_missing_mean,
)
from stationcast.operators import sample_paths
from stationcast.operators.lookup import LookupTable
from stationcast.operators.ranking import with_cumulative_offset
from stationcast.operators.scoring import with_holdout
from stationcast.settings import DAYS_PER_YEAR, HORIZON
from stationcast.storage.scratch import checkpointed

# A date's climatology covers this many days on either side of it in all previous years.
CLIMATOLOGY_RADIUS_DAYS = 7
_MIN_CLIMATOLOGY_CRPS = 1e-9


def crps(values: Column, truth: Column) -> Column:
    """Compute the CRPS of an array of non-missing values; null if empty or `truth` is missing."""

    def score_sorted(sorted_values: Column) -> Column:
        count = size(sorted_values)

        def compute_term(value: Column, rank: Column) -> Column:
            error = value.cast("double") - nan_to_null(truth)
            return F.abs(error) - error * (2 * rank + 1 - count) / count

        return try_divide(array_sum(transform(sorted_values, compute_term)), count)

    return evaluate_once(sort_array(values), score_sorted)


def climatology_values(
    values: Column | str, position: Column, radius: int = CLIMATOLOGY_RADIUS_DAYS
) -> Column:
    """Return non-missing values within `radius` days of a position's date in all previous years."""

    def slice_window(years_back: Column) -> Column:
        centre = position - floor(years_back * DAYS_PER_YEAR).cast("int")
        start = greatest(centre - radius, lit(0))
        return F.slice(values, start + 1, greatest(centre + radius + 1 - start, lit(0)))

    year_offsets = sequence(
        lit(1), ((position + radius) / DAYS_PER_YEAR).cast("int") + 1
    )
    return F.filter(flatten(transform(year_offsets, slice_window)), is_present)


def compute_crps_skill(
    series: DataFrame,
    paths: DataFrame,
    horizon: int = HORIZON,
    max_gathered: int = sample_paths.MAX_COLLECTED_PATHS,
) -> DataFrame:
    """Compute each item's mean forecast CRPS, mean climatology CRPS and `skill` score.

    Only steps with an actual value and a climatology are scored. Skill is 1 for a perfect forecast,
    0 for one as good as the climatology, and null if the climatology is itself perfect.
    """

    def score_climatology(truth: Column, step: Column) -> Column:
        return crps(climatology_values("target", col("n_days") - horizon + step), truth)

    climatology_scores = transform("truth", score_climatology).alias("climate")
    baselines = checkpointed(
        with_holdout(series, horizon).select("item_id", "truth", climatology_scores)
    )

    def score_collected(items: DataFrame) -> DataFrame:
        def score_step(truth: Column, step: Column) -> Column:
            return crps(transform("paths", lambda path: get(path, step)), truth)

        scores = transform("truth", score_step).alias("scores")
        return items.join(baselines, "item_id").select(
            "item_id", "n_paths", "climate", scores
        )

    def score_distributed(values: DataFrame) -> DataFrame:
        return _compute_distributed_crps(values, baselines).join(
            baselines.drop("truth"), "item_id"
        )

    scored_df = sample_paths.aggregate_paths_by_item(
        paths, score_collected, score_distributed, horizon, max_gathered
    )
    comparable_scores = zip_with(
        "scores", "climate", lambda score, baseline: when(baseline.isNotNull(), score)
    )
    skill_sql = f"CASE WHEN climate_crps >= {_MIN_CLIMATOLOGY_CRPS} THEN 1 - crps / climate_crps END"
    return (
        scored_df.filter("exists(climate, score -> score IS NOT NULL)")
        .select(
            "item_id",
            "n_paths",
            size(array_compact("climate")).alias("n_scored"),
            non_missing_mean(comparable_scores).alias("crps"),
            non_missing_mean("climate").alias("climate_crps"),
        )
        .withColumn("skill", expr(skill_sql))
    )


def _compute_distributed_crps(values: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each item's per-step CRPS `scores` by ranking its values across the cluster."""
    step_keys = ["item_id", "step"]
    value_counts = values.groupBy(*step_keys, "value").count()
    offsets_df = with_cumulative_offset(
        value_counts, [*step_keys, "value"], col("count"), "offset"
    )
    steps = offsets_df.groupBy(*step_keys).agg(
        F.min("offset").alias("start"), F.sum("count").alias("n_paths")
    )
    truth = nan_to_null(expr("truth[step]")).alias("truth")
    step_lookup = LookupTable(
        steps.join(baselines, "item_id").select(*steps.columns, truth), step_keys
    )
    centred_rank = "(2 * (offset - start) + count - n_paths) / n_paths"
    term = f"abs(value - truth) - (value - truth) * {centred_rank}"
    return (
        step_lookup.join(offsets_df)
        .groupBy(*step_keys, "n_paths")
        .agg(expr(f"sum(count * ({term})) / n_paths").alias("score"))
        .groupBy("item_id", "n_paths")
        .agg(collect_sorted("step", score="score")["score"].alias("scores"))
    )
