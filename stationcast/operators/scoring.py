"""Score forecasts against the last days of each series, which are held out as ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
)

from stationcast.functions import errors
from stationcast.functions.arrays import (
    collect_sorted,
    is_present,
    last_non_missing,
    missing_count,
    nan_to_null,
    slice_before,
)
from stationcast.functions.calendar import season
from stationcast.operators.lookup import LookupTable
from stationcast.operators.packing import with_start_and_length
from stationcast.operators.ranking import exact_medians
from stationcast.operators.sample_paths import (
    explode_steps,
    deduplicate_paths,
    summarize_paths,
    filter_valid_paths,
)
from stationcast.settings import HORIZON, QUANTILE_ACCURACY
from stationcast.storage.scratch import checkpointed

# Columns added by `with_holdout`.
HOLDOUT_COLUMNS = ("forecast_start", "truth", "recent", "last_value", "mase_scale")

# Score columns stored for each item.
SCORE_COLUMNS = ("item_id", "n_paths", "n_scored", "mae", "smape", "mase_scale", "mase")

# Maximum number of scores for which the median is computed in a single task.
MAX_COLLECTED_SCORES = 1_000_000


def with_holdout(
    series: DataFrame, horizon: int = HORIZON, period: int = 1
) -> DataFrame:
    """Keep the series longer than the horizon and add the columns needed to score a forecast.

    `truth` is the last horizon and `recent` the last two. `last_value` and `mase_scale`, which
    uses a lag of `period` days, are computed from the history before the holdout.
    """
    history = expr(f"slice(target, 1, n_days - {horizon})")
    return (
        with_start_and_length(series)
        .filter(col("n_days") > horizon)
        .withColumns(
            {
                "forecast_start": expr(f"date_add(start_date, n_days - {horizon})"),
                "truth": F.slice("target", -horizon, horizon),
                "recent": slice_before("target", col("n_days"), 2 * horizon),
                "last_value": last_non_missing(history),
                "mase_scale": errors.mase_scale(history, period),
            }
        )
    )


def select_holdouts(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Select each item's `HOLDOUT_COLUMNS`, which are cheaper to shuffle than the full series."""
    return with_holdout(series, horizon).select("item_id", *HOLDOUT_COLUMNS)


def join_holdouts_with_paths(
    series: DataFrame, paths: DataFrame, horizon: int = HORIZON, how: str = "inner"
) -> DataFrame:
    """Join each item's holdout to the summary of its sample paths."""
    return select_holdouts(series, horizon).join(
        summarize_paths(paths, horizon), "item_id", how
    )


def with_scores(forecasts: DataFrame) -> DataFrame:
    """Score each row's `median` against its holdout; `naive_mae` scores the last-value baseline."""
    naive_forecast = array_repeat("last_value", size("truth"))
    return forecasts.withColumns(
        {
            "n_scored": size("truth") - missing_count("truth"),
            "mae": errors.mae("median", "truth"),
            "smape": errors.smape("median", "truth"),
            "naive_mae": errors.mae(naive_forecast, "truth"),
        }
    ).withColumn("mase", errors.mase(col("mae"), col("mase_scale")))


def aggregate_scores(
    scores: DataFrame, max_gathered: int = MAX_COLLECTED_SCORES
) -> DataFrame:
    """Aggregate series with a MASE to one row: mean scores, median MASE, MASE-sMAPE correlation."""
    valid_scores = checkpointed(scores.select("mase", "smape")).filter(
        "mase IS NOT NULL"
    )
    if valid_scores.count() <= max_gathered:
        median = F.median("mase")
    else:
        median = lit(
            exact_medians(valid_scores, [], "mase", "median").first()["median"]
        )
    correlation = (
        "try_divide(covar_pop(mase, smape), stddev_pop(mase) * stddev_pop(smape))"
    )
    return valid_scores.agg(
        count("*").alias("n_series"),
        avg("mase").alias("mean_mase"),
        avg("smape").alias("mean_smape"),
        median.alias("median_mase"),
        expr(correlation).alias("correlation"),
    )


def rank_worst_series(scores: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` series whose MAE most exceeds the naive baseline's, ranked in `place`."""
    columns = ("item_id", "mae", "naive_mae", "excess_error")
    # Round so that floating-point noise does not break ties between equal errors.
    sort_key = struct(-F.round("excess_error", 9), "item_id")
    return (
        scores.withColumn("excess_error", expr("mae - naive_mae"))
        .filter("excess_error IS NOT NULL")
        .select(sort_key.alias("order"), *columns)
        .orderBy("order")
        .limit(top_n)
        .agg(collect_sorted("order", row=struct(*columns)).alias("worst"))
        .selectExpr("posexplode(worst.row)")
        .selectExpr("pos + 1 AS place", "col.*")
    )


def _compute_step_errors(forecasts: DataFrame) -> DataFrame:
    steps = explode_steps(forecasts, "truth").filter(is_present(col("truth")))
    return steps.withColumn("error", expr("median - truth"))


def aggregate_errors_by_step(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics and band coverage per step, across all series."""
    return (
        _compute_step_errors(forecasts)
        .groupBy("h")
        .agg(
            count("*").alias("n_series"),
            expr("avg(abs(error))").alias("mae"),
            expr("sqrt(avg(error * error))").alias("rmse"),
            avg("error").alias("bias"),
            avg("std").alias("mean_std"),
            expr("avg(int(abs(truth - mean) <= std + 1e-9))").alias("band_coverage"),
        )
    )


def aggregate_errors_by_season(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics by season of the forecast date, weighting all days equally."""
    return (
        _compute_step_errors(forecasts)
        .groupBy(season(expr("date_add(forecast_start, h - 1)")).alias("season"))
        .agg(
            count_distinct("item_id").alias("n_series"),
            count("*").alias("n_points"),
            expr("avg(abs(error))").alias("mae"),
            avg("error").alias("bias"),
            avg(errors.symmetric_error(col("median"), col("truth"))).alias("smape"),
        )
    )


def join_paths_with_truth(
    series: DataFrame, paths: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Join each distinct valid path to its item's `truth`, keeping hot items distributed."""
    truth_lookup = LookupTable(
        select_holdouts(series, horizon).select("item_id", "truth"), ["item_id"]
    )
    return truth_lookup.join(
        deduplicate_paths(filter_valid_paths(paths, horizon)), "inner", ["sample_id"]
    )


def estimate_error_quantiles(
    series: DataFrame,
    paths: DataFrame,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95),
    horizon: int = HORIZON,
) -> DataFrame:
    """Estimate percentiles of the error (path minus truth) per step, over all paths and series."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        join_paths_with_truth(series, paths, horizon)
        .selectExpr("sample_path", "posexplode(truth) AS (step, actual)")
        .filter(is_present(col("actual")))
        .selectExpr("step + 1 AS h", "double(sample_path[step]) - actual AS error")
        .groupBy("h")
        .agg(
            count("*").alias("n_errors"),
            percentile_approx("error", quantiles, QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "h", "n_errors", *[f"q[{i}] AS p{p:02d}" for i, p in enumerate(percentiles)]
        )
    )


def plot_table(forecasts: DataFrame) -> DataFrame:
    """Return each item's recent days, with the median forecast and its band where available."""
    step_sql = "pos - size(recent) + size(truth)"
    return (
        forecasts.select("*", posexplode("recent"))
        .withColumns({"step": expr(step_sql), "actual": nan_to_null("col")})
        .selectExpr(
            "item_id",
            "date_add(forecast_start, step) AS obs_date",
            "CASE WHEN step >= 0 THEN step + 1 END AS h",
            "double(actual) AS actual",
            "get(median, step) AS median",
            "get(mean, step) - get(std, step) AS lo",
            "get(mean, step) + get(std, step) AS hi",
        )
    )
