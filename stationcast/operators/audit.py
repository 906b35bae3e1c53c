"""Data quality checks and summaries for reviewing a stored dataset before training."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    date_from_unix_date,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    when,
    zip_with,
)

from stationcast.functions.arrays import (
    is_finite,
    is_present,
    missing_count,
    nan_to_null,
    value_at,
)
from stationcast.operators.lookup import LookupTable
from stationcast.operators.packing import with_start_and_length
from stationcast.settings import LOCATION_COLUMNS, SPLITS, WindowSpec
from stationcast.storage.scratch import checkpointed


def count_missing(series: DataFrame) -> DataFrame:
    """Return the number of missing target values and the total length of each series."""
    return series.select(
        "split",
        "item_id",
        missing_count("target").alias("nan_count"),
        size("target").alias("total_length"),
    )


def missing_by_split(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_missing` by split."""
    return counts.groupBy("split").agg(
        count("*").alias("total_series"),
        expr("count_if(nan_count > 0)").alias("series_with_nans"),
        F.sum("nan_count").alias("total_nans"),
    )


def missing_details(counts: DataFrame) -> DataFrame:
    """Filter `count_missing` output to series with missing values; add `nan_pct` (2 decimals)."""
    basis_points = "(20000L * nan_count + total_length) div (2L * total_length)"
    return counts.filter("nan_count > 0").withColumn(
        "nan_pct", expr(f"({basis_points}) / 100D")
    )


def record_problems(series: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Validate records against the model's input requirements and return one row per violation."""
    category = get("feat_static_cat", 0)
    finite_reals = forall("feat_static_real", is_finite)
    checks = {
        "short_target": size("target") >= spec.horizon,
        "nothing_observed": exists("target", is_present),
        "bad_static_cat": (size("feat_static_cat") == 1) & isnotnull(category),
        "bad_static_real": (size("feat_static_real") == len(LOCATION_COLUMNS))
        & finite_reals,
    }
    problems = [
        when(is_valid, None).otherwise(problem) for problem, is_valid in checks.items()
    ]
    # Checkpoint a narrow projection so that the category checks do not rescan the series.
    checked = series.withColumns({"category": category, "problems": array(*problems)})
    records = checkpointed(checked.select("item_id", "split", "category", "problems"))

    category_count = records.filter("split = 'train'").agg(count("*")).scalar()
    out_of_range = (col("category") < 0) | (col("category") >= category_count)
    row_problems = array_append("problems", when(out_of_range, "category_out_of_range"))
    violations = records.select(
        "item_id", "split", explode(row_problems).alias("problem")
    )

    categories = records.drop("problems")
    duplicate_keys = categories.groupBy("split", "category").count().filter("count > 1")
    duplicates = LookupTable(duplicate_keys, ["split", "category"]).join(
        categories, "left_semi"
    )
    return violations.filter("problem IS NOT NULL").unionByName(
        duplicates.selectExpr("item_id", "split", "'shared_category' AS problem")
    )


def pivot_splits(series: DataFrame) -> DataFrame:
    """Pivot to one row per item, with `<split>` (target) and `<split>_start` columns per split.

    Already pivoted input is returned unchanged, so reports can share a single pivot.
    """
    if "split" not in series.columns and set(SPLITS) <= set(series.columns):
        return series
    columns = [
        expr(f"first(if(split = '{split}', {column}, NULL)) IGNORE NULLS").alias(
            split + suffix
        )
        for split in SPLITS
        for column, suffix in (("target", ""), ("start_ts", "_start"))
    ]
    return series.groupBy("item_id").agg(*columns)


def nesting_report(series: DataFrame, horizon: int) -> DataFrame:
    """Check that each item's splits share a start, grow by `horizon` and match on their overlap."""
    pairs = list(combinations(SPLITS, 2))
    length_checks = [
        f"{b}_days - {a}_days <=> {horizon}" for a, b in zip(SPLITS, SPLITS[1:])
    ]
    start_checks = [f"coalesce({a}_start = {b}_start, true)" for a, b in pairs]
    return (
        pivot_splits(series)
        .withColumns({f"{split}_days": array_size(split) for split in SPLITS})
        .select(
            "item_id",
            *[f"{split}_days" for split in SPLITS],
            expr(" AND ".join(length_checks)).alias("lengths_ok"),
            expr(" AND ".join(start_checks)).alias("starts_ok"),
            least(*[_matches_on_overlap(a, b) for a, b in pairs]).alias("values_ok"),
        )
        .withColumn("is_sound", expr("lengths_ok AND starts_ok AND values_ok"))
    )


def _matches_on_overlap(left_col: str, right_col: str) -> Column:
    overlap_length = least(array_size(left_col), array_size(right_col))
    left = F.slice(left_col, 1, overlap_length)
    right = F.slice(right_col, 1, overlap_length)
    matches = zip_with(
        left, right, lambda a, b: nan_to_null(a).eqNullSafe(nan_to_null(b))
    )
    # Array equality is the fast path for nearly every pair, but it distinguishes null from NaN.
    return coalesce((left == right) | array_min(matches), lit(True))


def overview_points(series: DataFrame) -> DataFrame:
    """Align each item's splits by date and flag the last days of train and validation."""
    first_days = {
        f"{split}_first": expr(f"unix_date(date({split}_start))") for split in SPLITS
    }
    last_days = {
        f"{split}_last": expr(f"{split}_first + size({split}) - 1") for split in SPLITS
    }
    date_spine = explode(sequence(least(*first_days), greatest(*last_days)))
    in_range = {
        split: f"day BETWEEN {split}_first AND {split}_last" for split in SPLITS
    }
    return (
        pivot_splits(series)
        .withColumns(first_days)
        .withColumns(last_days)
        .withColumn("day", date_spine)
        .filter(" OR ".join(in_range.values()))
        .select(
            "item_id",
            date_from_unix_date("day").alias("obs_date"),
            *[
                value_at(s, expr(f"day - {s}_first")).alias(f"{s}_value")
                for s in SPLITS
            ],
            *[
                expr(f"coalesce({in_range[s]} AND day = {s}_last, false)").alias(
                    f"is_{s}_end"
                )
                for s in SPLITS[:-1]
            ],
        )
    )


def summarize_splits(series: DataFrame, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Summarise each split's series and value counts, date range and available windows."""
    return (
        with_start_and_length(series)
        .groupBy("split")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_days").alias("total_values"),
            F.min("n_days").alias("min_length"),
            F.max("n_days").alias("max_length"),
            expr("min(start_date) FILTER (WHERE n_days > 0)").alias("first_date"),
            expr("max(start_date + (n_days - 1)) FILTER (WHERE n_days > 0)").alias(
                "last_date"
            ),
            expr(f"sum(greatest(n_days - {spec.horizon} + 1, 0))").alias("n_windows"),
            expr(f"count_if(n_days < {spec.past_length + spec.horizon})").alias(
                "padded_series"
            ),
            F.min("item_id").alias("first_item"),
        )
    )


def preview_records(series: DataFrame, n_items: int = 1) -> DataFrame:
    """Return all splits of the first `n_items` items by id as a dataset preview."""
    item_ids = series.select("item_id").distinct().orderBy("item_id").limit(n_items)
    return series.join(item_ids, "item_id", "left_semi")
