"""DuckDB reference SQL for the `datasets` queries."""

from stationcast.queries.inputs_sql import POINTS_CTE

_MISSING_CTE = f"""{POINTS_CTE},
missing AS (
    SELECT split, item_id, (series.n - count(value))::INT AS nan_count, series.n AS total_length
    FROM series LEFT JOIN points USING (item_id, split) GROUP BY split, item_id, series.n
)
"""

AUDIT_MISSING_VALUES = f"""
WITH {_MISSING_CTE}
SELECT split, count(*) AS total_series, count(*) FILTER (nan_count > 0) AS series_with_nans,
       sum(nan_count)::BIGINT AS total_nans
FROM missing GROUP BY split
"""

MISSING_VALUE_DETAILS = f"""
WITH {_MISSING_CTE}
SELECT *, floor(10000 * nan_count::BIGINT / total_length + 0.5) / 100 AS nan_pct
FROM missing WHERE nan_count > 0
"""

LOAD_TEST_SPLIT = f"""
WITH {POINTS_CTE}
SELECT item_id, start_date, CASE WHEN n > 0 THEN start_date + (n - 1) END AS end_date, n AS n_days,
       list_transform(target, lambda x: coalesce(x, 'NaN'::FLOAT)) AS target,
       [coalesce(feat_static_cat[1], row_number() OVER (ORDER BY item_id) - 1)] AS feat_static_cat,
       feat_static_real
FROM series WHERE split = 'test'
"""

UNPACK_SERIES = (
    f"WITH {POINTS_CTE} SELECT item_id, split, t, obs_date, value FROM points"
)

VALIDATE_SERIES_RECORDS = f"""
WITH {POINTS_CTE},
records AS (
    SELECT item_id, split, n, target, feat_static_cat[1] AS category,
           coalesce(feat_static_cat, []) AS cats, coalesce(feat_static_real, []) AS reals
    FROM series
)
SELECT item_id, split, 'short_target' AS problem FROM records WHERE n < 30
UNION ALL
SELECT item_id, split, 'nothing_observed' FROM records
WHERE len(list_filter(target, lambda x: NOT isnan(x))) = 0
UNION ALL
SELECT item_id, split, 'bad_static_cat' FROM records WHERE len(cats) <> 1 OR category IS NULL
UNION ALL
SELECT item_id, split, 'category_out_of_range' FROM records
WHERE category < 0 OR category >= (SELECT count(*) FROM series WHERE split = 'train')
UNION ALL
SELECT item_id, split, 'shared_category' FROM records
WHERE category IS NOT NULL QUALIFY count(*) OVER (PARTITION BY split, category) > 1
UNION ALL
SELECT item_id, split, 'bad_static_real' FROM records
WHERE len(reals) <> 3 OR len(list_filter(reals, lambda x: isfinite(x))) <> 3
"""

CHECK_SPLIT_NESTING = f"""
WITH {POINTS_CTE},
disagreeing AS (
    SELECT a.item_id FROM points a JOIN points b USING (item_id, t)
    WHERE a.value IS DISTINCT FROM b.value
),
items AS (
    SELECT item_id, max(n) FILTER (split = 'train') AS train_days,
           max(n) FILTER (split = 'validation') AS validation_days,
           max(n) FILTER (split = 'test') AS test_days,
           count(*) = 3 AND validation_days = train_days + 30 AND test_days = validation_days + 30
               AS lengths_ok,
           count(DISTINCT start_ts) = 1 AS starts_ok,
           item_id NOT IN (SELECT item_id FROM disagreeing) AS values_ok
    FROM series GROUP BY item_id
)
SELECT *, lengths_ok AND starts_ok AND values_ok AS is_sound FROM items
"""

SPLIT_OVERVIEW_POINTS = f"""
WITH {POINTS_CTE}
SELECT item_id, obs_date, max(value) FILTER (split = 'train') AS train_value,
       max(value) FILTER (split = 'validation') AS validation_value,
       max(value) FILTER (split = 'test') AS test_value,
       bool_or(split = 'train' AND t = n - 1) AS is_train_end,
       bool_or(split = 'validation' AND t = n - 1) AS is_validation_end
FROM points GROUP BY item_id, obs_date
"""

DATASET_SUMMARY = f"""
WITH {POINTS_CTE},
covered AS (
    SELECT split, min(obs_date) AS first_date, max(obs_date) AS last_date FROM points GROUP BY split
)
SELECT split, count(*) AS n_series, sum(n)::BIGINT AS total_values, min(n) AS min_length,
       max(n) AS max_length, first_date, last_date, sum(greatest(n - 29, 0))::BIGINT AS n_windows,
       count(*) FILTER (n < 1183) AS padded_series, min(item_id) AS first_item
FROM series LEFT JOIN covered USING (split) GROUP BY split, first_date, last_date
"""
