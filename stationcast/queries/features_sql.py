"""DuckDB reference SQL for the `features` queries, except those that use random sampling."""

from stationcast.queries.inputs_sql import LAGS, POINTS_CTE, time_features

_STATIC_FEATURES = "feat_static_cat AS static_categorical_features, feat_static_real AS static_real_features"


def _windows_cte(split_point: str) -> str:
    """Build the `windows` CTE, splitting each test series at a point derived from its length."""
    return f"""{POINTS_CTE},
    slots AS (
        SELECT item_id, split, start_date, {split_point} AS split_point,
               unnest(range({split_point} - 1153, {split_point} + 30))::INT AS t
        FROM series WHERE split = 'test' AND {split_point} >= 0
    ),
    cells AS (
        SELECT item_id, split, t, start_date + split_point AS forecast_start,
               t < split_point AS is_past, coalesce(value, 0)::FLOAT AS filled,
               (value IS NOT NULL)::FLOAT AS mask, (t < 0)::FLOAT AS is_pad,
               CASE WHEN t < 0 THEN [0, 0, 0, 0]::FLOAT[]
                    ELSE [{", ".join(time_features("start_date + t", "t"))}] END AS features
        FROM slots LEFT JOIN points USING (item_id, split, t)
    ),
    cut AS (
        SELECT item_id, split, forecast_start,
               list(filled ORDER BY t) FILTER (is_past) AS past_values,
               list(mask ORDER BY t) FILTER (is_past) AS past_observed_mask,
               list(is_pad ORDER BY t) FILTER (is_past) AS past_is_pad,
               list(features ORDER BY t) FILTER (is_past) AS past_time_features,
               list(features ORDER BY t) FILTER (NOT is_past) AS future_time_features,
               list(filled ORDER BY t) FILTER (NOT is_past) AS future_values,
               list(mask ORDER BY t) FILTER (NOT is_past) AS future_observed_mask
        FROM cells GROUP BY ALL
    ),
    windows AS (SELECT cut.* EXCLUDE (split), {_STATIC_FEATURES} FROM cut JOIN series USING (item_id, split))
    """


def _map_days_sql(feature: str) -> str:
    return f"list_transform(range(n)::INT[], lambda t: {feature})"


MODEL_INPUT_SERIES = f"""
WITH {POINTS_CTE}
SELECT item_id, start_date,
       list_transform(target, lambda x: CASE WHEN NOT isnan(x) THEN x ELSE 0 END) AS "values",
       list_transform(target, lambda x: coalesce(NOT isnan(x), false)::FLOAT) AS observed_mask,
       [{", ".join(map(_map_days_sql, time_features("start_date + t", "t")))}] AS time_features,
       {_STATIC_FEATURES}
FROM series WHERE split = 'train'
"""

LAG_FEATURES = f"""
WITH {POINTS_CTE},
train AS (SELECT * FROM points WHERE split = 'train')
SELECT today.item_id, today.t, today.obs_date, today.value, list(earlier.value ORDER BY k) AS lags
FROM (SELECT *, unnest({LAGS}) AS k FROM train) today
LEFT JOIN train earlier ON earlier.item_id = today.item_id AND earlier.t = today.t - k
GROUP BY ALL
"""

MULTI_HORIZON_TRAINING_ROWS = f"""
WITH {POINTS_CTE},
train AS (SELECT * FROM points WHERE split = 'train' AND value IS NOT NULL),
labelled AS (
    SELECT *, n - 30 * ((n - 1 - t) // 30 + 1) AS split_point FROM train WHERE split_point >= 0
),
contexts AS (
    SELECT item_id, split_point, arg_max(value, t) AS last_value, avg(value::DOUBLE) AS context_mean
    FROM (
        SELECT *, unnest(range(split_point - 60, split_point)) AS t
        FROM (SELECT DISTINCT item_id, split_point FROM labelled)
    ) JOIN train USING (item_id, t)
    GROUP BY ALL
),
lagged AS (
    SELECT l.item_id, l.split_point, l.t, l.obs_date, l.value, list(e.value ORDER BY k) AS lags
    FROM (SELECT *, unnest({LAGS}) AS k FROM labelled) l
    LEFT JOIN train e ON e.item_id = l.item_id AND e.t = l.t - k AND e.t < l.split_point
    GROUP BY ALL
)
SELECT item_id, split_point, t - split_point + 1 AS h, obs_date AS label_date, value AS label,
       log10(2 + t) AS age, last_value, context_mean, lags
FROM lagged LEFT JOIN contexts USING (item_id, split_point)
"""

BACKTEST_WINDOWS = f"WITH {_windows_cte('n - 30')} SELECT * FROM windows"

FORECAST_WINDOWS = f"""
WITH {_windows_cte("n")} SELECT * EXCLUDE (future_values, future_observed_mask) FROM windows
"""

BACKTEST_BATCHES = f"""
WITH {_windows_cte("n - 30")}
SELECT batch_id, list(item_id ORDER BY item_id) AS item_ids,
       list(forecast_start ORDER BY item_id) AS forecast_starts,
       list(past_values ORDER BY item_id) AS past_values,
       list(past_observed_mask ORDER BY item_id) AS past_observed_mask
FROM (SELECT *, (row_number() OVER (ORDER BY item_id) - 1) // 64 AS batch_id FROM windows)
GROUP BY batch_id
"""

WINDOW_FIELD_SHAPES = f"""
WITH {_windows_cte("n - 30")},
flat(field, element_type, entries) AS (
    SELECT 'past_values', 'float', past_values FROM windows
    UNION ALL SELECT 'past_observed_mask', 'float', past_observed_mask FROM windows
    UNION ALL SELECT 'future_values', 'float', future_values FROM windows
    UNION ALL SELECT 'future_observed_mask', 'float', future_observed_mask FROM windows
    UNION ALL SELECT 'static_real_features', 'float', static_real_features FROM windows
    UNION ALL
    SELECT 'static_categorical_features', 'bigint', static_categorical_features FROM windows
),
nested(field, entries) AS (
    SELECT 'past_time_features', past_time_features FROM windows
    UNION ALL SELECT 'future_time_features', future_time_features FROM windows
),
shapes(field, element_type, length, inner_lengths, has_nulls) AS (
    SELECT field, element_type, len(entries), NULL, list_count(entries) < len(entries) FROM flat
    UNION ALL
    SELECT field, 'float', len(entries), list_transform(entries, lambda x: len(x)),
           list_count(entries) < len(entries)
           OR list_count(flatten(entries)) < len(flatten(entries))
    FROM nested
)
SELECT field, element_type, length::INT AS length, list_min(inner_lengths)::INT AS min_inner,
       list_max(inner_lengths)::INT AS max_inner, coalesce(has_nulls, true) AS has_nulls,
       count(*) AS n_windows
FROM shapes GROUP BY ALL
"""
