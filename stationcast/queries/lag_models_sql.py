"""DuckDB SQL equivalents of the `lag_models` queries that apply saved weights."""

from stationcast.queries.inputs_sql import POINTS_CTE

# `known` holds a series' zero-filled history; each recursive step appends its prediction.
_ROLLOUT = f"""{POINTS_CTE},
models AS (
    SELECT model_name, list({{'lag': lag_days, 'weight': weight}} ORDER BY lag_days) AS terms
    FROM saved_models GROUP BY model_name
),
rolled AS (
    SELECT model_name, terms, item_id, split, 0 AS h, list_transform(
        target[greatest(n - 1200, 1):n - 30],
        lambda x: CASE WHEN NOT isnan(x) THEN x::DOUBLE ELSE 0 END
    ) AS known
    FROM series, models WHERE n > 30 AND split <> 'train'
    UNION ALL
    SELECT model_name, terms, item_id, split, h + 1, list_append(known, list_sum(
        list_transform(terms, lambda term: term.weight * coalesce(known[-term.lag], 0))
    ))
    FROM rolled WHERE h < 30
),
predictions AS (
    SELECT model_name, item_id, split, h, obs_date AS forecast_date, known[-1] AS prediction, value
    FROM rolled JOIN (SELECT *, t - n + 31 AS h FROM points) USING (item_id, split, h) WHERE h > 0
)
"""

SAVED_MODEL_ROLLOUT = f"""
WITH RECURSIVE {_ROLLOUT}
SELECT model_name, item_id, h, forecast_date, prediction FROM predictions WHERE split = 'test'
"""

SELECT_MODEL_ON_VALIDATION = f"""
WITH RECURSIVE {_ROLLOUT},
errors AS (
    SELECT item_id, model_name,
           avg(abs(prediction - value)) FILTER (split = 'validation') AS validation_mae,
           avg(abs(prediction - value)) FILTER (split = 'test') AS test_mae
    FROM predictions GROUP BY ALL
),
best AS (
    SELECT * FROM errors
    QUALIFY validation_mae <= min(validation_mae) OVER (PARTITION BY item_id) + 1e-9
)
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY model_name) = 1
"""

SAVED_MODEL_LOSS = f"""
WITH {POINTS_CTE},
present AS (SELECT * FROM points WHERE value IS NOT NULL),
terms AS (
    SELECT item_id, split, t, value, model_name, weight, t - lag_days AS lagged_t
    FROM present, saved_models
),
errors AS (
    SELECT model_name, p.split, sum(weight * coalesce(e.value, 0)) - p.value AS error
    FROM terms p
    LEFT JOIN present e ON e.item_id = p.item_id AND e.split = p.split AND e.t = p.lagged_t
    GROUP BY model_name, p.item_id, p.split, p.t, p.value
)
SELECT model_name, split, count(*) AS n_points, avg(error * error) AS mse, avg(abs(error)) AS mae
FROM errors GROUP BY ALL
"""
