"""DuckDB reference SQL for the `evaluation` queries."""

from stationcast.queries.inputs_sql import (
    BANDS_CTE,
    EPSILON,
    POINTS_CTE,
    SCORES_CTE,
    season,
    smape_term_sql,
)

SCORE_STORED_FORECASTS = f"WITH {SCORES_CTE} SELECT * EXCLUDE (naive_mae) FROM scores"

PUBLISH_FORECAST_REPORT = f"""
WITH {SCORES_CTE},
charts AS (
    SELECT item_id, min(obs_date) AS chart_start, list(actual ORDER BY h) AS actual,
           list(median ORDER BY h) FILTER (median IS NOT NULL) AS median,
           list(mean - std ORDER BY h) FILTER (mean IS NOT NULL) AS lo,
           list(mean + std ORDER BY h) FILTER (mean IS NOT NULL) AS hi
    FROM test_days LEFT JOIN bands USING (item_id, h) WHERE h > -30 GROUP BY item_id
)
SELECT item_id, coalesce(n_paths, 0) AS n_paths, chart_start, actual, median, lo, hi, mase, smape,
       avg(mase) OVER () AS mean_mase, avg(smape) FILTER (mase IS NOT NULL) OVER () AS mean_smape
FROM charts LEFT JOIN scores USING (item_id)
"""


def _crps_sql(samples_table: str) -> str:
    return f"""SELECT item_id, h, sqrt(count(*))::BIGINT AS n_values,
           avg(abs(a.x - a.actual)) - avg(abs(a.x - b.x)) / 2 AS crps
    FROM {samples_table} a JOIN {samples_table} b USING (item_id, h) GROUP BY item_id, h"""


SKILL_AGAINST_CLIMATOLOGY = f"""
WITH {SCORES_CTE},
truth AS (SELECT * FROM test_days WHERE h >= 1 AND actual IS NOT NULL),
drawn AS (SELECT item_id, h, actual, sampled AS x FROM truth JOIN path_values USING (item_id, h)),
earlier AS (
    SELECT item_id, h, actual, t - floor(365.25 * k)::INT + unnest(range(-7, 8)) AS t
    FROM (SELECT *, unnest(range(1, t // 365 + 3)) AS k FROM truth)
),
climate AS (
    SELECT item_id, earlier.h, earlier.actual, test_days.actual AS x
    FROM earlier JOIN test_days USING (item_id, t) WHERE test_days.actual IS NOT NULL
)
SELECT item_id, own.n_values AS n_paths, count(*)::INT AS n_scored, avg(own.crps) AS crps,
       avg(other.crps) AS climate_crps,
       CASE WHEN climate_crps >= 1e-9 THEN 1 - avg(own.crps) / climate_crps END AS skill
FROM ({_crps_sql("drawn")}) own JOIN ({_crps_sql("climate")}) other USING (item_id, h)
GROUP BY item_id, own.n_values
"""

FORECAST_BANDS = (
    f"WITH {BANDS_CTE} SELECT *, mean - std AS lo, mean + std AS hi FROM bands"
)

FORECAST_PLOT_TABLE = f"""
WITH {SCORES_CTE}
SELECT item_id, obs_date, CASE WHEN h >= 1 THEN h END AS h, actual, median,
       mean - std AS lo, mean + std AS hi
FROM test_days LEFT JOIN bands USING (item_id, h) WHERE h > -30
"""

OVERALL_FORECAST_SCORES = f"""
WITH {SCORES_CTE}
SELECT count(*) AS n_series, avg(mase) AS mean_mase, avg(smape) AS mean_smape,
       median(mase) AS median_mase, nullif(corr(mase, smape), 'NaN') AS correlation
FROM scores WHERE mase IS NOT NULL
"""

ERROR_BY_HORIZON = f"""
WITH {SCORES_CTE}
SELECT h, count(*) AS n_series, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(error) AS bias, avg(std) AS mean_std,
       avg((actual BETWEEN mean - std - 1e-9 AND mean + std + 1e-9)::INT) AS band_coverage
FROM steps WHERE actual IS NOT NULL GROUP BY h
"""

ERROR_BY_SEASON = f"""
WITH {SCORES_CTE}
SELECT {season("obs_date")} AS season, count(DISTINCT item_id) AS n_series, count(*) AS n_points,
       avg(abs(error)) AS mae, avg(error) AS bias,
       avg({smape_term_sql("median", "actual")}) AS smape
FROM steps WHERE actual IS NOT NULL GROUP BY ALL
"""

WORST_FORECAST_SERIES = f"""
WITH {SCORES_CTE}
SELECT (row_number() OVER (ORDER BY round(mae - naive_mae, 9) DESC, item_id))::INT AS place,
       item_id, mae, naive_mae, mae - naive_mae AS excess_error
FROM scores WHERE naive_mae IS NOT NULL QUALIFY place <= 20
"""

NAIVE_FORECASTS = f"""
WITH {POINTS_CTE},
test AS (SELECT *, t - n + 31 AS h FROM points WHERE split = 'test')
SELECT truth.item_id, period, truth.h, truth.obs_date AS forecast_date,
       repeated.value::DOUBLE AS prediction, truth.value::DOUBLE AS actual,
       abs(prediction - actual) AS abs_error
FROM (SELECT *, unnest([1, 7, 365]) AS period FROM test WHERE h >= 1) truth
JOIN test repeated
  ON repeated.item_id = truth.item_id AND repeated.h = 1 - period + (truth.h - 1) % period
WHERE truth.n >= 30 + period
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {POINTS_CTE},
test AS (
    SELECT item_id, n, t, obs_date, value::DOUBLE AS actual, (n - 1 - t) // 30 + 1 AS fold,
           abs(value::DOUBLE - lag(value) OVER (PARTITION BY item_id ORDER BY t)) AS change
    FROM points WHERE split = 'test'
),
origins AS (
    SELECT item_id, fold, obs_date AS forecast_start,
           last_value(actual IGNORE NULLS) OVER earlier AS forecast,
           avg(change) OVER earlier AS mase_scale
    FROM test
    WINDOW earlier AS (
        PARTITION BY item_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY t = n - 30 * fold AND t >= 60
)
SELECT item_id, fold, forecast_start, avg(abs(forecast - actual)) AS mae,
       avg({smape_term_sql("forecast", "actual")}) AS smape, mase_scale,
       CASE WHEN mase_scale IS NOT NULL THEN mae / greatest(mase_scale, {EPSILON}) END AS mase
FROM origins JOIN test USING (item_id, fold) GROUP BY item_id, fold, forecast_start, mase_scale
"""
