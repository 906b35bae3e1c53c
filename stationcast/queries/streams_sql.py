"""DuckDB SQL equivalents of the `streams` queries."""

from stationcast.queries.inputs_sql import (
    CSV_DAYS_CTE,
    DAYS_CTE,
    IS_LATEST_MESSAGE,
    MESSAGES_CTE,
    SCORES_CTE,
    season,
)

STREAM_STATION_FILES = f"""
WITH {CSV_DAYS_CTE} SELECT station, obs_date, file_path, prcp, tmax, tmin, tavg FROM days
"""

STREAM_STATION_READINESS = f"""
WITH {DAYS_CTE}
SELECT station, count(*)::INT AS observed_days, min(obs_date) AS first_date,
       max(obs_date) AS last_date, (last_date - first_date + 1 - count(*))::INT AS missing_days,
       list(obs_date ORDER BY obs_date)[365] AS ready_on
FROM days GROUP BY station
"""

STREAM_CLEAN_UPDATES = f"""
WITH {MESSAGES_CTE}
SELECT *, tmax - tmin AS temp_range, {season("obs_date")} AS season FROM placed_messages
"""

STREAM_CONTEXT_WINDOWS = f"""
WITH {MESSAGES_CTE},
winners AS (SELECT * FROM placed_messages QUALIFY {IS_LATEST_MESSAGE}),
slots AS (
    SELECT *, forecast_start - unnest(range(1, 61))::INT AS obs_date
    FROM (SELECT station, max(obs_date) + 1 AS forecast_start FROM winners GROUP BY station)
)
SELECT station, forecast_start, list(coalesce(tmax, 0)::FLOAT ORDER BY obs_date) AS past_values,
       list((tmax IS NOT NULL)::FLOAT ORDER BY obs_date) AS past_observed_mask
FROM slots LEFT JOIN winners USING (station, obs_date) GROUP BY ALL
"""

STREAM_MISSING_VALUE_AUDIT = f"""
WITH {MESSAGES_CTE},
checked AS (
    SELECT *, issued_at::DATE AS issue_date, station IS NOT NULL AND obs_date IS NOT NULL AS ok
    FROM messages
)
SELECT issue_date, count(*) AS messages, count(*) FILTER (NOT ok) AS rejected,
       count(DISTINCT station) FILTER (ok) AS stations,
       count(*) FILTER (ok AND tmax IS NULL) AS missing_target,
       count(DISTINCT station) FILTER (ok AND tmax IS NULL) AS stations_with_missing,
       count(*) FILTER (ok AND obs_date < issue_date - 1) AS backdated
FROM checked GROUP BY issue_date
"""

STREAM_FORECAST_ERRORS = (
    f"WITH {SCORES_CTE} SELECT item_id, n_paths, mae, smape FROM scores"
)
