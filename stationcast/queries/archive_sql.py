"""DuckDB reference SQL for the `archive` queries."""

from stationcast.queries.inputs_sql import (
    CALENDAR_CTE,
    DAYS_CTE,
    IS_LATEST_MESSAGE,
    MESSAGES_CTE,
    REPORTS_CTE,
    number,
    season,
    parse_date_sql,
)

_RAW_FIELDS_CTE = f"""
raw_fields AS (
    SELECT *, {number("text")} IS NOT NULL AS is_numeric,
           coalesce(regexp_full_match(text, ' *'), true) AS is_blank
    FROM (
        SELECT line_id, station, {parse_date_sql("obs_date")} AS day,
               unnest(['prcp', 'tmax', 'tmin', 'tavg']) AS element,
               unnest([prcp, tmax, tmin, tavg]) AS text
        FROM observations
    )
)
"""

CLEAN_OBSERVATIONS = f"""
WITH {REPORTS_CTE}
SELECT line_id, station, obs_date, latitude, longitude, elevation, station_name,
       prcp, tmax, tmin, tavg, tmax - tmin AS temp_range,
       month(obs_date)::INT AS month, day(obs_date)::INT AS day, year(obs_date)::INT AS year,
       dayofyear(obs_date)::INT AS day_of_year, {season("obs_date")} AS season
FROM reports WHERE obs_date IS NOT NULL
"""

QUARANTINE_BAD_OBSERVATIONS = f"""
WITH {_RAW_FIELDS_CTE}
SELECT line_id, 'station' AS field, 'no_station' AS reason, station AS raw_value
FROM observations WHERE station IS NULL
UNION ALL
SELECT line_id, 'obs_date', 'bad_date', obs_date
FROM observations WHERE {parse_date_sql("obs_date")} IS NULL
UNION ALL
SELECT line_id, element, 'not_numeric', text FROM raw_fields WHERE NOT is_numeric AND NOT is_blank
"""

ELEMENT_COVERAGE_BY_YEAR = f"""
WITH {_RAW_FIELDS_CTE},
years AS (
    SELECT station, year(day)::INT AS year, element,
           count(*) FILTER (is_numeric) AS numeric_rows,
           count(*) FILTER (is_blank) AS blank_rows,
           count(*) FILTER (NOT is_numeric AND NOT is_blank) AS junk_rows,
           (count(DISTINCT day) FILTER (is_numeric))::INT AS days_observed
    FROM raw_fields WHERE station IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT *, days_observed / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS coverage FROM years
"""

FIRST_ROW_PER_STATION_DAY = f"""
WITH {DAYS_CTE}
SELECT station, obs_date, line_id, prcp, tmax, tmin, tavg, copies, tmax_conflict
FROM days JOIN (
    SELECT station, obs_date, count(*) AS copies, count(DISTINCT tmax) > 1 AS tmax_conflict
    FROM usable GROUP BY ALL
) USING (station, obs_date)
"""

SCREEN_STATIONS = f"""
WITH {REPORTS_CTE}
SELECT station, count(*) AS raw_rows,
       count(obs_date) FILTER (tmax IS NOT NULL) AS usable_rows,
       count(DISTINCT obs_date) FILTER (tmax IS NOT NULL) AS usable_days,
       CASE WHEN usable_days < 365 THEN 'short_history' ELSE 'kept' END AS status,
       CASE WHEN usable_rows < 365 THEN 'short_history'
            WHEN usable_rows > usable_days THEN 'duplicate_date'
            ELSE 'kept' END AS status_as_coded
FROM reports WHERE station IS NOT NULL GROUP BY station
"""

PREPARATION_ROW_COUNTS = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE},
dense AS (SELECT * FROM calendar WHERE n_observed >= 365)
SELECT 'raw' AS stage, count(*) AS n_rows, count(DISTINCT station) AS n_stations FROM observations
UNION ALL SELECT 'identified', count(*), count(DISTINCT station) FROM identified
UNION ALL SELECT 'has_target', count(*), count(DISTINCT station) FROM usable
UNION ALL SELECT 'distinct_days', count(*), count(DISTINCT station) FROM days
UNION ALL SELECT 'long_enough', count(*), count(DISTINCT station) FROM dense WHERE tmax IS NOT NULL
UNION ALL SELECT 'dense', count(*), count(DISTINCT station) FROM dense
UNION ALL SELECT 'validation', count(*), count(DISTINCT station) FROM dense WHERE t < n_days - 30
UNION ALL SELECT 'train', count(*), count(DISTINCT station) FROM dense WHERE t < n_days - 60
"""

STATION_CATALOG = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}
SELECT station, row_number() OVER (ORDER BY station) - 1 AS category,
       station_name, latitude, longitude, elevation, first_date, last_date,
       n_observed::INT AS observed_days, n_days::INT AS calendar_days
FROM calendar WHERE t = 0 AND n_observed >= 365
"""

UPSERT_DAILY_UPDATES = f"""
WITH {REPORTS_CTE}, {MESSAGES_CTE},
stored AS (
    SELECT * FROM identified
    QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY line_id) = 1
),
winners AS (SELECT * FROM placed_messages QUALIFY {IS_LATEST_MESSAGE})
SELECT station, obs_date, w.prcp, w.tmax, w.tmin, w.tavg,
       CASE WHEN line_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin, update_id
FROM winners w LEFT JOIN stored USING (station, obs_date)
UNION ALL
SELECT station, obs_date, prcp, tmax, tmin, tavg, 'archive', NULL
FROM stored ANTI JOIN winners USING (station, obs_date)
"""
