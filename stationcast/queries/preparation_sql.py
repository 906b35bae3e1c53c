"""DuckDB SQL equivalents of the `preparation` queries, except those using spline interpolation."""

from stationcast.queries.filling_sql import FILL_CASCADE_CTE
from stationcast.queries.inputs_sql import (
    CALENDAR_CTE,
    CSV_DAYS_CTE,
    DAYS_CTE,
    IS_LATEST_MESSAGE,
    MESSAGES_CTE,
    REPORTS_CTE,
    time_features,
)

_SPLITS = "(VALUES ('train', 60), ('validation', 30), ('test', 0)) AS splits(split, held_back)"

# Aggregate expressions over calendar rows grouped by station.
_STATIC_FEATURES = """
[row_number() OVER (ORDER BY station) - 1] AS feat_static_cat,
list_transform(
    first([latitude, longitude, elevation] ORDER BY t), lambda x: coalesce(x, 'NaN')::FLOAT
) AS feat_static_real
"""


def _dataset_sql(outlier_replacement: str) -> str:
    return f"""
    cleaned AS (
        SELECT *, CASE WHEN is_outlier THEN {outlier_replacement} ELSE filled END AS value FROM cascade
    ),
    packed AS (
        SELECT station, min(obs_date)::TIMESTAMP AS start_ts,
               list(value::FLOAT ORDER BY t) AS whole, {_STATIC_FEATURES}
        FROM cleaned GROUP BY station
    )
    SELECT station AS item_id, split, start_ts, whole[1:len(whole) - held_back] AS target,
           feat_static_cat, feat_static_real
    FROM packed, {_SPLITS}
    """


def _daily_array_sql(expr: str, fill_value: str) -> str:
    return f"list(coalesce({expr}, {fill_value})::FLOAT ORDER BY t)"


PREPARE_DATASET = (
    f"WITH {CSV_DAYS_CTE}, {FILL_CASCADE_CTE}, {_dataset_sql('station_median')}"
)

PREPARE_LEGACY_DATASET = f"""
WITH {REPORTS_CTE},
days AS (
    SELECT * FROM usable ANTI JOIN (
        SELECT station FROM usable GROUP BY station, obs_date HAVING count(*) > 1
    ) USING (station)
),
{FILL_CASCADE_CTE},
{_dataset_sql("coalesce(median(tmax - tmin) OVER (PARTITION BY station), station_median)")}
"""

NESTED_SPLIT_DAYS = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}
SELECT station, split, obs_date, t::INT AS t, tmax,
       split = 'train' OR t >= n_days - held_back - 30 AS is_new
FROM calendar, {_SPLITS} WHERE n_days > 60 AND t < n_days - held_back
"""

PACK_MULTIVARIATE_SERIES = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}
SELECT station AS item_id, min(obs_date)::TIMESTAMP AS start_ts,
       [{", ".join(_daily_array_sql(name, "'NaN'") for name in ("tmax", "tmin", "tavg", "prcp"))}] AS target,
       {_STATIC_FEATURES}
FROM calendar WHERE n_observed >= 365 GROUP BY station
"""

DYNAMIC_COVARIATE_FEATURES = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE},
extended AS (
    SELECT *, first_date + t::INT AS obs_date
    FROM (SELECT *, unnest(range(n_days + 30)) AS t FROM spans WHERE n_observed >= 365)
)
SELECT station AS item_id, first_date AS start_date, n_days::INT AS n_days,
       [{", ".join(_daily_array_sql(x, "0") for x in (*time_features("obs_date", "t"), "tmin", "prcp"))}]
           AS time_features
FROM extended LEFT JOIN days USING (station, obs_date) GROUP BY ALL
"""

REFRESH_UPDATED_SERIES = f"""
WITH {REPORTS_CTE}, {MESSAGES_CTE},
winners AS (SELECT * FROM placed_messages WHERE tmax IS NOT NULL QUALIFY {IS_LATEST_MESSAGE}),
days AS (
    SELECT station, obs_date, tmax, true AS from_feed FROM winners
    UNION ALL
    SELECT station, obs_date, arg_min(tmax, line_id), false
    FROM usable ANTI JOIN winners USING (station, obs_date) GROUP BY station, obs_date
),
{FILL_CASCADE_CTE}
SELECT station AS item_id, first_date AS start_date,
       list((CASE WHEN is_outlier THEN station_median ELSE filled END)::FLOAT ORDER BY t) AS target,
       bool_or(from_feed) AS refreshed
FROM cascade GROUP BY ALL
"""
