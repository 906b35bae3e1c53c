"""DuckDB reference SQL for the `filling` queries."""

from stationcast.queries.inputs_sql import CALENDAR_CTE, DAYS_CTE


def seasonal_cte(value_expr: str) -> str:
    """Build the `seasonal` CTE: `calendar` with `interpolated` and `month_median` for `value_expr`."""
    return f"""
    lined_up AS (
        SELECT *, {value_expr} AS known,
               row_number() OVER (PARTITION BY station, month(obs_date) ORDER BY t) AS place
        FROM calendar
    ),
    neighbours AS (
        SELECT *,
               last_value(known IGNORE NULLS) OVER earlier AS a,
               max(place) FILTER (known IS NOT NULL) OVER earlier AS a_place,
               last_value(known IGNORE NULLS) OVER later AS b,
               min(place) FILTER (known IS NOT NULL) OVER later AS b_place,
               median(known) OVER (PARTITION BY station, month(obs_date)) AS month_median
        FROM lined_up
        WINDOW earlier AS (PARTITION BY station, month(obs_date) ORDER BY t),
               later AS (PARTITION BY station, month(obs_date) ORDER BY t DESC)
    ),
    seasonal AS (
        SELECT *, CASE
            WHEN known IS NOT NULL THEN known
            WHEN place - a_place > 7 THEN NULL
            WHEN b IS NULL THEN a
            ELSE a + (b - a) * (place - a_place) / (b_place - a_place)
        END AS interpolated
        FROM neighbours
    )
    """


# Requires the `days` CTE. For stations with enough history, `cascade` contains the maximum
# temperature after each imputation stage and an outlier flag.
FILL_CASCADE_CTE = f"""{CALENDAR_CTE}, {seasonal_cte("tmax")},
monthly AS (
    SELECT *, coalesce(interpolated, month_median) AS by_month FROM seasonal WHERE n_observed >= 365
),
rolled AS (
    SELECT *, coalesce(by_month, median(by_month) OVER (
        PARTITION BY station ORDER BY t ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING
    )) AS by_rolling FROM monthly
),
forwarded AS (
    SELECT *, last_value(by_rolling IGNORE NULLS) OVER (
        PARTITION BY station ORDER BY t ROWS 60 PRECEDING
    ) AS by_forward FROM rolled
),
backwarded AS (
    SELECT *, last_value(by_forward IGNORE NULLS) OVER (
        PARTITION BY station ORDER BY t DESC ROWS 60 PRECEDING
    ) AS by_backward, median(tmax) OVER (PARTITION BY station) AS station_median FROM forwarded
),
quartiled AS (
    SELECT *, coalesce(by_backward, station_median) AS filled,
           quantile_cont(filled, 0.25) OVER (PARTITION BY station) AS q1,
           quantile_cont(filled, 0.75) OVER (PARTITION BY station) AS q3
    FROM backwarded
),
cascade AS (
    SELECT *, filled < q1 - 1.5 * (q3 - q1) - 1e-9 OR filled > q3 + 1.5 * (q3 - q1) + 1e-9
        AS is_outlier
    FROM quartiled
)
"""

DENSE_DAILY_CALENDAR = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}
SELECT station, c.obs_date, c.line_id IS NOT NULL AS observed, c.prcp, c.tmax, c.tmin, c.tavg,
       f.station_name, f.latitude, f.longitude, f.elevation
FROM calendar c JOIN (SELECT * FROM calendar WHERE t = 0) f USING (station)
"""

GAP_RUNS = f"""
WITH {DAYS_CTE},
pairs AS (
    SELECT *, lag(obs_date) OVER w AS day_before, lag(tmax) OVER w AS tmax_before
    FROM days WINDOW w AS (PARTITION BY station ORDER BY obs_date)
)
SELECT station, day_before + 1 AS gap_start, obs_date - 1 AS gap_end,
       (obs_date - day_before - 1)::INT AS gap_days, tmax_before, tmax AS tmax_after
FROM pairs WHERE obs_date - day_before > 1
"""

SEASONAL_INTERPOLATION = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}, {seasonal_cte("tmax")}
SELECT station, obs_date, tmax, interpolated, coalesce(interpolated, month_median) AS filled
FROM seasonal
"""

MONTHLY_MEDIANS = f"""
WITH {DAYS_CTE},
readings AS (
    SELECT * FROM (
        SELECT station, month(obs_date)::INT AS month,
               unnest(['prcp', 'tmax', 'tmin', 'tavg', 'temp_range']) AS element,
               unnest([prcp, tmax, tmin, tavg, tmax - tmin]) AS value
        FROM days
    ) WHERE value IS NOT NULL
)
SELECT * FROM (
    SELECT station, element, month, count(*) AS n_values, median(value) AS month_median
    FROM readings GROUP BY ALL
) JOIN (
    SELECT station, element, median(value) AS station_median FROM readings GROUP BY ALL
) USING (station, element)
"""

ROLLING_MEDIAN_FILL = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE},
filled AS (
    SELECT station, obs_date, list_count([tmax, tmin, tavg]) AS n_before,
           coalesce(tmax, median(tmax) OVER around) AS tmax,
           coalesce(tmin, median(tmin) OVER around) AS tmin,
           coalesce(tavg, median(tavg) OVER around) AS tavg
    FROM calendar
    WINDOW around AS (PARTITION BY station ORDER BY t ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
)
SELECT * EXCLUDE (n_before), (list_count([tmax, tmin, tavg]) - n_before)::INT AS n_filled
FROM filled
"""

BOUNDED_CARRY_FILL = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE},
offers AS (
    SELECT station, obs_date, tmax AS own,
           last_value(tmax IGNORE NULLS) OVER (PARTITION BY station ORDER BY t ROWS 60 PRECEDING)
               AS earlier,
           last_value(tmax IGNORE NULLS) OVER (
               PARTITION BY station ORDER BY t DESC ROWS 60 PRECEDING
           ) AS later,
           median(tmax) OVER (PARTITION BY station) AS typical
    FROM calendar
)
SELECT station, obs_date, coalesce(own, earlier, later, typical) AS tmax,
       CASE WHEN own IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward'
            WHEN later IS NOT NULL THEN 'backward' ELSE 'median' END AS source
FROM offers
"""

REPLACE_TEMPERATURE_OUTLIERS = f"""
WITH {DAYS_CTE},
readings AS (
    SELECT station, obs_date, unnest(['tmax', 'tmin', 'tavg']) AS element,
           unnest([tmax, tmin, tavg]) AS observed
    FROM days
),
quartiles AS (
    SELECT station, element, quantile_cont(observed, 0.25) AS q1, median(observed) AS q2,
           quantile_cont(observed, 0.75) AS q3
    FROM readings GROUP BY ALL
)
SELECT station, obs_date, element, observed,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       observed < lower_fence - 1e-9 OR observed > upper_fence + 1e-9 AS is_outlier,
       CASE WHEN is_outlier THEN q2 ELSE observed END AS cleaned
FROM readings JOIN quartiles USING (station, element) WHERE observed IS NOT NULL
"""

FILL_STAGE_COUNTS = f"""
WITH {DAYS_CTE}, {FILL_CASCADE_CTE}
SELECT station, count(*)::INT AS calendar_days, count(tmax)::INT AS observed_days,
       (count(interpolated) - count(tmax))::INT AS by_interpolation,
       (count(by_month) - count(interpolated))::INT AS by_month_median,
       (count(by_rolling) - count(by_month))::INT AS by_rolling_median,
       (count(by_forward) - count(by_rolling))::INT AS by_forward,
       (count(by_backward) - count(by_forward))::INT AS by_backward,
       (count(filled) - count(by_backward))::INT AS by_station_median,
       (count(*) FILTER (is_outlier))::INT AS outliers,
       (count(*) FILTER (tmax IS NULL AND t >= n_days - 30))::INT AS filled_in_last_30
FROM cascade GROUP BY station
"""

IMPUTATION_HOLDOUT_ERROR = f"""
WITH {DAYS_CTE}, {CALENDAR_CTE}, {seasonal_cte("CASE WHEN day(obs_date) NOT BETWEEN 10 AND 19 THEN tmax END")}
SELECT month(obs_date)::INT AS month,
       CASE WHEN interpolated IS NOT NULL THEN 'interpolation'
            WHEN month_median IS NOT NULL THEN 'month_median' ELSE 'unfilled' END AS stage,
       count(*) AS n_hidden,
       avg(abs(coalesce(interpolated, month_median) - tmax)) AS mae,
       avg(coalesce(interpolated, month_median) - tmax) AS bias
FROM seasonal WHERE tmax IS NOT NULL AND known IS NULL GROUP BY ALL
"""
