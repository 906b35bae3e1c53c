"""Shared DuckDB SQL expressions and CTEs for the SQL equivalents of the queries."""

from stationcast.settings import DAILY_LAGS

LAGS = str(list(DAILY_LAGS))
EPSILON = "pow(2.0::DOUBLE, -52)"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or NULL if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    is_decimal = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string as a date, or NULL if invalid."""
    is_iso_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {is_iso_format} AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"


def parse_reports_sql(table: str) -> str:
    """Return SQL that parses the date and element columns of a raw reports table."""
    return f"""SELECT * REPLACE (
        {parse_date_sql("obs_date")} AS obs_date,
        {number("prcp")} AS prcp,
        {number("tmax")} / 10 AS tmax,
        {number("tmin")} / 10 AS tmin,
        {number("tavg")} / 10 AS tavg
    ) FROM {table}"""


def season(date_expr: str) -> str:
    """Return SQL that maps a date to its season, from 1 (Dec-Feb) to 4 (Sep-Nov)."""
    return f"[1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month({date_expr})]"


def time_features(date_expr: str, index_expr: str) -> list[str]:
    """Return SQL for the day-of-week, day-of-month, day-of-year and log age features."""
    return [
        f"((isodow({date_expr}) - 1) / 6 - 0.5)::FLOAT",
        f"((day({date_expr}) - 1) / 30 - 0.5)::FLOAT",
        f"((dayofyear({date_expr}) - 1) / 365 - 0.5)::FLOAT",
        f"log10(2 + {index_expr})::FLOAT",
    ]


def smape_term_sql(forecast: str, actual: str) -> str:
    """Return SQL for a single sMAPE term."""
    return f"2 * abs({forecast} - {actual}) / greatest(abs({forecast}) + abs({actual}), {EPSILON})"


REPORTS_CTE = f"""
reports AS ({parse_reports_sql("observations")}),
identified AS (SELECT * FROM reports WHERE station IS NOT NULL AND obs_date IS NOT NULL),
usable AS (SELECT * FROM identified WHERE tmax IS NOT NULL)
"""

DAYS_CTE = f"""{REPORTS_CTE},
days AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY line_id) = 1
)
"""

# Requires the `days` CTE.
CALENDAR_CTE = """
spans AS (
    SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date,
           count(*) AS n_observed, max(obs_date) - min(obs_date) + 1 AS n_days
    FROM days GROUP BY station
),
calendar AS (
    SELECT * FROM (
        SELECT *, first_date + t::INT AS obs_date
        FROM (SELECT *, unnest(range(n_days)) AS t FROM spans)
    ) LEFT JOIN days USING (station, obs_date)
)
"""

MESSAGES_CTE = f"""
messages AS ({parse_reports_sql("(SELECT DISTINCT * FROM daily_updates)")}),
placed_messages AS (SELECT * FROM messages WHERE station IS NOT NULL AND obs_date IS NOT NULL)
"""

# `QUALIFY` predicate that keeps the latest message per station-day.
IS_LATEST_MESSAGE = """
row_number() OVER (PARTITION BY station, obs_date ORDER BY issued_at DESC, update_id DESC) = 1
"""

CSV_LINES_CTE = r"""
texts AS (
    SELECT file_path, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS line
    FROM (
        SELECT file_path, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS pieces
        FROM station_files
    )
),
split_lines AS (
    SELECT file_path, line, list_transform(
        regexp_extract_all(text || chr(10), '("(?:[^"]|"")*"|"(?:[^"]|"")*|[^,]*)[,\n]', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"')
                       THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM texts WHERE text <> ''
),
headers AS (SELECT file_path, fields AS header FROM split_lines WHERE line = 1),
data_lines AS (SELECT * FROM split_lines JOIN headers USING (file_path) WHERE line > 1)
"""


def _csv_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


CSV_ROWS_CTE = f"""{CSV_LINES_CTE},
csv_rows AS (
    SELECT file_path, line, {_csv_field_sql("STATION")} AS station, {_csv_field_sql("DATE")} AS obs_date,
           {number(_csv_field_sql("LATITUDE"))} AS latitude,
           {number(_csv_field_sql("LONGITUDE"))} AS longitude,
           {number(_csv_field_sql("ELEVATION"))} AS elevation,
           {_csv_field_sql("NAME")} AS station_name,
           {_csv_field_sql("PRCP")} AS prcp, {_csv_field_sql("PRCP_ATTRIBUTES")} AS prcp_attributes,
           {_csv_field_sql("TMAX")} AS tmax, {_csv_field_sql("TMAX_ATTRIBUTES")} AS tmax_attributes,
           {_csv_field_sql("TMIN")} AS tmin, {_csv_field_sql("TMIN_ATTRIBUTES")} AS tmin_attributes,
           {_csv_field_sql("TAVG")} AS tavg, {_csv_field_sql("TAVG_ATTRIBUTES")} AS tavg_attributes,
           {_csv_field_sql("SNWD")} AS snwd, {_csv_field_sql("SNWD_ATTRIBUTES")} AS snwd_attributes
    FROM data_lines
)
"""

CSV_DAYS_CTE = f"""{CSV_ROWS_CTE},
days AS (
    SELECT * FROM ({parse_reports_sql("csv_rows")})
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND tmax IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY file_path, line) = 1
)
"""

POINTS_CTE = """
series AS (
    SELECT *, start_ts::DATE AS start_date, len(target)::INT AS n FROM prepared_series
),
points AS (
    SELECT item_id, split, n, t, start_date + t AS obs_date,
           CASE WHEN NOT isnan(stored) THEN stored END AS value
    FROM (
        SELECT * EXCLUDE (target), unnest(target) AS stored, unnest(range(n))::INT AS t FROM series
    )
)
"""

BANDS_CTE = """
path_values AS (
    SELECT item_id, unnest(sample_path)::DOUBLE AS sampled, unnest(range(1, 31))::INT AS h
    FROM (SELECT DISTINCT * FROM forecast_paths)
    WHERE len(sample_path) = 30 AND len(list_filter(sample_path, lambda x: isfinite(x))) = 30
),
bands AS (
    SELECT item_id, h, count(*) AS n_paths, median(sampled) AS median, avg(sampled) AS mean,
           stddev_pop(sampled) AS std
    FROM path_values GROUP BY item_id, h
)
"""

SCORES_CTE = f"""{POINTS_CTE}, {BANDS_CTE},
test_days AS (
    SELECT item_id, t, obs_date, t - n + 31 AS h, value::DOUBLE AS actual,
           lag(value::DOUBLE) OVER (PARTITION BY item_id ORDER BY t) AS previous
    FROM points WHERE split = 'test' AND n > 30
),
history AS (
    SELECT item_id, avg(abs(actual - previous)) AS mase_scale,
           arg_max(actual, t) FILTER (actual IS NOT NULL) AS last_value
    FROM test_days WHERE h < 1 GROUP BY item_id
),
steps AS (SELECT *, median - actual AS error FROM bands JOIN test_days USING (item_id, h)),
scores AS (
    SELECT item_id, n_paths, count(actual)::INT AS n_scored, avg(abs(error)) AS mae,
           avg({smape_term_sql("median", "actual")}) AS smape, mase_scale,
           CASE WHEN mase_scale IS NOT NULL THEN mae / greatest(mase_scale, {EPSILON}) END AS mase,
           avg(abs(last_value - actual)) AS naive_mae
    FROM steps JOIN history USING (item_id) GROUP BY item_id, n_paths, mase_scale
)
"""
