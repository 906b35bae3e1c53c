"""DuckDB SQL equivalents of the `text_files` queries."""

from stationcast.queries.inputs_sql import CSV_LINES_CTE, CSV_ROWS_CTE

CSV_FILE_INVENTORY = f"""
WITH {CSV_LINES_CTE},
files AS (
    SELECT file_path, strlen(body) AS size_bytes, coalesce(header, []) AS header,
           (SELECT count(*) FROM data_lines d WHERE d.file_path = f.file_path) AS data_lines
    FROM station_files f LEFT JOIN headers USING (file_path)
)
SELECT *,
       list_filter(['PRCP', 'TMAX', 'TMIN', 'TAVG'], lambda e: NOT list_contains(header, e))
           AS absent_elements,
       count(*) OVER (PARTITION BY header) AS files_with_header
FROM files
"""

READ_MIXED_HEADER_CSV = f"WITH {CSV_ROWS_CTE} SELECT * EXCLUDE (line) FROM csv_rows"

PARSE_RUN_METADATA = r"""
WITH lines AS (
    SELECT file_path, regexp_replace(unnest(pieces), '^\s+|\s+$', '', 'g') AS text,
           generate_subscripts(pieces, 1) AS line
    FROM (SELECT file_path, string_split(body, chr(10)) AS pieces FROM run_metadata)
),
pairs AS (
    SELECT file_path, line, split_part(text, '=', 1) AS name,
           substr(text, instr(text, '=') + 1) AS value
    FROM lines WHERE contains(text, '=')
),
settings AS (
    SELECT file_path,
           arg_max(value, line) FILTER (name = 'target_column') AS target,
           arg_max(value, line) FILTER (name = 'freq') AS frequency,
           arg_max(value, line) FILTER (name = 'prediction_length') AS horizon,
           arg_max(value, line) FILTER (name = 'lags_sequence') AS lags
    FROM run_metadata LEFT JOIN pairs USING (file_path) GROUP BY file_path
)
SELECT file_path, coalesce(target, 'TMAX') AS target_column,
       CASE frequency WHEN '1D' THEN 'D' ELSE frequency END AS freq,
       CASE WHEN regexp_full_match(horizon, '[0-9]{1,9}')
            THEN horizon::INT END AS prediction_length,
       CASE WHEN regexp_full_match(lags, '\[ *([0-9]{1,9}( *, *[0-9]{1,9})* *)?\]')
            THEN regexp_extract_all(lags, '[0-9]+')::INT[] END AS lags_sequence,
       coalesce(freq = 'D' AND prediction_length > 0, false) AS usable
FROM settings
"""
