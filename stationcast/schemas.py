"""DDL schemas for the jobs' input and output tables."""

OBSERVATIONS = """
    line_id bigint, station string, obs_date string,
    latitude double, longitude double, elevation double, station_name string,
    prcp string, prcp_attributes string, tmax string, tmax_attributes string,
    tmin string, tmin_attributes string, tavg string, tavg_attributes string,
    snwd string, snwd_attributes string
"""

DAILY_UPDATES = """
    update_id bigint, issued_at timestamp_ntz, station string, obs_date string,
    prcp string, tmax string, tmin string, tavg string
"""

SERIES = """
    item_id string, split string, start_ts timestamp_ntz, target array<float>,
    feat_static_cat array<bigint>, feat_static_real array<float>
"""

MULTIVARIATE_SERIES = """
    item_id string, start_ts timestamp_ntz, target array<array<float>>,
    feat_static_cat array<bigint>, feat_static_real array<float>
"""

FORECAST_PATHS = "item_id string, sample_id bigint, sample_path array<float>"

LAG_MODELS = "model_name string, lag_days int, weight double"

FILE_BODIES = "file_path string, body string"

TABLES = {
    "observations": OBSERVATIONS,
    "station_files": FILE_BODIES,
    "daily_updates": DAILY_UPDATES,
    "prepared_series": SERIES,
    "forecast_paths": FORECAST_PATHS,
    "saved_models": LAG_MODELS,
    "run_metadata": FILE_BODIES,
}
