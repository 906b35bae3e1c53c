"""Tests for forecast error metrics and the scoring fallbacks for very large groups."""

import pytest

from stationcast import schemas
from stationcast.operators import sample_paths, scoring, skill
from stationcast.queries import evaluation_sql
from stationcast.queries.inputs import read_split_series
from stationcast.sources.tables import read_table, create_local_dataframe
from tests.helpers import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    make_series_df,
)


def test_scores_match_worked_example(spark):
    series_df = make_series_df(spark, {"a": [1, 2, 4, 5, 5]})
    paths_df = create_local_dataframe(
        spark, [("a", 0, [3, 7]), ("a", 1, [5, 7])], schemas.FORECAST_PATHS
    )
    score = scoring.with_scores(
        scoring.join_holdouts_with_paths(series_df, paths_df, horizon=2)
    ).first()
    assert (score.median, score.std) == ([4, 7], [1, 0])
    assert (score.mae, score.mase_scale, score.mase, score.naive_mae) == (
        1.5,
        1.5,
        1,
        1,
    )
    assert score.smape == pytest.approx((2 / 9 + 4 / 12) / 2)


def test_mase_scale_supports_seasonal_period(spark):
    series_df = make_series_df(
        spark, {"a": [1, 10, 2, 13, 0, 0], "short": [1, 10, 0, 0]}
    )
    scales_df = scoring.with_holdout(series_df, horizon=2, period=2).select(
        "item_id", "mase_scale"
    )
    assert dict(scales_df.collect()) == {"a": 2, "short": None}


@pytest.mark.parametrize("max_gathered", [0, 17])
def test_large_group_fallback_returns_same_forecast_bands(
    spark, awkward_dir, max_gathered
):
    paths_df = read_table(spark, awkward_dir, "forecast_paths")
    bands_df = sample_paths.explode_steps(
        sample_paths.summarize_paths(paths_df, max_gathered=max_gathered)
    )
    expected = run_sql(evaluation_sql.FORECAST_BANDS, awkward_dir)
    assert_same_table(bands_df.select(*expected.column_names).toArrow(), expected)


def test_large_group_fallback_returns_same_median_score(spark, sample_dir):
    paths_df = read_table(spark, sample_dir, "forecast_paths")
    series_df = read_split_series(spark, sample_dir, "test")
    scores_df = scoring.with_scores(
        scoring.join_holdouts_with_paths(series_df, paths_df)
    )
    overall_scores = scoring.aggregate_scores(scores_df, max_gathered=3).toArrow()
    assert_same_table(
        overall_scores, run_sql(evaluation_sql.OVERALL_FORECAST_SCORES, sample_dir)
    )


def test_crps_skill_matches_worked_example(spark):
    prior_year_values = [2, 6, *[None] * 370]
    series_df = make_series_df(
        spark,
        {"a": [*prior_year_values[:359], 3], "young": [*prior_year_values[:357], 3]},
    )
    samples = [
        (item_id, value, [value]) for item_id in ("a", "young") for value in (3, 4)
    ]
    paths_df = create_local_dataframe(spark, samples, schemas.FORECAST_PATHS)
    assert collect_sorted_rows(
        skill.compute_crps_skill(series_df, paths_df, horizon=1)
    ) == [("a", 2, 1, 0.25, 1, 0.75)]


def test_large_group_fallback_returns_same_crps_skill(spark, tiny_dir):
    series_df = read_split_series(spark, tiny_dir, "test")
    paths_df = read_table(spark, tiny_dir, "forecast_paths")
    actual = skill.compute_crps_skill(series_df, paths_df, max_gathered=0).toArrow()
    assert_same_table(
        actual, run_sql(evaluation_sql.SKILL_AGAINST_CLIMATOLOGY, tiny_dir)
    )
