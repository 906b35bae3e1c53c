"""Tests for physical plan properties that affect scalability."""

import json
import re

import pytest

from stationcast.operators.imputation import impute
from stationcast.queries import (
    archive,
    datasets,
    evaluation,
    features,
    filling,
    lag_models,
    preparation,
)
from stationcast.queries.inputs import create_dataset_folder, kept_days
from stationcast.settings import ELEMENTS
from stationcast.sources.dataset import load_split
from stationcast.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def many_files_dir(spark, sample_dir, tmp_path_factory):
    """Write the series to more files than there are cores to simulate a large dataset."""
    folder = tmp_path_factory.mktemp("many")
    series_df = read_table(spark, sample_dir, "prepared_series")
    series_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{folder}/prepared_series.parquet"
    )
    read_table(spark, sample_dir, "saved_models").write.parquet(
        f"{folder}/saved_models.parquet"
    )
    return str(folder)


def get_shuffle_keys(plan):
    """Return the partitioning columns of each shuffle in execution order."""
    exchanges = re.findall(r"(?<!Broadcast)Exchange (.*)", plan)
    return [
        tuple(re.findall(r"(\w+)#\d", exchange)) for exchange in reversed(exchanges)
    ]


def test_preparation_shuffles_once_by_day_and_once_by_station(spark, tiny_dir, plan_of):
    plan = plan_of(impute(kept_days(spark, tiny_dir, *ELEMENTS), ELEMENTS))
    assert get_shuffle_keys(plan) == [("station", "obs_date"), ("station",)]
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_temperature_imputation_uses_no_python_udfs(spark, tiny_dir, plan_of):
    assert "Python" not in plan_of(impute(kept_days(spark, tiny_dir), ["tmax"]))


def test_scans_prune_columns_and_parse_each_once(spark, tiny_dir, plan_of):
    plan = plan_of(filling.gap_runs(spark, tiny_dir), "formatted")
    assert "struct<line_id:bigint,station:string,obs_date:string,tmax:string>" in plan
    assert "PushedFilters: [IsNotNull(station)]" in plan
    assert plan.count("RLIKE(tmax") == plan.count("RLIKE(obs_date") == 1


def test_load_split_prunes_partitions(spark, tiny_dir, plan_of):
    plan = plan_of(
        load_split(spark, create_dataset_folder(spark, tiny_dir), "test"), "formatted"
    )
    assert re.search(r"PartitionFilters: .*split#\d+ = test", plan)


@pytest.mark.parametrize(
    "query",
    [
        datasets.unpack_series,
        evaluation.rolling_origin_backtest,
        features.lag_features,
        features.multi_horizon_training_rows,
        features.backtest_windows,
        features.forecast_windows,
        evaluation.naive_forecasts,
        lag_models.saved_model_rollout,
    ],
)
def test_per_series_queries_do_not_shuffle(spark, many_files_dir, plan_of, query):
    assert get_shuffle_keys(plan_of(query(spark, many_files_dir))) == []


@pytest.mark.parametrize(
    "query",
    [
        features.lag_features,
        features.multi_horizon_training_rows,
        features.sample_training_windows,
        evaluation.naive_forecasts,
        evaluation.rolling_origin_backtest,
        datasets.split_overview_points,
        filling.bounded_carry_fill,
    ],
)
def test_explode_does_not_copy_series_per_output_row(spark, tiny_dir, plan_of, query):
    """Arrays are passed by reference within a codegen stage but copied between unfused operators."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = plan_of(query(session, tiny_dir))
    for stage in set(re.findall(r"\*\((\d+)\) Generate (?:pos)?explode", plan)):
        assert re.search(rf"\*\({stage}\) (\w+)", plan)[1] == "Project"
    assert not re.search(r"- Generate", plan)


@pytest.mark.parametrize(
    "query",
    [
        archive.screen_stations,
        archive.element_coverage_by_year,
        archive.approx_outlier_fences,
        archive.first_row_per_station_day,
        filling.dense_daily_calendar,
    ],
)
def test_raw_reports_are_partially_aggregated_before_shuffle(
    spark, tiny_dir, plan_of, query
):
    map_side_plan = plan_of(query(spark, tiny_dir)).rsplit("Exchange", 1)[1]
    assert "partial_" in map_side_plan


FULL_ARRAY_EXPRESSIONS = {
    "ArrayAggregate",
    "ArrayFilter",
    "ArrayMax",
    "ArrayTransform",
    "Concat",
    "Flatten",
    "GetArrayStructFields",
    "Slice",
    "SortArray",
    "ZipWith",
}


def find_redundant_expressions(nodes, scope_ids=frozenset()):
    """Consume one expression; return its lambda variable IDs and loop-invariant array operations."""
    node = next(nodes)
    expr_type = node["class"].rsplit(".", 1)[1]
    used_ids = set()
    redundant = []
    if expr_type == "NamedLambdaVariable":
        return {node["exprId"]["id"]}, []
    children = [list(iter_subtree(nodes)) for _ in range(node["num-children"])]
    if expr_type == "LambdaFunction":
        scope_ids = {argument[0]["exprId"]["id"] for argument in children[1:]}
    for child in children:
        child_used_ids, child_redundant = find_redundant_expressions(
            iter(child), scope_ids
        )
        used_ids = used_ids | child_used_ids
        redundant = redundant + child_redundant
    is_redundant = (
        scope_ids and expr_type in FULL_ARRAY_EXPRESSIONS and not used_ids & scope_ids
    )
    return used_ids, [*redundant, expr_type] if is_redundant else redundant


def iter_subtree(nodes):
    node = next(nodes)
    yield node
    for _ in range(node["num-children"]):
        yield from iter_subtree(nodes)


def all_elements_imputed(spark, data_dir):
    return impute(kept_days(spark, data_dir, *ELEMENTS), ELEMENTS)


@pytest.mark.parametrize(
    "query",
    [
        all_elements_imputed,
        filling.rolling_median_fill,
        filling.bounded_carry_fill,
        filling.fill_stage_counts,
        preparation.dynamic_covariate_features,
        features.backtest_windows,
        evaluation.error_by_horizon,
        evaluation.rolling_origin_backtest,
        lag_models.select_model_on_validation,
    ],
)
def test_array_expressions_are_not_recomputed_per_element(spark, tiny_dir, query):
    """The optimiser may inline a column into a lambda, which would make linear work quadratic."""
    plan = json.loads(
        query(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toJSON()
    )
    for operator in plan:
        expressions = (
            operator.get("projectList") or operator.get("aggregateExpressions") or []
        )
        assert [
            expr_type
            for nodes in expressions
            for expr_type in find_redundant_expressions(iter(nodes))[1]
        ] == []
