"""Tests that series join the station catalog without sorting or collapsing to one partition."""

import pytest

from stationcast.operators import lookup
from stationcast.operators.packing import as_floats, to_series_records
from stationcast.queries import preparation
from stationcast.settings import LOCATION_COLUMNS
from tests.helpers import collect_sorted_rows
from tests.test_row_groups import reports


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_packing_uses_catalog_as_hash_join_build_side(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    stations_df = spark.range(4).selectExpr(
        "string(id) AS station",
        "date'2020-01-01' AS start_date",
        "array(1D * id, 0D) AS prcp",
    )
    catalog_df = spark.range(1, 50).selectExpr(
        "string(id) AS station",
        "id - 1 AS category",
        *[f"1D * id AS {name}" for name in LOCATION_COLUMNS],
    )
    records_df = to_series_records(stations_df, catalog_df, as_floats("prcp"))
    records_df.explain()
    plan = capsys.readouterr().out
    assert join in plan and "BuildRight" in plan and "Sort" not in plan
    actual = collect_sorted_rows(
        records_df, "item_id", "target", "feat_static_cat", "feat_static_real"
    )
    assert actual == [(str(n), [n, 0], [n - 1], [n] * 3) for n in (1, 2, 3)]


def test_legacy_imputation_writes_output_in_parallel(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    reports(session, 4 * 700).write.parquet(f"{tmp_path}/observations.parquet")
    imputed_df = preparation.impute_legacy_station_days(session, str(tmp_path))
    assert len(imputed_df.inputFiles()) > 1
    station_counts_df = imputed_df.groupBy("station", "station_name").count()
    assert collect_sorted_rows(station_counts_df) == [
        (f"S{n}", f"Site {n}", 799) for n in range(4)
    ]
