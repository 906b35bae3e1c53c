"""Joins return the same rows without broadcasting and spread skewed keys across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from stationcast.models.regression import RegressionForecaster
from stationcast.operators import lookup
from stationcast.operators.scoring import join_paths_with_truth
from stationcast.operators.windows import extract_windows
from stationcast.settings import WindowSpec
from stationcast.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows, make_series_df


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    return session


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_uncategorised_series_do_not_cause_partition_skew(shuffling, monkeypatch):
    spec = WindowSpec(horizon=2, context=4, lags=(1, 2))
    series = make_series_df(
        shuffling, {f"s{n}": [n * t % 7 for t in range(40)] for n in range(300)}
    )
    model = RegressionForecaster.fit(series, spec)
    uncategorised = series.withColumn(
        "feat_static_cat", expr("slice(feat_static_cat, 1, 0)")
    )
    windows = extract_windows(uncategorised, "test", spec)
    expected = collect_sorted_rows(
        model.predict(windows, ["item_id"]), "item_id", "spread"
    )

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    predictions = model.predict(windows, ["item_id"])
    assert collect_sorted_rows(predictions, "item_id", "spread") == expected
    assert max_partition_fraction(predictions) < 0.2


def test_hot_key_in_sample_paths_does_not_cause_partition_skew(shuffling, monkeypatch):
    series = make_series_df(shuffling, {str(n): [0, n, n + 1] for n in range(200)})
    paths = shuffling.range(3000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 200)) AS item_id",
        "id AS sample_id",
        "array(float(id), 0F) AS sample_path",
    )
    expected = collect_sorted_rows(join_paths_with_truth(series, paths, horizon=2))

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    joined = join_paths_with_truth(series, paths, horizon=2)
    assert collect_sorted_rows(joined) == expected and len(expected) == 3000
    assert max_partition_fraction(joined) < 0.15


def test_lookup_table_estimates_size_in_bytes(spark):
    rows = [("k" * 50_000, ["v" * 20_000] * 2), (None, None)]
    table = lookup.LookupTable(
        create_local_dataframe(spark, rows, "key string, values array<string>"), ["key"]
    )
    assert table.size == 2 and 90_000 < table.bytes < 91_000
