"""Tests for ranks, cumulative offsets, lookup joins and medians across many partitions."""

import random
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stationcast.operators import lookup
from stationcast.operators.ranking import (
    exact_medians,
    with_cumulative_offset,
    with_rank,
)
from stationcast.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled to simulate large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    return session


def test_ranks_are_consecutive_in_code_point_order(uncoalesced):
    keys = [
        "",
        "a",
        "B",
        "a ",
        "Ａ",
        "\U0001f326",
        *(f"S{n * 7919 % 1000}" for n in range(500)),
    ]
    df = create_local_dataframe(uncoalesced, [(key,) for key in keys], "key string")
    assert collect_sorted_rows(with_rank(df, "key", "rank"), "rank", "key") == list(
        enumerate(sorted(keys))
    )


def test_cumulative_offset_sums_preceding_weights(uncoalesced):
    weights = [n % 5 * 2**30 for n in range(200)]
    df = create_local_dataframe(
        uncoalesced, enumerate(weights), "key int, weight bigint"
    )
    offsets_df = with_cumulative_offset(df, ["key"], col("weight"), "before")
    assert collect_sorted_rows(offsets_df, "key", "before") == list(
        enumerate(accumulate(weights[:-1], initial=0))
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_lookup_uses_salted_join_above_broadcast_threshold(
    uncoalesced, monkeypatch, how
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = uncoalesced.range(3000).selectExpr("id", "id div 1000 AS key")
    lookup_df = create_local_dataframe(
        uncoalesced, [(1, "one"), (7, "seven")], "key bigint, name string"
    )
    joined_df = lookup.LookupTable(lookup_df, ["key"]).join(skewed_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_medians_are_exact_for_groups_that_span_partitions(
    uncoalesced, monkeypatch, max_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(3)
    groups = {
        "huge": [rng.gauss(0, 5) for _ in range(4000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(1001)],
        "halves": [1.0] * 50 + [2.0] * 50,
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_dataframe(uncoalesced, rows, "key string, value double")
    group_medians = dict(exact_medians(df, ["key"], "value", "median").collect())
    assert group_medians == {key: median(values) for key, values in groups.items()}
    overall_median = exact_medians(df, [], "value", "median").first()["median"]
    assert overall_median == median(
        value for values in groups.values() for value in values
    )
