import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import expr

from stationcast.llm import queries
from stationcast.llm.source_mixing import mix_sources, plan_mix
from stationcast.operators import lookup
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    without_python_workers,
    words_of,
)

DOCUMENTS_PER_SOURCE = {
    "B": 40,
    "a": 6000,
    "b": 900,
    "": 300,
    "￿": 2000,
    "😀": 1500,
    None: 700,
}


def corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = Counter(DOCUMENTS_PER_SOURCE).elements()
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, s)
        for n, s in enumerate(sources)
    ]


def compute_expected_targets(sizes: Counter) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan: list[Row], tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * row.copies <= 2 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1


@pytest.fixture(scope="module")
def plan(spark):
    docs = make_documents_df(spark, corpus())
    with without_python_workers(spark):
        return plan_mix(docs).collect()


def test_sources_meet_capped_targets_within_tolerance(plan):
    assert_meets_targets(plan, 0.01)


def test_extra_copies_match_inclusion_probabilities(plan):
    rows = [row for row in plan if 0 < row.inclusion < 1]
    extra_copies = np.array(
        [row.copies - row.target // row.source_size for row in rows]
    )
    probabilities = np.array([row.inclusion for row in rows])
    in_bucket_upper_half = np.array([bin(row.size).startswith("0b11") for row in rows])
    assert (
        probabilities[in_bucket_upper_half].mean()
        > 1.1 * probabilities[~in_bucket_upper_half].mean()
    )
    for mask in (in_bucket_upper_half, ~in_bucket_upper_half):
        assert extra_copies[mask].mean() == pytest.approx(
            probabilities[mask].mean(), abs=0.015
        )


def test_plan_is_independent_of_partitioning_and_broadcast(spark, plan, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    assert Counter(
        plan_mix(make_documents_df(spark, corpus()[::-1], 11)).collect()
    ) == Counter(plan)


def test_mix_replicates_rows_according_to_plan(spark, plan):
    docs = make_documents_df(spark, corpus())
    mixed_df = mix_sources(docs)
    assert mixed_df.columns == docs.columns
    id_counts = Counter(mixed_df.select("doc_id").toArrow()["doc_id"].to_pylist())
    assert id_counts == {row.doc_id: row.copies for row in plan if row.copies}


def test_accepts_source_weights_as_column_expression(spark):
    docs = make_documents_df(spark, [(n, "a b", None, "xyz"[n % 3]) for n in range(30)])
    weights = expr("map('x', 3, 'y', 1)[source]")
    sampled_sizes = (
        plan_mix(docs, weights, total_share=0.4).groupBy("source").sum("taken")
    )
    assert dict(sampled_sizes.collect()) == {"x": 18, "y": 6, "z": 0}


def test_plan_includes_all_edge_case_rows(spark):
    rows = [*make_edge_case_rows(0), (50, None, None, "silent")]
    plan = plan_mix(make_documents_df(spark, rows)).collect()
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    assert all(row.copies in ((1, 2) if row.size else (0,)) for row in plan)
    assert [row.target for row in plan if row.source == "silent"] == [0]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, [])).count() == 0


def test_query_meets_targets_for_small_sources(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), 0.05)
