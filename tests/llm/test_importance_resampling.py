import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stationcast.llm import queries
from stationcast.llm.documents import LABELS_SCHEMA, read_documents, read_labels
from stationcast.llm.importance_resampling import gumbel_top_k, select_by_importance
from stationcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_corrupted_text(seed: int) -> str:
    """Generate text with one of three synthetic corruptions, selected by the seed."""
    words = generate_text(seed, 60).split()
    variants = [
        [f"{w.upper()}!!" for w in words],
        [f"{w} |" for w in words],
        sorted(words[:6] * 10),
    ]
    return " ".join(variants[seed % 3])


def test_filters_unlabelled_corrupted_text_and_keeps_clean_text(spark):
    rows = [
        (n, make_corrupted_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(120)] + [
        (1, 1),
        (5, 1),
        (200, None),
        (None, 0),
    ]
    actual = select_by_importance(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    ).collect()
    assert all(row.kept for row in actual if row.doc_id % 5)
    assert sum(row.kept for row in actual if row.doc_id % 5 == 0) <= 2


def test_small_sample_is_proportional_to_weights(spark):
    log_weight = when(col("id") % 2 == 0, math.log(3)).otherwise(0.0)
    weighted_df = spark.range(100_000).select(
        col("id").alias("doc_id"), log_weight.alias("log_weight")
    )
    ranked = gumbel_top_k(weighted_df, 3000).orderBy("rank").toArrow()
    assert ranked["kept"].to_pylist() == [True] * 3000 + [False] * 97_000
    assert (np.diff(ranked["gumbel_key"]) <= 0).all()
    assert np.mean(ranked["doc_id"].to_numpy()[:3000] % 2 == 0) == pytest.approx(
        0.75, abs=0.025
    )


def test_rejects_only_blank_texts_when_labels_are_empty(spark):
    rows = make_edge_case_rows(0)
    actual = select_by_importance(
        make_documents_df(spark, rows), create_local_dataframe(spark, [], LABELS_SCHEMA)
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted(row.rank for row in actual) == list(range(len(rows)))
    assert {row.doc_id for row in actual if not row.kept} == {0, 1, 2}


def test_fixed_size_sample_is_independent_of_partitioning(spark):
    rows = [(n, "the same text") for n in range(50)]
    labels = create_local_dataframe(spark, [(0, 1)], LABELS_SCHEMA)
    results = (
        select_by_importance(make_documents_df(spark, rows, num_partitions), labels, 7)
        for num_partitions in (1, 9)
    )
    first_ids, second_ids = (
        {row.doc_id for row in df.filter("kept").collect()} for df in results
    )
    assert first_ids == second_ids and len(first_ids) == 7


def test_empty_input_returns_empty_sample(spark):
    assert (
        select_by_importance(
            make_documents_df(spark, []),
            create_local_dataframe(spark, [(0, 1)], LABELS_SCHEMA),
        ).count()
        == 0
    )


def test_selection_predicts_held_out_labels(spark, sample_dir):
    labels = read_labels(spark, sample_dir)
    docs = read_documents(spark, sample_dir)
    actual = collect_by_id(select_by_importance(docs, labels.filter("doc_id % 2 = 0")))
    held_out = labels.filter("doc_id % 2 = 1").collect()
    assert (
        np.mean([actual[row.doc_id].kept for row in held_out if row.quality == 1])
        > 0.98
    )
    assert (
        np.mean([actual[row.doc_id].kept for row in held_out if row.quality == 0]) < 0.2
    )


def test_query_scores_every_document(spark, tiny_dir):
    actual = queries.quality_selection(spark, tiny_dir).collect()
    assert len(actual) == read_documents(spark, tiny_dir).count()
    assert 0.7 < np.mean([row.kept for row in actual]) < 1
