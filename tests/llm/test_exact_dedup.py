import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationcast.llm import queries, queries_sql
from stationcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stationcast.llm.quotient_filter import QuotientFilter
from stationcast.operators import lookup
from tests.helpers import assert_same_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
    words_of,
)

ROWS = [
    (5, "a b c"),
    (4, "abc"),
    (3, "a\tb\nc"),
    (-2, "A b c"),
    (6, "é  é"),
    (7, "é é"),
    *((doc_id, "the hot text") for doc_id in range(100, 160)),
    *((doc_id, generate_text(doc_id, 20)) for doc_id in range(200, 280)),
    *make_edge_case_rows(1000),
]


def expected_rows() -> Counter:
    expected = Counter()
    normalized_texts = ["".join(words_of(text)) for _, text in ROWS]
    for (doc_id, text), normalized in zip(ROWS, normalized_texts):
        group = [
            row for row, other in zip(ROWS, normalized_texts) if other == normalized
        ]
        keep_id, _ = min(group, key=lambda row: (-len(row[1] or ""), row[0]))
        digest = hashlib.sha256(normalized.encode()).hexdigest()
        expected[doc_id, keep_id, len(group), doc_id == keep_id, digest] += 1
    return expected


@given(st.data(), st.integers(1, 60))
def test_filter_merge_preserves_fingerprints_and_counts(data, bits):
    fingerprints = st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=40)
    partitions = data.draw(st.lists(fingerprints, min_size=1, max_size=4))
    filters = [
        QuotientFilter.build(
            *np.unique(np.array(partition, np.uint64), return_counts=True), bits
        )
        for partition in partitions
    ]
    values, counts = QuotientFilter.merge(filters, bits).entries()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


@pytest.mark.parametrize("fingerprint_bits", [56, 3])
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    actual = find_exact_duplicates(make_documents_df(spark, ROWS), fingerprint_bits)
    assert Counter(map(tuple, actual.collect())) == expected_rows()


def test_deduplication_keeps_one_row_per_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    docs = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        row[1]: 1 for row in expected_rows()
    }


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATES_SQL, sample_dir)
    assert_same_table(queries.exact_copies(spark, sample_dir).toArrow(), expected)
