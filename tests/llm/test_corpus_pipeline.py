from collections import Counter

import pytest

import corpus_pipeline
from stationcast.llm.documents import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from stationcast.llm.tokenization import decode, load_vocabulary
from stationcast.sources.tables import create_local_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

CLEAN_DOCS = [
    (n, generate_text(n + 50, 200), "en", f"source{n % 3}") for n in range(60)
]
# Synthetic low-quality text: uppercase words with exclamation marks.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).upper().replace(" ", "!! "), "en", "source0")
    for n in range(100, 112)
]
EXACT_DUPLICATES = [
    (200, CLEAN_DOCS[0][1], "en", None),
    (201, CLEAN_DOCS[1][1] + "\n", None, "source1"),
]
NEAR_DUPLICATES = [
    (300 + n, f"{CLEAN_DOCS[2][1]} {'ka' * (n + 1)}", "en", "source2") for n in range(3)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS
    ]
    create_local_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *EXACT_DUPLICATES,
        *NEAR_DUPLICATES,
        *make_edge_case_rows(1000),
    ]
    docs = input_df = make_documents_df(spark, rows)
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts.append(Counter(docs.select("doc_id").toArrow()["doc_id"].to_pylist()))

    original, selected, exact_deduped, near_deduped, mixed, encoded = id_counts
    rejected = set(original - selected)
    assert {row[0] for row in LOW_QUALITY_DOCS} | {1000, 1001, 1002} <= rejected
    assert rejected.isdisjoint(
        row[0] for row in CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES
    )
    assert selected - exact_deduped == {200: 1, 1: 1, 1008: 1}
    assert set(exact_deduped - near_deduped) == {300, 301, 302}
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    assert encoded == mixed
    texts = {row[0]: row[1] for row in rows}
    decoded = decode(docs, load_vocabulary()).collect()
    assert all(row.decoded == texts[row.doc_id].encode() for row in decoded)


def test_pipeline_handles_empty_corpus(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (["doc_id", "token_ids", "n_tokens"], 0)
