import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import queries
from stationcast.llm.language_id import (
    fit_linear_svm,
    identify_languages,
    train_language_model,
    trigram_features,
)
from tests.helpers import read_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic languages; those in the same family differ by a single syllable.
SYLLABLES = {
    "da": ("sk", "ov", "en", "et", "æg"),
    "sv": ("sk", "ov", "en", "et", "äg"),
    "no": ("sk", "ov", "en", "et", "gg"),
    "es": ("la", "co", "mi", "do", "ño"),
    "pt": ("la", "co", "mi", "do", "ão"),
    "zz": ("漢", "字", "語"),
}


def make_labelled_rows(seeds: range) -> list[tuple]:
    texts = [
        (generate_text(seed, 40, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "fi"),
        (-2, "123", "fi"),
        (-3, "unlabelled", None),
        *make_edge_case_rows(1000),
    ]
    docs = make_documents_df(spark, [*make_labelled_rows(range(60)), *invalid_rows])
    return train_language_model(docs, documents_per_side=40)


def test_model_groups_languages_by_family(model):
    assert model.families == {
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
        "zz": ["zz"],
    }
    assert [len(classifiers) for classifiers in model.machines] == [3, 3, 1, 0]


def test_distinguishes_similar_languages_using_only_held_out_text(spark, model):
    rows = make_labelled_rows(range(100, 130))
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, [(i, t, "es") for i, t, _ in rows]), model
        )
    )
    assert all(predictions[doc_id].lang_pred == lang for doc_id, _, lang in rows)
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(0), (50, "12 + 34 😀")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in SYLLABLES} == {
        0,
        1,
        2,
        50,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_features_do_not_depend_on_neighbouring_rows():
    batch_features = trigram_features(pa.array(["abc", "", "Dé", "f"]))
    np.testing.assert_array_equal(
        batch_features[2], trigram_features(pa.array(["dé"]))[0]
    )


def test_svm_minimizes_regularized_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 5)) / 3
    labels = np.sign(features[:, 0] + rng.normal(size=80) / 5)
    weights = fit_linear_svm(features, labels)

    def loss(w: np.ndarray) -> float:
        return (
            w @ w / 2 + 10 * np.square(np.maximum(1 - labels * (features @ w), 0)).sum()
        )

    assert all(
        loss(weights) < loss(weights + step)
        for step in np.r_[np.eye(5), -np.eye(5)] / 20
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), empty_model).count() == 0
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_on_held_out_split(spark, sample_dir):
    predictions = collect_by_id(queries.predicted_languages(spark, sample_dir))
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {doc_id for doc_id in labels if predictions[doc_id].held_out} == held_out
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out]
        )
        > 0.97
    )
