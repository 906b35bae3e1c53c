import math
import random
from collections import Counter

import numpy as np
import pytest

from stationcast.llm import queries
from stationcast.llm.pseudo_likelihood import score_documents, train_masked_model
from stationcast.llm.window_network import WindowNetwork
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    words_of,
)

SMALL_NETWORK = WindowNetwork(reach=2, embeddings=8, width=3, hidden=5, classes=4)
WORD_CYCLE = [f"w{i}" for i in range(20)]


def generate_cyclic_words(seed: int, length: int) -> list[str]:
    """Generate words by cycling through WORD_CYCLE from a random offset."""
    start = random.Random(seed).randrange(len(WORD_CYCLE))
    return [WORD_CYCLE[(start + step) % len(WORD_CYCLE)] for step in range(length)]


def random_weights(rng: np.random.Generator) -> np.ndarray:
    return rng.normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(SMALL_NETWORK.classes), 0))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = random_weights(rng)
    token_ids = rng.integers(0, 8, 34)
    targets = rng.integers(0, 4, 30)
    is_word = rng.random(30) < 0.8

    def loss(w: np.ndarray) -> float:
        return -SMALL_NETWORK.log_probabilities(w, token_ids, targets)[is_word].mean()

    numerical_gradient = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        SMALL_NETWORK.gradient(weights, token_ids, targets, is_word),
        numerical_gradient,
        atol=1e-5,
    )


def test_prediction_uses_bidirectional_context_and_masks_target():
    weights = random_weights(np.random.default_rng(1))

    def predict(*token_ids: int) -> list[float]:
        classes = np.arange(SMALL_NETWORK.classes)[:, None]
        return [
            SMALL_NETWORK.log_probabilities(weights, np.array(token_ids), target)[0]
            for target in classes
        ]

    assert np.exp(predict(1, 2, 3, 4, 5)).sum() == pytest.approx(1)
    assert predict(1, 2, 3, 4, 5) == predict(1, 2, 7, 4, 5)
    assert predict(7, 2, 3, 4, 5) != predict(1, 2, 3, 4, 5) != predict(1, 2, 3, 4, 7)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    train_df = make_documents_df(
        spark,
        [(seed, " ".join(generate_cyclic_words(seed, 4000))) for seed in range(150)],
        2,
    )
    ordered = generate_cyclic_words(999, 300)
    shuffled = random.Random(0).sample(ordered, len(ordered))
    held_out_df = make_documents_df(
        spark, [(0, " ".join(ordered)), (1, " ".join(shuffled)), (2, "unseen")]
    )
    scores = collect_by_id(score_documents(held_out_df, train_masked_model(train_df)))
    assert scores[0].pseudo_perplexity < 1.5
    assert scores[1].pseudo_perplexity > len(WORD_CYCLE)
    assert -math.inf < scores[2].log_likelihood < 0


def test_untrained_network_matches_corpus_unigram_distribution(spark):
    rng = random.Random(4)
    texts = [[f"w{int(rng.paretovariate(0.6))}" for _ in range(500)] for _ in range(40)]
    counts = Counter(word for text in texts for word in text)
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    model = train_masked_model(docs, SMALL_NETWORK, common_words=10, epochs=0)
    assert sorted(row["count"] for row in model.counts.collect()) == sorted(
        counts.values()
    )
    for doc_id, row in collect_by_id(score_documents(docs, model)).items():
        expected = sum(
            math.log(counts[word] / counts.total()) for word in texts[doc_id]
        )
        assert row.log_likelihood == pytest.approx(expected, rel=1e-3)


def test_edge_case_rows_are_scored_without_truncation(spark):
    rows = make_edge_case_rows(0)
    docs = make_documents_df(spark, rows)
    scores = score_documents(
        docs, train_masked_model(docs, common_words=1000)
    ).collect()
    assert Counter(row[:2] for row in scores) == Counter(
        (i, len(words_of(t))) for i, t in rows
    )
    for row in scores:
        if row.n_tokens:
            mean_log_likelihood = row.log_likelihood / row.n_tokens
            assert row.pseudo_perplexity == pytest.approx(
                math.exp(-mean_log_likelihood)
            )
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)


def test_empty_input_returns_no_scores(spark):
    docs = make_documents_df(spark, [])
    assert score_documents(docs, train_masked_model(docs)).count() == 0


def test_query_scores_every_document(spark, tiny_dir):
    scores = queries.pseudo_likelihoods(spark, tiny_dir).collect()
    assert len(scores) == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert all(-math.inf < row.log_likelihood <= 0 for row in scores)
