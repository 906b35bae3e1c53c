from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stationcast.llm import queries
from stationcast.llm.host_rules import apply_host_rules, extract_domain, fit_beta_prior
from stationcast.sources.tables import create_local_dataframe
from tests.helpers import read_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def compute_text_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_text_metrics_match_brute_force(spark):
    texts = [
        "a a a a",
        "a a a",
        "a b c A b c",
        "x\nx\nx \n\n\n \n \nx\r\nx",
        "<é> #1 & 100% | $*",
        make_distinct_words(49),
        make_distinct_words(50),
        f"{make_distinct_words(15)} {make_distinct_words(30, 'v')} {make_distinct_words(15)}",
        f"{make_distinct_words(15)} {make_distinct_words(29, 'v')} {make_distinct_words(15)}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100)]
    actual = apply_host_rules(make_documents_df(spark, rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (i, *compute_text_metrics(t)) for i, t in rows
    )
    assert all(row.kept != row.base_failed and row.host_rate is None for row in actual)


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    host_counts = {f"fine{n}": (30, 1 + n % 5) for n in range(30)} | {
        "spam": (30, 27),
        "new": (3, 2),
    }
    rows = [
        (
            len(host) * 10**6 + index * 100 + n,
            "short" if n < failures else generate_text(n, 80),
            None,
            host,
        )
        for index, (host, (count, failures)) in enumerate(host_counts.items())
        for n in range(count)
    ]
    actual = apply_host_rules(make_documents_df(spark, rows)).collect()
    assert all(
        row.kept == (not row.base_failed and row.host != "spam") for row in actual
    )
    rates = {row.host: row.host_rate for row in actual}
    assert rates["fine0"] < 0.13 < rates["new"] < 0.5 < rates["spam"] < 27 / 30


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_beta_prior(
        create_local_dataframe(spark, rows, "documents bigint, failures bigint")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.08)


def test_host_can_be_extracted_from_url(spark):
    urls = ["https://WWW.Example.com:8080/a?b", "http://m.example.com", "no url", None]
    docs = make_documents_df(
        spark, [(n, "text", None, url) for n, url in enumerate(urls)]
    )
    actual = collect_by_id(apply_host_rules(docs, extract_domain(col("source"))))
    assert [actual[n].host for n in range(4)] == [
        "example.com",
        "m.example.com",
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(make_documents_df(spark, [])).count() == 0


def test_query_computes_metrics_and_keeps_clean_documents(spark, sample_dir):
    actual = collect_by_id(queries.host_rule_verdicts(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        expected = compute_text_metrics(doc["text"])
        assert actual[doc["doc_id"]][1:8] == (*expected, not expected[-1])
