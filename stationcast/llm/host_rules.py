"""Document-level quality rules and rejection of hosts with high failure rates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
)

from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.llm.words import (
    WordBatch,
    combine_hashes,
    run_indices,
    positions_in_runs,
    run_sums,
    iter_text_slices,
    window_hashes,
)
from stationcast.operators.lookup import salted_join
from stationcast.sources.tables import spread
from stationcast.storage.scratch import checkpointed, temporary_tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, given by its mean and strength (document pseudo-count)."""

    mean: float
    strength: float


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def apply_host_rules(
    docs: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Compute document quality metrics, evaluate each host, and flag the documents to keep.

    Returns one row per input row: `doc_id`; `n_words`; `word_chars`, the code points in words;
    `n_symbols`; `n_dup_lines`, non-blank lines that duplicate an earlier line; `n_repeat_words`,
    words in three-word windows that occur twice or more; `base_failed`, whether the text is too
    short or too repetitive; `kept`; and `host`, `host_rate` and `host_rejected` from
    `evaluate_hosts`. A document is kept if it passes and its host is not rejected.

    Null or blank text has no words and fails. A value exactly at a threshold passes. Documents
    without a host are subject only to the document-level rules. Every row is counted, even if
    its id is null or duplicated.
    """
    host = (col(host) if isinstance(host, str) else host).cast("string").alias("host")
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    schema = ", ".join(
        ["doc_id bigint, host string", *(f"{name} bigint" for name in _METRIC_COLUMNS)]
    )
    with temporary_tables(docs.sparkSession, "host-rules") as materialize:
        metrics = spread(docs.select(doc_id(), host, text_or_empty())).mapInArrow(
            _compute_text_metrics, schema
        )
        metrics = materialize(metrics.withColumn("base_failed", base_failed))
        joined = salted_join(
            metrics, evaluate_hosts(metrics, max_failure_rate), ["host"], "left"
        )
        joined = joined.fillna({"host_rejected": False})
        is_kept = expr("NOT (base_failed OR host_rejected)").alias("kept")
        host_columns = ("host", "host_rate", "host_rejected")
        return checkpointed(
            joined.select(
                "doc_id", *_METRIC_COLUMNS, "base_failed", is_kept, *host_columns
            )
        )


def evaluate_hosts(metrics: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Count `documents` and `failures` (from `base_failed`) per `host`, and flag rejected hosts.

    `host_rate` is the failure rate shrunk towards the global rate, with stronger shrinkage for
    hosts with fewer documents. `host_rejected` is true if it exceeds both `max_failure_rate` and
    the global rate.
    """
    by_host = metrics.dropna(subset=["host"]).groupBy("host")
    host_counts = by_host.agg(
        count("*").alias("documents"), count_if("base_failed").alias("failures")
    )
    prior = fit_beta_prior(host_counts)
    excess_failures = col("failures") - prior.mean * col("documents")
    posterior_rate = prior.mean + excess_failures / (col("documents") + prior.strength)
    exceeds_global_rate = col("failures") / col("documents") > prior.mean
    is_rejected = exceeds_global_rate & (posterior_rate > max_failure_rate)
    return host_counts.withColumns(
        {"host_rate": posterior_rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior by the method of moments, using the overdispersion of host failure rates.

    If there is no overdispersion, the prior strength is the total document count.
    """
    n_hosts, n_docs, n_failures, weighted_squared_rates, squared_sizes = (
        host_counts.agg(
            count("*"),
            F.sum("documents"),
            F.sum("failures"),
            F.sum(F.pow("failures", 2) / col("documents")),
            F.sum(F.pow("documents", 2)),
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, 1.0)
    mean = n_failures / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = (
        weighted_squared_rates - n_failures * mean - bernoulli_var * (n_hosts - 1)
    )
    max_excess_var = bernoulli_var * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    if excess_var <= 0 or max_excess_var <= 0:
        return BetaPrior(mean, float(n_docs))
    return BetaPrior(mean, float(np.clip(max_excess_var / excess_var - 1, 1, n_docs)))


def _compute_text_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in iter_text_slices(batches):
        words = WordBatch(batch["text"])
        word_bytes = run_sums(words.ends - words.starts, words.counts)
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "host": batch["host"],
                "n_words": words.counts,
                "word_chars": word_bytes
                - _count_flagged_bytes(words, (words.data & 0xC0) == 0x80),
                "n_symbols": _count_flagged_bytes(words, is_symbol.take(words.data)),
                "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
                "n_repeat_words": _count_repeated_words(words),
            }
        )


def _count_flagged_bytes(words: WordBatch, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    remaining_words = np.repeat(words.counts, words.counts) - positions_in_runs(
        words.counts
    )
    starts = np.flatnonzero(remaining_words >= _REPEAT_WINDOW)
    ngram_hashes = window_hashes(words.hashes, words.counts, _REPEAT_WINDOW)
    doc_ngram_keys = combine_hashes(ngram_hashes, run_indices(words.counts))[starts]
    order = np.argsort(doc_ngram_keys)
    duplicate_idx = np.flatnonzero(np.diff(doc_ngram_keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return run_sums(is_repeated, words.counts)
