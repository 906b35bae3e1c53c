"""Select documents that match a target distribution using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
The target and raw corpora are each modelled as a bag of hashed n-grams. A document's importance
weight is its likelihood ratio under the two models. Taking the top k log weights after adding
Gumbel noise samples without replacement in proportion to the weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    log,
    xxhash64,
)

from stationcast.llm.documents import doc_id, open_uniform, small_batches, text_or_empty
from stationcast.llm.selection import drop_rejected_documents
from stationcast.llm.totals import sum_over_tasks
from stationcast.llm.words import (
    WordBatch,
    run_indices,
    positions_in_runs,
    iter_text_slices,
    window_hashes,
)
from stationcast.operators.lookup import LookupTable
from stationcast.operators.ranking import with_cumulative_offset
from stationcast.sources.tables import spread
from stationcast.storage.scratch import checkpointed

TARGET_DOCUMENTS = 200_000
_WORD_BUCKETS = 2**16
_SHAPE_BUCKETS = 2**14
_BUCKETS = _WORD_BUCKETS + _SHAPE_BUCKETS
# Pseudo-count per bucket that smooths the target model towards the raw model, so that an n-gram
# missing from a small target sample by chance has a negligible effect on the weight.
_SMOOTHING = 10.0
# Classes for a word's first and last byte: uppercase, digit, sentence punctuation, other symbol.
# All remaining bytes, such as lowercase letters, form a default class.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?\"'()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BINS_PER_UNIT = 16


def select_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int | None = None,
    max_target_docs: int = TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_weight`, `gumbel_key`, `rank` and `kept` per input row.

    `labels` has `doc_id` and `quality`. The target model is fitted on at most `max_target_docs`
    documents labelled 1, and the raw model on all documents. The top `sample_size` rows are kept.
    This defaults to the number of documents above the weight threshold that best separates
    label 1 from label 0, so a corpus without negative examples is not downsampled.

    Null labels are ignored, and conflicting labels resolve to the minimum. Null or blank text has
    a null weight and key, ranks last and is never kept. Ties are broken by id, so duplicate rows
    get adjacent ranks. Rows with a null id are weighted like any other.
    """
    texts = spread(docs.select(doc_id(), text_or_empty()))
    doc_labels = labels.select(doc_id(), col("quality").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    positive_ids = doc_labels.filter("good").select("doc_id")
    target_ids = positive_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_target_docs
    )
    with small_batches(docs.sparkSession):
        doc_weights = checkpointed(
            compute_importance_weights(texts, fit_log_ratios(texts, target_ids))
        )
    if sample_size is None:
        sample_size = _calibrate_sample_size(doc_weights, doc_labels)
    return gumbel_top_k(doc_weights, sample_size, seed)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents kept by `select_by_importance`, plus those with a null id."""
    return drop_rejected_documents(
        docs, select_by_importance(docs, labels), col("kept")
    )


def fit_log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Return the log ratio of target probability to corpus probability for each hash bucket."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * _BUCKETS, np.int64)
        for batch in iter_text_slices(batches):
            words = WordBatch(batch["text"])
            in_target = batch["target"].is_valid().to_numpy(zero_copy_only=False)
            bucket_idx = _hash_features(words) + np.repeat(
                in_target * _BUCKETS, words.counts
            )
            counts += np.bincount(bucket_idx.ravel(), minlength=len(counts))
        return counts

    target_lookup = LookupTable(
        target_ids.select(doc_id(), lit(True).alias("target")), ["doc_id"]
    )
    flagged_docs = target_lookup.join(docs.select(doc_id(), text_or_empty()), "left")
    other_counts, target_counts = sum_over_tasks(
        flagged_docs, count_features, 2 * _BUCKETS
    ).reshape(2, -1)
    if not target_counts.any():
        return np.zeros(_BUCKETS)
    raw_probs = (other_counts + target_counts) / (other_counts + target_counts).sum()
    ratios = (target_counts + _SMOOTHING) / (
        raw_probs * target_counts.sum() + _SMOOTHING
    )
    return np.log(ratios / (ratios @ raw_probs))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `log_weight` (null if the text has no words)."""

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = WordBatch(batch["text"])
            word_log_ratios = log_ratios[_hash_features(words)].sum(axis=0)
            doc_sums = np.bincount(
                run_indices(words.counts), word_log_ratios, batch.num_rows
            )
            log_weights = pa.array(doc_sums, pa.float64(), mask=words.counts == 0)
            names = ["doc_id", "n_words", "log_weight"]
            yield pa.record_batch([batch["doc_id"], words.counts, log_weights], names)

    texts = docs.select(doc_id(), text_or_empty())
    return texts.mapInArrow(
        compute_log_weights, "doc_id bigint, n_words bigint, log_weight double"
    )


def gumbel_top_k(doc_weights: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Add `gumbel_key`, a zero-based global `rank`, and the `kept` flag to each row."""
    gumbel_key = col("log_weight") - log(-log(open_uniform("doc_id", lit(seed))))
    sort_key = coalesce(-gumbel_key, lit(float("inf")))
    keyed = doc_weights.withColumns({"gumbel_key": gumbel_key, "descending": sort_key})
    ranked = with_cumulative_offset(
        keyed, ["descending", "doc_id"], lit(1), "rank"
    ).drop("descending")
    return ranked.withColumn(
        "kept", isnotnull("gumbel_key") & (col("rank") < sample_size)
    )


def _hash_features(words: WordBatch) -> np.ndarray:
    """Return four bucket indices per word: word unigram and bigram, shape unigram and bigram.

    A word shape encodes the classes of its first and last byte, and whether it repeats the previous
    word. Shapes let capitalisation, symbol and repetition patterns generalise to unseen words.
    """
    byte_classes = np.zeros(256, np.uint64)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_classes[list(class_bytes)] = class_id
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
        positions_in_runs(words.counts) > 0
    )
    shapes = 1 + is_repeat + 2 * byte_classes[words.data[words.starts]].view(np.int64)
    shapes = shapes.view(np.uint64) + 16 * byte_classes[words.data[words.ends - 1]]
    buckets = np.empty((4, len(shapes)), np.uint64)
    for width in (1, 2):
        word_ngrams = window_hashes(words.hashes, words.counts, width)
        shape_ngrams = window_hashes(shapes, words.counts, width)
        buckets[width - 1] = word_ngrams & (_WORD_BUCKETS - 1)
        buckets[width + 1] = (shape_ngrams & (_SHAPE_BUCKETS - 1)) + _WORD_BUCKETS
    return buckets.view(np.int64)


def _calibrate_sample_size(doc_weights: DataFrame, doc_labels: DataFrame) -> int:
    """Count the documents above the lowest weight threshold that minimises classification error.

    Weights are binned on a logarithmic scale, which yields under a thousand bins for any corpus.
    Without positive examples there is no target, so all documents with a weight are counted.
    """
    joined = doc_weights.dropna(subset=["log_weight"]).join(
        doc_labels, "doc_id", "left"
    )
    by_bin = joined.groupBy(floor(asinh("log_weight") * _BINS_PER_UNIT))
    histogram = by_bin.agg(
        count("*"), count_if("good"), count_if(~col("good"))
    ).collect()
    _, doc_counts, positives, negatives = (
        np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    )
    error_deltas = np.concatenate([[0], np.cumsum(positives - negatives)])
    return int(doc_counts[error_deltas.argmin() if positives.any() else 0 :].sum())
