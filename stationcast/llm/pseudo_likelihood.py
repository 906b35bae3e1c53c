"""Masked pseudo-likelihood scoring: each word is predicted from its left and right context.

A word's probability is the probability of its frequency class, predicted by a window network,
times its within-class probability, computed from exact counts. Both the counts and the network
cover the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    try_divide,
)

from stationcast.functions.draws import uniform_index
from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.llm.totals import sum_over_tasks
from stationcast.llm.window_network import WindowNetwork
from stationcast.llm.words import (
    WordBatch,
    to_list_array,
    run_indices,
    run_sums,
    iter_text_slices,
)
from stationcast.models.optimizer import AdamW, OptimizerState
from stationcast.operators.lookup import salted_join
from stationcast.sources.tables import spread
from stationcast.storage.scratch import checkpointed, temporary_tables

_WORDS_PER_STEP = 4096
_WORD_COUNT_BUFFER_SIZE = 2**22
_BINS_PER_DOUBLING = 8


class CommonWords(NamedTuple):
    """The most frequent words, by descending count. All other words form the last class."""

    hashes: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. `counts` has a row per hashed `word` in the corpus and stays distributed."""

    network: WindowNetwork
    weights: np.ndarray
    common: CommonWords
    counts: DataFrame
    rare_total: int


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    common_words: int = 2**19,
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Count all words, then train the network on every word of every document.

    Each epoch splits the documents randomly into rounds. In each round, tasks train in parallel
    and their weights are then averaged, weighted by words processed. Tasks hold the counts of at
    most `common_words` words; all other counts are joined. Null and blank texts do not affect
    training, and duplicate rows count each time.
    """
    texts = docs.select(doc_id(), text_or_empty())
    counts = checkpointed(_count_words(texts))
    common, class_counts = _assign_word_classes(
        *_collect_top_words(counts, common_words), network.classes
    )
    weights = network.initial_weights(class_counts, seed)
    for epoch in range(epochs):
        for round_index in range(rounds_per_epoch):
            assigned_round = uniform_index(
                rounds_per_epoch, "doc_id", lit(epoch), lit(seed)
            )
            round_texts = texts.where(assigned_round == round_index)
            weights = _train_and_average(
                round_texts, network, weights, common, learning_rate
            )
    return MaskedModel(network, weights, common, counts, int(class_counts[-1]))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity` for each input row.

    The log-likelihood is the sum of the natural logs of the word probabilities. Out-of-vocabulary
    words get a count of 1. A null or blank text has a log-likelihood of 0 and a null perplexity.
    Rows are scored independently, even if their id is null or duplicated.
    """
    network, weights = model.network, model.weights
    common_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model.common))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords(*common_broadcast.value)
        for batch, words, ranks in _iter_word_ranks(batches, common):
            stream, targets, positions = _build_network_inputs(
                words, ranks, common, network
            )
            class_log_probs = np.zeros(len(targets))
            for span, window in _steps(stream, network):
                class_log_probs[span] = network.log_probabilities(
                    weights, window, targets[span]
                )
            log_probs = class_log_probs[positions] + common.log_shares[ranks]
            is_rare = ranks < 0
            partial_scores = np.bincount(
                run_indices(words.counts), log_probs, batch.num_rows
            )
            rare_hashes = words.hashes[is_rare].view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts,
                    "known": partial_scores.astype(np.float64),
                    "rare": to_list_array(rare_hashes, run_sums(is_rare, words.counts)),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, known double, rare array<bigint>"
    with temporary_tables(docs.sparkSession, "pseudo-likelihood") as materialize:
        scored = spread(docs.select(doc_id(), text_or_empty())).mapInArrow(
            score_partition, schema
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        rare_words = scored.select("row", explode("rare").alias("word"))
        log_share = log(coalesce("count", lit(1)) / (model.rare_total + 1))
        rare_by_row = salted_join(rare_words, model.counts, ["word"], "left").groupBy(
            "row"
        )
        joined = scored.join(
            rare_by_row.agg(F.sum(log_share).alias("joined")), "row", "left"
        )
        log_likelihood = col("known") + coalesce("joined", lit(0.0))
        return checkpointed(
            joined.select(
                "doc_id",
                "n_tokens",
                log_likelihood.alias("log_likelihood"),
                exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
            )
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in iter_text_slices(batches):
            buffer.append(WordBatch(batch["text"]).hashes)
            if sum(map(len, buffer)) >= _WORD_COUNT_BUFFER_SIZE:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_top_words(counts: DataFrame, max_words: int) -> tuple[pa.Table, int]:
    """Return the words of the top frequency bins that fit in `max_words`, and the corpus total.

    Unlike a sort with a limit, this collects only the words that are needed.
    """
    frequency_bin = floor(log2("count") * _BINS_PER_DOUBLING)
    bins = counts.groupBy(frequency_bin).agg(count("*"), F.sum("count")).collect()
    bin_ids, sizes, totals = (
        np.array(sorted(bins, reverse=True), np.int64).reshape(-1, 3).T
    )
    top = counts.where(
        frequency_bin.isin(bin_ids[np.cumsum(sizes) <= max_words].tolist())
    ).toArrow()
    return top.sort_by([("count", "descending"), ("word", "ascending")]), int(
        totals.sum()
    )


def _assign_word_classes(
    top: pa.Table, total: int, n_classes: int
) -> tuple[CommonWords, np.ndarray]:
    """Split the common words into classes of similar total count. Also return the class counts.

    The class and log-share arrays end with an entry for rare words, whose rank is -1.
    """
    counts = top["count"].to_numpy()
    prefix_sums = np.cumsum(counts) - counts
    class_ids = (prefix_sums / max(counts.sum(), 1) * (n_classes - 1)).astype(np.int64)
    class_counts = np.bincount(class_ids, counts, n_classes)
    class_counts[-1] = total - counts.sum()
    log_shares = np.log(counts / class_counts[class_ids])
    hashes = top["word"].to_numpy().view(np.uint64)
    common = CommonWords(
        hashes, np.append(class_ids, n_classes - 1), np.append(log_shares, 0)
    )
    return common, class_counts


def _iter_word_ranks(
    batches: Iterator[pa.RecordBatch], common: CommonWords
) -> Iterator[tuple[pa.RecordBatch, WordBatch, np.ndarray]]:
    index = pd.Index(common.hashes)
    for batch in iter_text_slices(batches):
        words = WordBatch(batch["text"])
        yield batch, words, index.get_indexer(words.hashes)


def _build_network_inputs(
    words: WordBatch, ranks: np.ndarray, common: CommonWords, network: WindowNetwork
) -> tuple[np.ndarray, ...]:
    """Return the input stream, the target class at each position, and the word positions.

    The most frequent words get their own embedding; the rest hash into the table's last eighth.
    """
    n_shared = network.embeddings // 8
    n_dedicated = network.embeddings - n_shared - 1
    hashed_ids = (
        n_dedicated + (words.hashes >> np.uint64(32)).view(np.int64) * n_shared // 2**32
    )
    embedding_ids = 1 + np.where(
        (ranks >= 0) & (ranks < n_dedicated), ranks, hashed_ids
    )
    stream, positions = network.lay_out(embedding_ids, words.counts)
    targets = np.zeros(len(stream) - 2 * network.reach, np.int64)
    targets[positions] = common.classes[ranks]
    return stream, targets, positions


def _steps(
    stream: np.ndarray, network: WindowNetwork
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each mini-batch's span of positions and the stream slice that covers its windows."""
    for start in range(0, len(stream) - 2 * network.reach, _WORDS_PER_STEP):
        end = start + _WORDS_PER_STEP
        yield slice(start, end), stream[start : end + 2 * network.reach]


def _train_and_average(
    texts: DataFrame,
    network: WindowNetwork,
    weights: np.ndarray,
    common: CommonWords,
    lr: float,
) -> np.ndarray:
    common_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(common))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_common = CommonWords(*common_broadcast.value)
        n_words = 0
        optimizer = AdamW(learning_rate=lr, weight_decay=0.0)
        state = OptimizerState.starting_at(weights)
        for _, words, ranks in _iter_word_ranks(batches, local_common):
            stream, targets, positions = _build_network_inputs(
                words, ranks, local_common, network
            )
            is_word = np.zeros(len(targets), bool)
            is_word[positions] = True
            for span, window in _steps(stream, network):
                gradient = network.gradient(
                    state.weights, window, targets[span], is_word[span]
                )
                state = optimizer.step(state, gradient)
            n_words += len(positions)
        return np.append(state.weights.astype(np.float64), 1) * n_words

    totals = sum_over_tasks(texts.select("text"), train_partition, len(weights) + 1)
    common_broadcast.destroy()
    return (totals[:-1] / totals[-1]).astype(np.float32) if totals[-1] else weights
