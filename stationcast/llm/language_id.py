"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one ensembles of linear support vector machines (SVMs) over hashed byte
trigrams. Each SVM is trained in its own task on a bounded sample of its two classes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from stationcast.functions.draws import uniform
from stationcast.functions.tensors import to_arrow, to_numpy
from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.llm.words import space_delimited_bytes, iter_text_slices
from stationcast.operators.lookup import LookupTable
from stationcast.sources.tables import create_local_dataframe, spread
from stationcast.storage.scratch import checkpointed

UNDETERMINED = "und"
# ISO 639-1 codes of languages that are easily confused. Each unlisted language is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}
# Keeps the combined size of all SVM weights below 256 MiB.
MAX_LANGUAGES = 180
_FEATURE_BITS = 12
_SVM_COST = 10.0
_SVM_TOLERANCE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, and a weight matrix per ensemble with a row per class pair.

    `machines[0]` classifies the family, and `machines[1 + i]` the language within family i.
    """

    families: dict[str, list[str]]
    machines: list[np.ndarray]


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    documents_per_side: int = 1000,
) -> LanguageModel:
    """Train on documents that have a non-null `lang` and at least one letter in `text`.

    Each SVM samples at most `documents_per_side` full texts per class. Sampling uses a hash of the
    text, so it is independent of ids and row order, and duplicate texts count once.
    """
    spark = docs.sparkSession
    labelled = (
        docs.select(col("lang").cast("string"), text_or_empty())
        .dropna()
        .filter(_has_letter())
    )
    sample_keys = LookupTable(
        _sample_keys(labelled, documents_per_side), ["lang", "draw"]
    )
    languages = (
        sample_keys.table.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} distinct values")
    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for language in sorted(row.lang for row in languages):
        langs_by_family.setdefault(family_by_lang.get(language, language), []).append(
            language
        )

    ensembles = [
        [*langs_by_family.values()],
        *([[lang] for lang in family] for family in langs_by_family.values()),
    ]
    assignments = [
        (
            language,
            ensemble_id,
            pair_id,
            label,
            -(-documents_per_side // len(class_langs)),
        )
        for ensemble_id, classes in enumerate(ensembles)
        for pair_id, class_pair in enumerate(combinations(classes, 2))
        for label, class_langs in zip((1, -1), class_pair)
        for language in class_langs
    ]
    schema = "lang string, tournament int, pair int, sign int, places int"
    sampled_docs = sample_keys.join(
        labelled.withColumn("draw", uniform("text")), "inner", ["text"]
    )
    examples = _with_features(sampled_docs.dropDuplicates(["lang", "place"]))
    training_data = LookupTable(
        create_local_dataframe(spark, assignments, schema), ["lang"]
    ).join(examples)
    fitted_svms = (
        training_data.filter("place <= places")
        .groupBy("tournament", "pair")
        .applyInArrow(
            _fit_pairwise_svm, "tournament int, pair int, weights array<float>"
        )
        .toArrow()
        .sort_by("pair")
    )
    weights = to_numpy(fitted_svms["weights"].combine_chunks()).reshape(
        -1, 2**_FEATURE_BITS
    )
    ensemble_ids = fitted_svms["tournament"].to_numpy()
    return LanguageModel(
        langs_by_family, [weights[ensemble_ids == i] for i in range(len(ensembles))]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text: `doc_id`, `lang_pred`, `score` and `family`.

    The score ranges from 0 to 1 and increases with the minimum margins of the predicted family and
    language. Vote ties are broken by margin, then by name order. Text that is null or has no
    letters gets `und` with score 0, as does all text if the model is empty. Ids are passed through
    unchanged, so they may be null or duplicated.
    """
    families = model.families
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.machines)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family_weights, *lang_weights = broadcast_weights.value
        for batch in iter_text_slices(batches):
            features = trigram_features(batch["text"])
            language, family = np.full((2, batch.num_rows), UNDETERMINED, object)
            score = np.zeros(batch.num_rows)
            has_letter = batch["readable"].to_numpy(zero_copy_only=False)
            family_pred, family_confidence = _predict_one_vs_one(
                features, family_weights, len(families)
            )
            for family_idx, (name, members) in enumerate(families.items()):
                mask = has_letter & (family_pred == family_idx)
                lang_pred, lang_confidence = _predict_one_vs_one(
                    features[mask], lang_weights[family_idx], len(members)
                )
                language[mask], family[mask] = (
                    np.array(members, object)[lang_pred],
                    name,
                )
                score[mask] = family_confidence[mask] * lang_confidence
            names = ["doc_id", "lang_pred", "score", "family"]
            yield pa.record_batch([batch["doc_id"], language, score, family], names)

    texts = spread(docs.select(doc_id(), text_or_empty())).withColumn(
        "readable", _has_letter()
    )
    return texts.mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, family string"
    )


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed byte trigrams per lowercased text."""
    padded = pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    data, offsets = space_delimited_bytes(padded)
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    buckets = np.ndarray(offsets[-1], "<u4", data, strides=(1,)) << np.uint32(8)
    buckets *= np.uint32(0x9E3779B1)
    buckets >>= np.uint32(32 - _FEATURE_BITS)
    buckets += np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    # Trigrams that cross a text boundary go into an overflow bucket, which is discarded.
    overflow_bucket = len(texts) << _FEATURE_BITS
    buckets[offsets[1:] - 1] = buckets[offsets[1:] - 2] = overflow_bucket
    counts = np.bincount(buckets, minlength=overflow_bucket)[:overflow_bucket].astype(
        np.float32
    )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the squared hinge loss using dual coordinate descent.

    Implements Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    Labels are +1 or -1. The problem is strongly convex, so the solver always converges.
    """
    signed_features = features * labels[:, None].astype(features.dtype)
    ridge = 1 / (2 * _SVM_COST)
    hessian_diag = (np.square(signed_features).sum(axis=1) + ridge).tolist()
    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    duals = [0.0] * len(signed_features)
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > _SVM_TOLERANCE:
        max_gradient = 0.0
        for row in rng.permutation(len(signed_features)).tolist():
            gradient = float(signed_features[row] @ weights) - 1 + ridge * duals[row]
            if gradient < 0 or duals[row] > 0:
                delta = max(-gradient / hessian_diag[row], -duals[row])
                duals[row] += delta
                weights += delta * signed_features[row]
                max_gradient = max(max_gradient, abs(gradient))
    return weights


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_keys(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return each language's smallest distinct text hashes (`draw`) and 1-based ranks (`place`).

    Hashes far too large to be sampled are filtered out first, so no language overloads a task.
    """
    hashes = checkpointed(
        labelled.select("lang", uniform("text").alias("draw")).distinct()
    )
    thresholds = hashes.groupBy("lang").agg(
        ((2 * sample_size + 100) / count("*")).alias("cut")
    )
    candidates = (
        LookupTable(thresholds, ["lang"]).join(hashes).filter("draw < cut").drop("cut")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(col("place") <= sample_size)


def _with_features(examples: DataFrame) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            features = to_arrow(trigram_features(batch["text"]))
            yield batch.select(["lang", "place"]).append_column("features", features)

    return examples.mapInArrow(
        extract_features, "lang string, place int, features array<float>"
    )


def _fit_pairwise_svm(examples: pa.Table) -> pa.Table:
    sorted_examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    features = to_numpy(sorted_examples["features"].combine_chunks())
    weights = fit_linear_svm(features, sorted_examples["sign"].to_numpy())
    group_key = examples.select(["tournament", "pair"]).slice(0, 1)
    return group_key.append_column("weights", to_arrow(weights[None]))


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and a confidence based on that class's minimum margin."""
    if n_classes < 2:
        return np.zeros(len(features), int), np.ones(len(features))
    votes = np.zeros((n_classes, len(features)))
    min_margins = np.full((n_classes, len(features)), np.inf)
    for (pos_class, neg_class), margins in zip(
        combinations(range(n_classes), 2), weights @ features.T
    ):
        for class_idx, class_margins in ((pos_class, margins), (neg_class, -margins)):
            votes[class_idx] += class_margins > 0
            min_margins[class_idx] = np.minimum(min_margins[class_idx], class_margins)
    confidence = (1 + np.tanh(2 * min_margins)) / 2
    predictions = (votes + confidence / 2).argmax(axis=0)
    return predictions, confidence[predictions, np.arange(len(features))]
