"""Queries that run each operator on a directory's full `documents` table with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from stationcast.llm import sharding, tokenization
from stationcast.llm.documents import read_documents, read_labels, text_or_empty
from stationcast.llm.exact_dedup import find_exact_duplicates
from stationcast.llm.host_rules import apply_host_rules
from stationcast.llm.importance_resampling import select_by_importance
from stationcast.llm.jaccard_join import SimilaritySpec, find_near_duplicate_components
from stationcast.llm.language_id import identify_languages, train_language_model
from stationcast.llm.pseudo_likelihood import score_documents, train_masked_model
from stationcast.llm.secret_scan import BASE_RULES, find_secrets
from stationcast.llm.source_mixing import plan_mix
from stationcast.storage.scratch import new_scratch_path


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate components at 90% Jaccard similarity of three-word shingles."""
    return find_near_duplicate_components(
        read_documents(spark, data_dir), SimilaritySpec(width=3, percent=90)
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on all documents."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest for base rules, spans for all rules."""

    def concat_spans(spans: Column) -> Column:
        sorted_spans = sort_array(collect_list(spans))
        return array_join(sorted_spans["spelled"], ",")

    docs = read_documents(spark, data_dir)
    span = struct(
        "start", "rule", concat_ws(":", "kind", "start", "end").alias("spelled")
    )
    counts = {
        f"n_{rule.kind}": count_if(col("kind") == rule.kind) for rule in BASE_RULES
    }
    secrets_by_doc = find_secrets(docs).groupBy("doc_id")
    summaries = secrets_by_doc.agg(
        *(count.alias(name) for name, count in counts.items()),
        concat_spans(when(col("rule") < len(BASE_RULES), span)).alias("base"),
        concat_spans(span).alias("spans"),
    ).withColumnRenamed("doc_id", "found_in")
    joined = docs.select("doc_id").join(summaries, expr("doc_id <=> found_in"), "left")
    filled = joined.fillna(0, list(counts)).fillna("", ["base", "spans"])
    return filled.select(
        "doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of bounded size, and list each stored document's shard."""
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(read_documents(spark, data_dir), output_dir)
    stored_docs, directory = sharding.read_shards(spark, output_dir)
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return directory.attach(stored_docs, "bucket").select("doc_id", n_bytes, "bucket.*")


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether the document and its source pass."""
    return apply_host_rules(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and sampling flags, with documents labelled good as the target."""
    return select_by_importance(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    vocabulary = tokenization.load_vocabulary()
    return tokenization.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for source weights 3, 1, 2 and a budget of 150% of all words."""
    return plan_mix(read_documents(spark, data_dir))
