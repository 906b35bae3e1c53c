"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession

from stationcast.llm import tokenization
from stationcast.llm.documents import read_documents, read_labels
from stationcast.llm.exact_dedup import drop_exact_duplicates
from stationcast.llm.importance_resampling import drop_low_quality
from stationcast.llm.jaccard_join import SimilaritySpec, drop_near_duplicates
from stationcast.llm.source_mixing import mix_sources
from stationcast.storage.scratch import new_scratch_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality. Null and blank texts are dropped."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Repeated rows are kept once."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilaritySpec(width=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 2x) each source, including null, to meet its target."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` (0 for null text) for each input row."""
    encoded = tokenization.encode(docs, tokenization.load_vocabulary())
    return encoded.selectExpr("*", "bigint(size(token_ids)) AS n_tokens")


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
