"""Size-bounded sharding by extendible hashing, using only Spark SQL functions.

A bucket holds the documents whose hash begins with its `prefix` of `depth` bits. Starting from
one bucket, only buckets over the size limit are split on their next bit. A document's shard is
determined by its id, and adding documents splits only the shards that overflow.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.operators.lookup import LookupTable, unique_column_name
from stationcast.sources import versions
from stationcast.storage import files
from stationcast.storage.scratch import Materializer, checkpointed, temporary_tables

SHARD_BYTES = 16 * 2**20
_HASH_BITS = 62
# The directory starts this many bits deeper than evenly filled buckets would need, and grows by
# the same step, to avoid re-aggregating the sizes for each split.
_SPARE_BITS = 4


class Directory:
    """Maps each occupied hash prefix of `global_depth` bits to its bucket.

    `slots` has `slot`, and its bucket's `shard` name, `depth`, `prefix`, `shard_bytes` and
    `oversized`. A bucket is oversized only if it cannot be split: it holds a single document above
    the limit, or rows with the same id.
    """

    def __init__(self, slots: DataFrame, global_depth: int) -> None:
        self.slots = slots
        self.global_depth = global_depth

    def attach(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each document's bucket as a struct column named `output_col`."""
        slot_col = unique_column_name("slot", docs)
        bucket = struct(*self.slots.drop("slot").columns).alias(output_col)
        lookup = LookupTable(
            self.slots.select(col("slot").alias(slot_col), bucket), [slot_col]
        )
        keyed_docs = docs.withColumn(
            slot_col, _leading_bits(_row_hash(), self.global_depth)
        )
        return lookup.join(keyed_docs, "left", ["doc_id", "text"]).drop(slot_col)


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> Directory:
    """Split buckets until each holds at most `max_bytes` of UTF-8 text.

    The limit is inclusive. Null and empty texts count as zero bytes. Rows with the same id share
    a bucket and all count towards its size; rows with a null id are hashed by their text.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with temporary_tables(docs.sparkSession, "sharding") as materialize:
        size = octet_length(text_or_empty()).alias("bytes")
        sizes = materialize(docs.select(_row_hash().alias("hash"), size))
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
        depth = (total_bytes // max_bytes).bit_length()
        while True:
            depth = min(depth + _SPARE_BITS, _HASH_BITS)
            per_slot = sizes.groupBy(_leading_bits(col("hash"), depth).alias("slot"))
            slots = materialize(per_slot.agg(*_bucket_aggregates("hash", "hash")))
            if slots.filter(_must_split(max_bytes)).isEmpty():
                return Directory(
                    checkpointed(_with_buckets(slots, depth, max_bytes, materialize)),
                    depth,
                )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the bucket columns (see `Directory`) for each input row."""
    texts = docs.select(doc_id(), text_or_empty())
    assigned = build_directory(texts, max_bytes).attach(texts, "bucket")
    return assigned.selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "bucket.*"
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES) -> None:
    """Publish the documents as one Parquet file per shard, together with the directory."""
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes)
    shard_col = unique_column_name("shard", docs)
    assigned = directory.attach(docs, shard_col).withColumn(
        shard_col, col(shard_col)["shard"]
    )
    layout = {"global_depth": directory.global_depth, "schema": docs.schema.jsonValue()}
    with versions.new_version(spark, folder) as version:
        writer = assigned.repartition(shard_col).write.option("compression", "zstd")
        writer.partitionBy(shard_col).parquet(f"{version}/shards")
        directory.slots.write.parquet(f"{version}/directory")
        files.write_json(spark, f"{version}/layout.json", layout)


def read_shards(spark: SparkSession, folder: str) -> tuple[DataFrame, Directory]:
    """Read the documents and the directory that `write_shards` last published to `folder`."""
    version = versions.get_current_version(spark, folder)
    layout = files.read_json(spark, f"{version}/layout.json")
    reader = spark.read.schema(StructType.fromJson(layout["schema"]))
    docs = reader.option("recursiveFileLookup", True).parquet(f"{version}/shards")
    return docs, Directory(
        spark.read.parquet(f"{version}/directory"), layout["global_depth"]
    )


def _row_hash() -> Column:
    hashes = when(isnull("doc_id"), xxhash64(text_or_empty())).otherwise(
        xxhash64(doc_id())
    )
    return shiftrightunsigned(hashes, 64 - _HASH_BITS)


def _leading_bits(hashes: Column, depth: int) -> Column:
    return shiftright(hashes, _HASH_BITS - depth)


def _bucket_aggregates(min_hash_col: str, max_hash_col: str) -> list[Column]:
    return [
        F.sum("bytes").alias("bytes"),
        F.min(min_hash_col).alias("lowest"),
        F.max(max_hash_col).alias("highest"),
    ]


def _must_split(max_bytes: int) -> Column:
    return (col("bytes") > max_bytes) & (col("lowest") < col("highest"))


def _with_buckets(
    slots: DataFrame, global_depth: int, max_bytes: int, materialize: Materializer
) -> DataFrame:
    """Map each slot to its bucket: the shortest prefix that does not need to be split."""

    def explode_prefixes(min_depth: int) -> DataFrame:
        depths = explode(sequence(lit(min_depth), lit(global_depth)))
        prefix = expr(f"shiftright(slot, {global_depth} - depth)")
        return slots.withColumn("depth", depths).withColumn("prefix", prefix)

    nodes = (
        explode_prefixes(0)
        .groupBy("depth", "prefix")
        .agg(*_bucket_aggregates("lowest", "highest"))
    )
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_split = (F.sum("bytes").over(siblings) > max_bytes) & (
        F.min("lowest").over(siblings) < F.max("highest").over(siblings)
    )
    flagged_nodes = nodes.withColumn("reached", (col("depth") == 0) | parent_split)
    buckets = materialize(
        flagged_nodes.filter(col("reached") & ~_must_split(max_bytes))
    )
    min_bucket_depth = buckets.agg(F.min("depth")).first()[0] or 0
    slot_prefixes = explode_prefixes(min_bucket_depth).select("slot", "depth", "prefix")
    return slot_prefixes.join(buckets, ["depth", "prefix"]).selectExpr(
        "slot",
        "concat('b', lpad(bin(prefix), depth, '0')) AS shard",
        "depth",
        "prefix",
        "bytes AS shard_bytes",
        f"bytes > {max_bytes} AS oversized",
    )
