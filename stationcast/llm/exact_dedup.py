"""Exact copies, found with counting quotient filters and confirmed byte by byte.

Each task counts the fingerprints of its documents in one filter per shard of the fingerprint
space. A shard's filters are merged, and only the documents whose fingerprint was counted more
than once have their texts brought together. A text with any number of copies costs one filter
slot and one shuffled text per task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    length,
    lit,
    raise_error,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.llm.documents import WHITE_SPACE, doc_id, text_or_empty
from stationcast.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from stationcast.llm.selection import drop_rejected_documents
from stationcast.operators.lookup import LookupTable, salted_join, shuffle_partitions
from stationcast.sources.tables import spread
from stationcast.storage.scratch import checkpointed, temporary_tables

# Bounds what a task holds, both when it builds filters and when it merges a shard's.
_FINGERPRINT_BUFFER_SIZE = 2**21


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns a row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, the
    digest of the text without white space. Of a group, the text with the most code points stays,
    and of those the smallest id. Fewer `fingerprint_bits` (1 to 60) send more texts to be
    compared, but never change the result.

    Null, empty and blank texts are all equal. A repeated row counts each time it occurs, and all
    its occurrences get the same answer. A row without an id cannot be referred to, so it is a
    group of its own.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 1 to 60")
    texts = spread(docs.select(doc_id(), text_or_empty()))
    leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    fingerprint = shiftright(leading_bits, 60 - fingerprint_bits).alias("fingerprint")
    with temporary_tables(docs.sparkSession, "exact-copies") as store:
        digests = store(
            texts.select(
                "doc_id", sha2(_text_without_whitespace(), 256).alias("text_sha256")
            )
        )
        prints = store(digests.dropna().select("doc_id", fingerprint))
        repeated = find_duplicate_fingerprints(prints, fingerprint_bits)
        suspects = salted_join(prints, repeated, ["fingerprint"], "left_semi").select(
            "doc_id"
        )
        routed = LookupTable(suspects.distinct(), ["doc_id"]).join(texts, "left_semi")
        groups = _group_identical_texts(routed)
        named = digests.withColumn(
            "digest", expr("if(doc_id IS NULL, NULL, text_sha256)")
        )
        keep_id = coalesce("keep_id", "doc_id")
        return checkpointed(
            salted_join(named, groups, ["digest"], "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                keep_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of `find_exact_copies`, with all its columns.

    A row that is repeated, id and all, stays once.
    """
    return drop_rejected_documents(
        docs, find_exact_duplicates(docs), col("kept"), once=True
    )


def find_duplicate_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """The values of `fingerprint`, a number of the given width, that occur more than once."""
    tasks = shuffle_partitions(prints.sparkSession)
    shards = max(prints.count() // _FINGERPRINT_BUFFER_SIZE, 2 * tasks)
    inner_bits = bits - min(shards.bit_length(), bits - 1)
    columns = StructType.fromDDL(f"shard bigint, {FILTER_SCHEMA}")
    schema = to_arrow_schema(columns)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _buffer_fingerprints(batches):
            distinct, counts = np.unique(values, return_counts=True)
            shard_ids, firsts = np.unique(distinct >> inner_bits, return_index=True)
            inner = (distinct & (2**inner_bits - 1)).astype(np.uint64)
            parts = zip(
                shard_ids, np.split(inner, firsts[1:]), np.split(counts, firsts[1:])
            )
            filters = [
                {"shard": shard, **QuotientFilter.build(*entries, inner_bits)._asdict()}
                for shard, *entries in parts
            ]
            yield pa.RecordBatch.from_pylist(filters, schema)

    def merge(key: tuple[pa.Scalar, ...], filters: pa.Table) -> pa.Table:
        parts = (
            QuotientFilter(**row) for row in filters.drop_columns("shard").to_pylist()
        )
        inner, counts = QuotientFilter.merge(parts, inner_bits).entries()
        repeated = inner[counts > 1].astype(np.int64)
        return pa.table({"fingerprint": key[0].as_py() << inner_bits | repeated})

    filters = prints.select("fingerprint").mapInArrow(build, columns)
    return filters.groupBy("shard").applyInArrow(merge, "fingerprint bigint")


def _buffer_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """A task's fingerprints in as few arrays as its memory bound allows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch["fingerprint"].to_numpy())
        count += batch.num_rows
        if count >= _FINGERPRINT_BUFFER_SIZE:
            yield np.concatenate(held)
            held, count = [], 0
    if count:
        yield np.concatenate(held)


def _text_without_whitespace() -> Column:
    """The text without white space. `replace` works on bytes, unlike a regular expression."""
    text = col("text")
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def _group_identical_texts(texts: DataFrame) -> DataFrame:
    """Each distinct text's size and keeper, under the digest by which its documents find it."""
    preference = struct((-length("text")).alias("shortness"), "doc_id")
    groups = texts.groupBy(_text_without_whitespace().alias("content")).agg(
        F.min(preference)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    collision = raise_error(lit("different texts have the same SHA-256 digest"))
    return groups.groupBy(sha2("content", 256).alias("digest")).agg(
        when(F.count("*") == 1, F.min("keep_id")).otherwise(collision).alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
