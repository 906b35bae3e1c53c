"""An inverted index from trigrams to documents, built and searched with SQL functions alone.

A posting list is stored in pieces: one 64-bit mask for each block of 64 consecutive ids. Lists
are intersected block by block, so no trigram is hot however many documents have it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    lower,
    map_from_entries,
    shiftright,
    struct,
)

from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.llm.trigram_queries import Query

# Texts are taken apart in overlapping stretches, so that no row is as long as a whole text.
_CHUNK_BYTES = 256


def build_index(docs: DataFrame) -> DataFrame:
    """Postings `trigram`, `block`, `members` for all byte trigrams of the lower-cased texts.

    Store the index to search it many times. If it is searched as it is, only the postings that
    the search asks for are built. Rows without an id are not indexed.
    """
    content = lower(text_or_empty()).cast("binary").alias("content")
    starts = (
        f"explode(sequence(1, greatest(length(content), 1), {_CHUNK_BYTES})) AS start"
    )
    return (
        docs.select(doc_id(), content)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", "content", starts)
        .selectExpr(
            "doc_id", f"substring(content, start, {_CHUNK_BYTES + 2}) AS stretch"
        )
        .selectExpr(
            "doc_id", "stretch", f"explode(sequence(1, {_CHUNK_BYTES})) AS place"
        )
        .filter("place + 2 <= length(stretch)")
        .selectExpr("doc_id", "string(substring(stretch, place, 3)) AS trigram")
        .groupBy("trigram", shiftright("doc_id", 6).alias("block"))
        .agg(expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("members"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each `doc_id` that satisfies a query, with `satisfied`: a flag for each of the queries.

    Every query must name a trigram, since the index does not list the documents that have none.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = index.filter(col("trigram").isin(trigrams)).groupBy("block")
    lists = map_from_entries(collect_list(struct("trigram", "members"))).alias("lists")

    def members(term: Query | str) -> Column:
        if isinstance(term, str):
            return coalesce(col("lists")[term], lit(0))
        parts = [members(inner) for inner in sorted(term.terms, key=repr)]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b), parts
        )

    masks = array(*map(members, queries)).cast("array<bigint>").alias("masks")
    return (
        postings.agg(lists)
        .select("block", masks)
        .selectExpr("block", "masks", "explode(sequence(0, 63)) AS bit")
        .selectExpr(
            "shiftleft(block, 6) + bit AS doc_id",
            "transform(masks, mask -> bit_get(mask, bit) = 1) AS satisfied",
        )
        .filter("array_contains(satisfied, true)")
    )
