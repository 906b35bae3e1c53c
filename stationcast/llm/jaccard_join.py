"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents that share too few partition keys to have a match, retaining only their set
   size. Store sorted shingles and a bitmap for the rest, and deduplicate identical sets.
2. Generate candidate pairs in size-banded tiles, using bitmap popcounts to bound their overlap
   (`jaccard_tiles`).
3. Verify the candidates by intersecting their sorted shingles.

No step produces false negatives. Shingles are compared by 64-bit hash.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id, struct

from stationcast.functions.tensors import iter_arrays
from stationcast.llm import jaccard_tiles, shingle_sets
from stationcast.llm.components import find_connected_components
from stationcast.llm.documents import doc_id, small_batches, text_or_empty
from stationcast.llm.selection import drop_rejected_documents
from stationcast.llm.words import to_list_array, run_offsets, iter_text_slices
from stationcast.operators.lookup import LookupTable, salted_join, shuffle_partitions
from stationcast.sources.tables import spread
from stationcast.storage.scratch import Materializer, checkpointed, temporary_tables

_KEY_BUFFER_SIZE = 2**20
# A task processes the keys in its shuffle partition in this many buckets.
_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class SimilaritySpec:
    """Similarity settings: shingle `width` in words and minimum Jaccard similarity in `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")


def find_near_duplicate_components(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` per input row, where `component_id` is the
    smallest id in the document's connected component of the similarity graph.

    ASCII letters are lowercased. Text shorter than the shingle width forms a single shingle. Null
    or blank text has no shingles and matches nothing. The threshold is inclusive. Duplicate rows
    get the same result; a row with a null id matches nothing and has a null component.

    Each set in a large tile is first compared with the tile's hub, its most typical set. Sets that
    match the same hub are not compared with each other, so near-duplicates take linear time.
    """
    spark = docs.sparkSession
    with small_batches(spark), temporary_tables(spark, "near-copies") as materialize:
        members, sets = _deduplicate_sets(docs, similarity, materialize)
        entries = materialize(
            jaccard_tiles.build_tile_entries(sets, similarity.percent, materialize)
        )
        hub_edges = materialize(
            _verify_pairs(
                materialize(jaccard_tiles.find_hub_pairs(entries)), sets, similarity
            )
        )
        hubs = hub_edges.selectExpr("right_id AS doc_id", "left_id AS hub")
        candidates = jaccard_tiles.find_candidate_pairs(
            entries, sets, similarity.percent, materialize, hubs
        )
        edges = hub_edges.unionByName(
            _verify_pairs(materialize(candidates), sets, similarity)
        )
        roots = find_connected_components(edges, materialize).withColumnRenamed(
            "node", "set_id"
        )
        component_id = coalesce("root", "set_id").alias("component_id")
        members_with_roots = salted_join(members, roots, ["set_id"], "left")
        return checkpointed(
            members_with_roots.select("doc_id", "n_shingles", component_id)
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have `left_id` < `right_id`, `overlap` and `jaccard`. The mapping has one row per input
    row: `doc_id`, `n_shingles` and `set_id`, the smallest id with the same set. Edge cases are
    handled as in `find_near_duplicate_components`, which is far cheaper for large clusters.
    """
    spark = docs.sparkSession
    with small_batches(spark), temporary_tables(spark, "similar-pairs") as materialize:
        members, sets = _deduplicate_sets(docs, similarity, materialize)
        entries = materialize(
            jaccard_tiles.build_tile_entries(sets, similarity.percent, materialize)
        )
        candidates = materialize(
            jaccard_tiles.find_candidate_pairs(
                entries, sets, similarity.percent, materialize
            )
        )
        return checkpointed(_verify_pairs(candidates, sets, similarity)), checkpointed(
            members
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep one row per component, choosing the smallest id and preserving all columns."""
    components = find_near_duplicate_components(docs, similarity)
    return drop_rejected_documents(
        docs, components, expr("doc_id = component_id"), once=True
    )


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilaritySpec, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set size and `set_id`, and the distinct sets that may have a match."""
    texts = spread(docs.select(doc_id(), text_or_empty()))
    shared_key_counts = LookupTable(
        _count_shared_keys(texts.dropna(), similarity), ["doc_id"]
    )
    doc_sets = materialize(
        _with_shingle_sets(
            shared_key_counts.join(texts, "left").fillna({"shared_keys": 0}), similarity
        )
    )
    singletons = doc_sets.filter("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS set_id"
    )
    candidates = doc_sets.filter("digest IS NOT NULL")
    first = F.min(struct("doc_id", "row"))
    canonical = materialize(
        candidates.groupBy("digest").agg(
            first.doc_id.alias("set_id"), first.row.alias("row")
        )
    )
    candidate_members = salted_join(
        candidates.select("doc_id", "n_shingles", "digest"), canonical, ["digest"]
    )
    sets = LookupTable(canonical.select("row"), ["row"]).join(
        candidates, "left_semi", ["row"]
    )
    members = materialize(
        singletons.unionByName(candidate_members.select(*singletons.columns))
    )
    return members, sets.select("doc_id", "shingles", "bitmap")


def _count_shared_keys(texts: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return an upper bound on the number of partition keys each `doc_id` shares with other rows.

    Documents with no shared keys are omitted. Keys are shuffled as arrays, one per bucket. To avoid
    skew, a key duplicated within a task is emitted once and its documents are reported directly.
    """
    n_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(texts.sparkSession)

    def group_by_bucket(keys: np.ndarray, *columns: np.ndarray) -> list[pa.ListArray]:
        bucket_ids = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        counts = np.bincount(bucket_ids, minlength=n_buckets)
        return [to_list_array(column[order], counts) for column in (keys, *columns)]

    def emit_key_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _iter_partition_keys(batches, similarity):
            distinct_keys, key_doc_ids, matched_ids = _split_duplicate_keys(keys, ids)
            columns = [
                np.arange(n_buckets),
                *group_by_bucket(distinct_keys, key_doc_ids),
                *group_by_bucket(matched_ids),
            ]
            yield pa.record_batch(columns, ["bucket", "keys", "ids", "sharing"])

    def count_bucket_matches(bucket: pa.Table) -> pa.Table:
        list_columns = bucket.select(["keys", "ids", "sharing"]).columns
        keys, ids, matched_ids = (
            column.combine_chunks().flatten().to_numpy() for column in list_columns
        )
        matched_ids = np.concatenate([matched_ids, _split_duplicate_keys(keys, ids)[2]])
        return pa.table(
            list(np.unique(matched_ids, return_counts=True)), ["doc_id", "count"]
        )

    schema = (
        "bucket bigint, keys array<bigint>, ids array<bigint>, sharing array<bigint>"
    )
    key_buckets = texts.mapInArrow(emit_key_buckets, schema).filter(
        "size(keys) + size(sharing) > 0"
    )
    counts = key_buckets.groupBy("bucket").applyInArrow(
        count_bucket_matches, "doc_id bigint, count bigint"
    )
    return counts.groupBy("doc_id").agg(F.sum("count").alias("shared_keys"))


def _iter_partition_keys(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySpec
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a task's shingle partition keys and their document ids in chunks of bounded size."""
    buffer, n_buffered = [], 0
    for batch in iter_text_slices(batches):
        shingles, sizes = shingle_sets.build_shingle_sets(
            batch["text"], similarity.width
        )
        keys, row_idx = shingle_sets.build_partition_keys(
            shingles, sizes, similarity.percent
        )
        buffer.append((keys, batch["doc_id"].to_numpy()[row_idx]))
        n_buffered += len(keys)
        if n_buffered >= _KEY_BUFFER_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _split_duplicate_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, one id per key, and the id for each occurrence of a duplicate."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    equals_previous = np.zeros(len(keys), bool)
    equals_previous[1:] = keys[1:] == keys[:-1]
    is_duplicate = equals_previous | np.roll(equals_previous, -1)
    return keys[~equals_previous], ids[~equals_previous], ids[is_duplicate]


def _with_shingle_sets(texts: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return a row id and set size per document, with digest, shingles and bitmap for candidates."""

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, sizes = shingle_sets.build_shingle_sets(
                batch["text"], similarity.width
            )
            min_shared = shingle_sets.min_shared_keys(sizes, similarity.percent)
            is_candidate = (batch["shared_keys"].to_numpy() >= min_shared) & (sizes > 0)
            offsets = run_offsets(sizes)
            digests = [None] * len(sizes)
            bitmaps = [None] * len(sizes)
            for row in np.flatnonzero(is_candidate):
                doc_shingles = shingles[offsets[row] : offsets[row + 1]]
                digests[row] = hashlib.blake2b(doc_shingles, digest_size=16).digest()
                bitmaps[row] = shingle_sets.bitmap(doc_shingles)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(
                        shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
                    ),
                    "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, digest binary, "
        "shingles array<bigint>, bitmap array<bigint>"
    )
    return texts.mapInArrow(build_sets, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Filter materialized pairs by the similarity threshold, adding `overlap` and `jaccard`."""
    ids = pairs.selectExpr("explode(array(left_id, right_id)) AS doc_id").distinct()
    paired_sets = LookupTable(ids, ["doc_id"]).join(sets, "left_semi", ["doc_id"])

    def alias_sets(prefix: str) -> DataFrame:
        return paired_sets.toDF(
            f"{prefix}_id", f"{prefix}_shingles", f"{prefix}_bitmap"
        )

    def compute_overlap(
        left: np.ndarray, right: np.ndarray, *bitmaps: np.ndarray
    ) -> int:
        total_size = len(left) + len(right)
        min_length = min(map(len, bitmaps))
        folded_bitmaps = (
            shingle_sets.fold_signature(bitmap, min_length) for bitmap in bitmaps
        )
        upper_bound = shingle_sets.overlap_upper_bound(*folded_bitmaps, total_size)
        may_match = shingle_sets.meets_jaccard_threshold(
            upper_bound, total_size, similarity.percent
        )
        return shingle_sets.exact_overlap(left, right) if may_match else 0

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("left_shingles", "right_shingles", "left_bitmap", "right_bitmap")
        for batch in batches:
            overlaps = np.fromiter(
                map(compute_overlap, *(iter_arrays(batch[n]) for n in names)), np.int64
            )
            total_sizes = sum(
                batch[n].value_lengths().to_numpy().astype(np.int64) for n in names[:2]
            )
            columns = [
                batch["left_id"],
                batch["right_id"],
                overlaps,
                overlaps / (total_sizes - overlaps),
            ]
            scored_pairs = pa.record_batch(
                columns, ["left_id", "right_id", "overlap", "jaccard"]
            )
            yield scored_pairs.filter(
                shingle_sets.meets_jaccard_threshold(
                    overlaps, total_sizes, similarity.percent
                )
            )

    with_left = salted_join(pairs, alias_sets("left"), ["left_id"])
    joined = salted_join(
        with_left,
        alias_sets("right"),
        ["right_id"],
        "inner",
        ["left_id"],
        counted=pairs,
    )
    schema = "left_id bigint, right_id bigint, overlap bigint, jaccard double"
    return joined.mapInArrow(verify_batches, schema)
