"""Candidate pair generation using size-banded tiles and bitmap signatures.

Uses prefix filtering: when all sets sort their shingles in the same order, rarest first, similar
sets must share a shingle in their prefixes. Each size band is split into one tile per prefix
shingle, so no set is compared with its whole band. Large tiles are split further into cells of
bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    struct,
)

from stationcast.functions.tensors import slice_batches
from stationcast.llm import shingle_sets
from stationcast.llm.totals import sum_over_tasks
from stationcast.llm.words import run_offsets, run_indices, positions_in_runs
from stationcast.operators.lookup import salted_join
from stationcast.storage.scratch import Materializer

# A cell compares two blocks of about this many sets.
SETS_PER_BLOCK = 128
# Tiles with fewer sets than this are cheaper to compare pairwise than through a hub.
_MIN_HUB_TILE_SIZE = 8
_TILE_KEYS = ["shingle", "band"]
_NUM_COUNTERS = 2**21
_SETS_PER_SLICE = 256
_BITMAP_WORDS_PER_CHUNK = 2**21


def build_tile_entries(
    sets: DataFrame, threshold_pct: int, materialize: Materializer
) -> DataFrame:
    """Return one row per set for each tile in which it may have a match.

    `rest` is the length of the set's suffix starting at the tile's shingle, which bounds its
    overlap with any set whose first shared tile is this one. `crowd` is the number of sets in the
    tile, and `hub` is the set with the fewest shingles before the tile's shingle.
    """
    frequency_levels = sets.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(sets)
    )

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SETS_PER_SLICE):
            shingles = batch["shingles"].flatten().to_numpy()
            sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
            sort_key = (
                run_indices(sizes) << 8
                | frequency_levels.value[shingles & (_NUM_COUNTERS - 1)]
            )
            sorted_shingles = shingles[
                np.argsort(sort_key.astype(np.uint16), kind="stable")
            ]
            set_idx, bands = shingle_sets.assign_size_bands(sizes, threshold_pct)
            prefix_lengths = (
                sizes - shingle_sets.min_similar_size(sizes, threshold_pct) + 1
            )[set_idx]
            row_idx = np.repeat(set_idx, prefix_lengths)
            band = np.repeat(bands, prefix_lengths)
            position = positions_in_runs(prefix_lengths)
            yield pa.record_batch(
                {
                    "shingle": sorted_shingles[run_offsets(sizes)[row_idx] + position],
                    "band": band,
                    "doc_id": batch["doc_id"].to_numpy()[row_idx],
                    "size": sizes[row_idx],
                    "rest": sizes[row_idx] - position,
                }
            )

    def build_positional_filter(other_size: str) -> str:
        return f"100 * rest >= {threshold_pct} * (size + {other_size} - rest)"

    schema = "shingle bigint, band bigint, doc_id bigint, size bigint, rest bigint"
    entries = materialize(
        sets.select("doc_id", "shingles").mapInArrow(explode_prefixes, schema)
    )
    can_be_smaller = (
        f"size < shiftleft(1L, int(band)) AND {build_positional_filter('size')}"
    )
    tiles = entries.groupBy(*_TILE_KEYS).agg(
        count("*").alias("crowd"),
        expr(f"min(size) FILTER (WHERE {can_be_smaller})").alias("smallest"),
        expr("min(struct(size - rest, doc_id)).doc_id").alias("hub"),
    )
    candidate_tiles = tiles.filter("crowd > 1 AND smallest IS NOT NULL")
    return (
        salted_join(entries, candidate_tiles, _TILE_KEYS)
        .filter(build_positional_filter("smallest"))
        .drop("smallest")
    )


def find_hub_pairs(entries: DataFrame) -> DataFrame:
    """Return at most one pair per set: the hub of its largest tile (`left_id`) and the set."""
    largest_tile_hub = expr("min(struct(-crowd, hub)).hub").alias("left_id")
    large_tile_entries = entries.filter(col("crowd") >= _MIN_HUB_TILE_SIZE)
    pairs = large_tile_entries.groupBy(col("doc_id").alias("right_id")).agg(
        largest_tile_hub
    )
    return pairs.filter("left_id != right_id")


def find_candidate_pairs(
    entries: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    materialize: Materializer,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Return all candidate pairs `left_id` < `right_id` that pass the bitmap filter.

    `hubs` optionally maps each `doc_id` to a `hub` it is known to be similar to. A hub and its sets
    form a cluster (the `clan` column), and pairs within a cluster are skipped.
    """
    entries = entries.select(*_TILE_KEYS, "doc_id", "size", "rest")
    if hubs is None:
        entries = entries.withColumn("clan", col("doc_id"))
    else:
        cluster_id = coalesce("hub", "doc_id")
        entries = (
            entries.join(hubs, "doc_id", "left")
            .withColumn("clan", cluster_id)
            .drop("hub")
        )
    prefix_window = Window.partitionBy("doc_id", "band").orderBy(desc("rest"))
    entries = materialize(
        entries.withColumn("previous", lag("shingle").over(prefix_window))
    )

    member_struct = struct(
        "doc_id", "size", "rest", "previous", "clan", "block", "bitmap"
    )
    cells = (
        _assign_blocks(entries)
        .join(sets.select("doc_id", "bitmap"), "doc_id")
        .withColumn("facing", expr("explode(sequence(0L, blocks_faced - 1))"))
        .groupBy(*_TILE_KEYS, expr("sort_array(array(block, facing))").alias("blocks"))
        .agg(collect_list(member_struct).alias("members"))
        .filter("size(members) > 1")
        .selectExpr("band", "blocks[0] = blocks[1] AS diagonal", "members")
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SETS_PER_SLICE):
            pairs = np.sort(
                np.concatenate(list(_iter_cell_pairs(batch, threshold_pct)), axis=1),
                axis=0,
            )
            yield pa.record_batch({"left_id": pairs[0], "right_id": pairs[1]})

    return cells.mapInArrow(
        generate_pairs, "left_id bigint, right_id bigint"
    ).distinct()


def _estimate_frequency_levels(sets: DataFrame) -> np.ndarray:
    """Count shingles in hashed counters and quantise the counts into increasing frequency levels.

    Any shingle order gives the same similar pairs, but ordering by frequency keeps boilerplate and
    common phrases out of the tiles.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_NUM_COUNTERS)
        for batch in batches:
            np.add.at(
                counts,
                batch["shingles"].flatten().to_numpy() & (_NUM_COUNTERS - 1),
                1.0,
            )
        return counts

    counts = sum_over_tasks(sets.select("shingles"), count_shingles, _NUM_COUNTERS)
    bin_edges = np.union1d(
        np.quantile(counts, np.linspace(0, 1, 128)), 2.0 ** np.arange(64)
    )
    return np.searchsorted(bin_edges, counts).astype(np.uint8)


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Return entries from tiles that can yield new pairs, adding `block` and `blocks_faced`.

    A tile's largest cluster gets the last blocks, which are compared only with the other clusters'
    blocks. A tile is skipped if it has a single cluster, or if all its sets share the same
    previous tile.
    """
    cluster_stats = entries.groupBy(*_TILE_KEYS, "clan").agg(
        count("*").alias("sets"),
        expr("count_if(previous IS NULL)").alias("newcomers"),
        F.min("previous").alias("lowest"),
        F.max("previous").alias("highest"),
    )
    tiles = cluster_stats.groupBy(*_TILE_KEYS).agg(
        expr("max(struct(sets, clan)).clan").alias("main_clan"),
        expr(f"ceil(max(sets) / {SETS_PER_BLOCK})").alias("main_blocks"),
        expr(f"ceil((sum(sets) - max(sets)) / {SETS_PER_BLOCK})").alias("other_blocks"),
        expr("sum(newcomers) = 0 AND min(lowest) = max(highest)").alias("met_before"),
    )
    candidate_tiles = tiles.filter("other_blocks > 0 AND NOT met_before")
    return salted_join(entries, candidate_tiles, _TILE_KEYS).selectExpr(
        *entries.columns,
        """if(clan = main_clan,
              other_blocks + pmod(xxhash64(doc_id), main_blocks),
              pmod(xxhash64(doc_id), other_blocks)) AS block""",
        "other_blocks + if(clan = main_clan, 0, main_blocks) AS blocks_faced",
    )


def _iter_cell_pairs(cells: pa.RecordBatch, threshold_pct: int) -> Iterator[np.ndarray]:
    """Yield a (2, n) id array per cell of the pairs first seen there that pass the bitmap filter."""
    members = cells["members"].flatten()
    ids, size, suffix_length, cluster, block = (
        members.field(name).to_numpy()
        for name in ("doc_id", "size", "rest", "clan", "block")
    )
    prev_shingle = members.field("previous").fill_null(0).to_numpy()
    is_first_tile = members.field("previous").is_null().to_numpy(zero_copy_only=False)
    bitmap_words = members.field("bitmap").flatten().to_numpy()
    bitmap_lengths = members.field("bitmap").value_lengths().to_numpy()
    bitmap_offsets = run_offsets(bitmap_lengths)
    cell_sizes = cells["members"].value_lengths().to_numpy()
    in_primary_band = shingle_sets.size_band(size) == np.repeat(
        cells["band"].to_numpy(), cell_sizes
    )

    for is_diagonal, (start, end) in zip(
        cells["diagonal"].to_pylist(), pairwise(run_offsets(cell_sizes))
    ):
        order = np.arange(start, end) if is_diagonal else block[start:end]
        a, b = (indices + start for indices in np.nonzero(order[:, None] < order))
        mask = shingle_sets.meets_jaccard_threshold(
            np.minimum(suffix_length[a], suffix_length[b]),
            size[a] + size[b],
            threshold_pct,
        )
        mask &= (cluster[a] != cluster[b]) & (in_primary_band[a] | in_primary_band[b])
        mask &= (
            is_first_tile[a] | is_first_tile[b] | (prev_shingle[a] != prev_shingle[b])
        )
        a, b = a[mask], b[mask]
        if len(a):
            min_length, total_sizes = bitmap_lengths[start:end].min(), size[a] + size[b]
            spans = pairwise(bitmap_offsets[start : end + 1])
            bitmaps = np.stack(
                [
                    shingle_sets.fold_signature(bitmap_words[i:j], min_length)
                    for i, j in spans
                ]
            )
            n_chunks = 1 + len(a) * int(min_length) // _BITMAP_WORDS_PER_CHUNK
            upper_bounds = [
                shingle_sets.overlap_upper_bound(
                    bitmaps[left - start], bitmaps[right - start], sizes
                )
                for left, right, sizes in np.array_split(
                    np.stack([a, b, total_sizes]), n_chunks, axis=1
                )
            ]
            may_match = shingle_sets.meets_jaccard_threshold(
                np.concatenate(upper_bounds), total_sizes, threshold_pct
            )
            a, b = a[may_match], b[may_match]
        yield np.stack([ids[a], ids[b]])
