"""Task-side helpers for shingle sets and the signatures that bound their overlap.

All bounds assume a Jaccard threshold of `threshold_pct` / 100 and use integer arithmetic only.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.words import (
    WordBatch,
    combine_hashes,
    run_offsets,
    run_indices,
    positions_in_runs,
    window_hashes,
)

_BITS_PER_SHINGLE = 2
# Partitions per allowed differing shingle. The surplus lets a set skip its sparsest partitions.
_PARTS_PER_DIFFERENCE = 1.6
# Similar sets must share one key per this many partitions, which filters out incidental overlap.
_PARTS_PER_SHARED_KEY = 12


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the set sizes."""
    words = WordBatch(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    is_shingle = positions_in_runs(words.counts) < np.repeat(counts, words.counts)
    shingles = window_hashes(words.hashes, words.counts, width)[is_shingle].view(
        np.int64
    )
    offsets = run_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(run_offsets(is_first)[offsets])


def min_similar_size(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the minimum size of a similar set, which is also the minimum overlap."""
    return -(-sizes * threshold_pct // 100)


def meets_jaccard_threshold(
    overlaps: np.ndarray, total_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether each pair meets the threshold, given its overlap and summed set sizes."""
    return 100 * overlaps >= threshold_pct * (total_sizes - overlaps)


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers [2**(b-1), 2**b)."""
    return np.frexp(sizes)[1].astype(np.int64)


def assign_size_bands(
    sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign non-empty sets to size bands, returning parallel arrays of set indices and bands.

    A pair is compared in the band of its smaller set, so each set is replicated to every band
    that could hold a smaller match.
    """
    own_bands = size_band(sizes)
    band_counts = (
        own_bands - size_band(min_similar_size(sizes, threshold_pct)) + 1
    ) * (sizes > 0)
    return run_indices(band_counts), np.repeat(
        own_bands, band_counts
    ) - positions_in_runs(band_counts)


def min_shared_keys(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the minimum number of `build_partition_keys` keys shared with any similar set."""
    lowest_band = size_band(min_similar_size(sizes, threshold_pct))
    return _partition_counts(lowest_band, threshold_pct) // _PARTS_PER_SHARED_KEY + 1


def _partition_counts(bands: np.ndarray, threshold_pct: int) -> np.ndarray:
    return (
        2**bands * (100 - threshold_pct) / threshold_pct * _PARTS_PER_DIFFERENCE
    ).astype(np.int64) + 1


def build_partition_keys(
    shingles: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys, of which similar sets share several, and each key's set index.

    All sets in a band hash their shingles into the same partitions. Two sets that differ in d
    shingles differ in at most d partitions, so they match exactly on k of their d + k largest.
    A key hashes all shingles in a partition, so unrelated texts rarely share one.
    """
    set_indices, bands = assign_size_bands(sizes, threshold_pct)
    set_sizes, band_end = sizes[set_indices], 2**bands
    max_match_size = np.where(
        set_sizes < band_end, set_sizes * 100 // threshold_pct, band_end - 1
    )
    max_diffs = (
        (set_sizes + max_match_size) * (100 - threshold_pct) // (100 + threshold_pct)
    )
    num_parts = _partition_counts(bands, threshold_pct)

    members = shingles[
        np.repeat(run_offsets(sizes)[set_indices], set_sizes)
        + positions_in_runs(set_sizes)
    ]
    part_ids = np.repeat(run_offsets(num_parts)[:-1], set_sizes)
    part_ids += (members & 0x7FFFFFFF) * np.repeat(num_parts, set_sizes) >> 31
    hash_sums = np.zeros(num_parts.sum(), np.uint64)
    np.add.at(hash_sums, part_ids, members.view(np.uint64))
    keys = combine_hashes(
        hash_sums, positions_in_runs(num_parts) * 64 + np.repeat(bands, num_parts)
    )

    part_sizes = np.bincount(part_ids, minlength=len(hash_sums))
    largest_first = np.argsort(
        (run_indices(num_parts) << 32) - part_sizes, kind="stable"
    )
    is_selected = positions_in_runs(num_parts) <= np.repeat(
        max_diffs + num_parts // _PARTS_PER_SHARED_KEY, num_parts
    )
    return (
        keys[largest_first[is_selected]].view(np.int64),
        np.repeat(set_indices, num_parts)[is_selected],
    )


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap signature of power-of-two width, in which each shingle flips one bit."""
    num_bits = max(2 ** (_BITS_PER_SHINGLE * len(shingles)).bit_length(), 64)
    flip_counts = np.bincount(shingles & (num_bits - 1), minlength=num_bits)
    return np.packbits((flip_counts & 1).astype(bool)).view(np.int64)


def fold_signature(signature: np.ndarray, length: int) -> np.ndarray:
    """XOR-fold a signature to `length` 64-bit words, as if it had been built at that width."""
    return np.bitwise_xor.reduce(signature.reshape(-1, length), axis=0)


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on set overlap, given equal-width bitmaps along the last axis.

    Each differing bit implies at least one shingle that is in only one of the two sets.
    """
    hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(
        axis=-1, dtype=np.int64
    )
    return (total_sizes - hamming_distance) // 2


def exact_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
