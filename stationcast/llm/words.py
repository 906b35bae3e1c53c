"""Vectorized word splitting and 64-bit hashing, applied to slices of texts within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each row counts as at least this many bytes, which also bounds the number of rows per slice.
_MIN_ROW_BYTES = 2**10
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `slice_bytes` bytes of `text` each. Rows are never split."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), _MIN_ROW_BYTES
        )
        slice_ids = run_offsets(row_sizes)[:-1] // slice_bytes
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
    # The Python worker is reused by other tasks, which do not need Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, plus the end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. Empty runs sum to 0."""
    return np.diff(run_offsets(values)[run_offsets(counts)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer salt to produce a new hash."""
    return splitmix64(hashes + salts.astype(np.uint64) * _GOLDEN_RATIO)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with a space after each text, and the text offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    delimited = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    offsets = run_offsets(pc.binary_length(delimited).to_numpy())
    return np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1]), offsets


class WordBatch:
    """The whitespace-separated words of a batch of texts, stored as flat arrays.

    `counts` holds the number of words per text, `starts` and `ends` hold each word's byte offsets
    in `data`, and `hashes` holds a hash of each word's bytes.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = space_delimited_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_offsets))
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return combine_hashes(splitmix64(chunks), bytes_left)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = 8 * (positions_in_runs(extra_chunks) + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word, truncated at the end of its text."""
    words_left = np.repeat(counts, counts) - positions_in_runs(counts)
    windows = hashes.copy()
    for step in range(1, width):
        windows *= _GOLDEN_RATIO
        windows ^= windows >> np.uint64(32)
        windows[:-step] += hashes[step:] * (words_left[:-step] > step)
    return splitmix64(windows)
