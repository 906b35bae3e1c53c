"""Byte-level BPE for document DataFrames: encoding, decoding, and incremental re-encoding."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from stationcast.functions.tensors import iter_arrays, slice_batches
from stationcast.llm.documents import doc_id, text_or_empty
from stationcast.llm.prefix_batches import BatchEncoder, build_token_table
from stationcast.llm.prefix_bpe import PrefixEncoder
from stationcast.llm.words import (
    to_list_array,
    run_offsets,
    raw_bytes,
    iter_text_slices,
)
from stationcast.sources.tables import spread

# Pre-tokenization regex: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# Phrases are deduplicated within each chunk of this many bytes before encoding.
_BYTES_AT_ONCE = 2**25
_PHRASE_BYTES_AT_ONCE = 2**21
# Batch encoding runs one batch-wide step per byte; longer pieces are too rare to justify that.
_LONGEST_BATCHED_PIECE = 64
_ROWS_DECODED_AT_ONCE = 256


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token IDs, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load base64 tokens and their ranks from `path` (default: `RANK_FILE` in `TOKENIZER_DIR`)."""
    rank_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    lines = (line.split() for line in rank_path.read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, plus the `decoded` bytes if `round_trip`.

    Special-token strings are treated as ordinary text. Null or empty text produces no tokens.
    Rank ties are broken by applying the leftmost merge. Document IDs may be null or duplicated.
    """
    sc = docs_df.sparkSession.sparkContext
    pattern = vocabulary.pattern
    encoder_arrays_bc = sc.broadcast(tuple(BatchEncoder.of(vocabulary.ranks)))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TextEncoder(BatchEncoder(*encoder_arrays_bc.value), pattern)
        for chunk in iter_text_slices(batches, _BYTES_AT_ONCE):
            for batch, ids in encoder.token_lists(chunk):
                decoded = (
                    {"decoded": _decode_token_ids(ids, encoder.batch.tokens)}
                    if round_trip
                    else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}
                )

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return spread(docs_df.select(doc_id(), text_or_empty())).mapInArrow(
        encode_partition, schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes.

    A null array is treated as empty. A row with a null or unknown token ID decodes to null.
    """
    ranks_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_table = build_token_table(ranks_bc.value)
        for batch in slice_batches(batches, _ROWS_DECODED_AT_ONCE):
            decoded = _decode_token_ids(batch["token_ids"], token_table)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = expr("coalesce(cast(token_ids AS array<int>), array()) AS token_ids")
    return encoded_df.select(doc_id(), ids).mapInArrow(
        decode_partition, "doc_id bigint, decoded binary"
    )


def encode_editable(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize like `encode`, also returning the `text` and `last_tokens` that `reencode` needs."""
    initial_state = {"text": lit(""), "last_tokens": lit(None).cast("array<int>")}
    new_text_df = docs_df.select(doc_id(), text_or_empty().alias("new_text"))
    return reencode(new_text_df.withColumns(initial_state), vocabulary)


def reencode(edited_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally encode each row's `new_text`, reusing the `last_tokens` cached for its `text`.

    Returns `doc_id`, the new `text`, its `token_ids`, its `last_tokens` (one per byte) and
    `n_recomputed`, the number of `last_tokens` entries that could not be reused. An append
    recomputes the added bytes; an edit recomputes from the first changed byte to the end of the
    last changed piece. Null text is treated as empty, and cached `last_tokens` are ignored if the
    array is null or has the wrong length.
    """
    ranks_bc = edited_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def reencode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(ranks_bc.value)
        split = regex.compile(pattern).findall
        for batch in iter_text_slices(batches):
            old, new = (
                [
                    [piece.encode() for piece in split(text)]
                    for text in batch[column].to_pylist()
                ]
                for column in ("old_text", "text")
            )
            cached_tokens = (
                tokens.tolist() for tokens in iter_arrays(batch["last_tokens"])
            )
            results = [
                _reencode_pieces(encoder, *row) for row in zip(old, cached_tokens, new)
            ]
            ids, last_tokens, n_recomputed = zip(*results)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"],
                    "token_ids": pa.array(ids, pa.list_(pa.int32())),
                    "last_tokens": pa.array(last_tokens, pa.list_(pa.int32())),
                    "n_recomputed": pa.array(n_recomputed, pa.int64()),
                }
            )

    input_df = edited_df.select(
        doc_id(),
        text_or_empty().alias("old_text"),
        coalesce("new_text", lit("")).alias("text"),
        expr("coalesce(array_compact(last_tokens), array()) AS last_tokens"),
    )
    schema = (
        "doc_id bigint, text string, token_ids array<int>, last_tokens array<int>, "
        "n_recomputed bigint"
    )
    return input_df.mapInArrow(reencode_partition, schema)


class _TextEncoder:
    """Splits texts into phrases, deduplicates them, and encodes each distinct phrase's pieces."""

    def __init__(self, batch_encoder: BatchEncoder, pattern: str) -> None:
        self.batch = batch_encoder
        self._pattern = regex.compile(pattern)
        self._is_usual = pattern == SPLIT_PATTERN

    def token_lists(
        self, chunk: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield slices of `chunk`, each paired with its rows' token IDs."""
        batches = list(iter_text_slices([chunk]))
        phrase_arrays, batch_offsets = zip(
            *(self._phrases(batch["text"]) for batch in batches)
        )
        # Append "" because Arrow cannot build an empty dictionary when all texts are empty.
        phrases = pa.chunked_array([*phrase_arrays, [""]], pa.large_string())
        phrases = phrases.dictionary_encode().combine_chunks()
        del phrase_arrays
        encoded = self._encode_phrases(phrases.dictionary)
        remaining = phrases.indices
        for batch, offsets in zip(batches, batch_offsets):
            ids = encoded.take(remaining[: offsets[-1]])
            remaining = remaining[offsets[-1] :]
            yield batch, _concat_lists(ids, offsets)

    def _phrases(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable phrases and each text's offset into them."""
        if self._is_usual:
            return _split_at_ascii_boundaries(texts)
        pieces = self._split(texts)
        return pieces.values, pieces.offsets.to_numpy()

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        """Encode phrases in sorted order to group shared prefixes, then restore input order."""
        order = pc.sort_indices(phrases).to_numpy()
        encoded = []
        batch_ids = (
            np.cumsum(pc.binary_length(phrases).to_numpy()[order])
            // _PHRASE_BYTES_AT_ONCE
        )
        for indices in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
            pieces = self._pieces(phrases.take(indices))
            is_short = pc.less_equal(
                pc.binary_length(pieces.values), _LONGEST_BATCHED_PIECE
            )
            ids = _apply_by_mask(
                pieces.values, is_short, self.batch.encode, self._encode_singly
            )
            encoded.append(_concat_lists(ids, pieces.offsets))
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _pieces(self, phrases: pa.Array) -> pa.ListArray:
        def to_singleton_lists(values: pa.Array) -> pa.ListArray:
            return to_list_array(values, np.ones(len(values), int))

        if not self._is_usual:
            return to_singleton_lists(phrases)
        is_word = pc.match_substring_regex(phrases, r"\A ?\pL+\z")
        return _apply_by_mask(phrases, is_word, to_singleton_lists, self._split)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False)
        pieces = [self._pattern.findall(text, concurrent=False) for text in strings]
        return pa.array(pieces, pa.list_(pa.large_string()))

    def _encode_singly(self, pieces: pa.Array) -> pa.ListArray:
        piece_bytes = pieces.cast(pa.large_binary()).to_pylist()
        ids = [
            self._single.token_ids(piece, self._single.last_tokens(piece))
            for piece in piece_bytes
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _single(self) -> PrefixEncoder:
        tokens = enumerate(self.batch.tokens.to_pylist())
        return PrefixEncoder({token: rank for rank, token in tokens if token})


def _split_at_ascii_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the `SPLIT_PATTERN` boundaries detectable from ASCII bytes alone.

    A phrase starts at a space adjacent to a visible character, or at a non-letter after a letter.
    """
    data, offsets = raw_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    phrases = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return phrases, np.searchsorted(bounds, offsets)


def _apply_by_mask(
    values: pa.Array, mask: pa.Array, true_fn: Callable, false_fn: Callable
) -> pa.Array:
    """Apply `true_fn` where `mask` is true and `false_fn` elsewhere, preserving input order."""
    results = [false_fn(values.filter(pc.invert(mask))), true_fn(values.filter(mask))]
    source_indices = np.argsort(mask.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays(results).take(np.argsort(source_indices, kind="stable"))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    return sum(takewhile(bool, (a == b for a, b in zip(first, second))))


def _reencode_pieces(
    encoder: PrefixEncoder, old: list[bytes], cached_tokens: list[int], new: list[bytes]
) -> tuple[list[int], list[int], int]:
    """Return the new pieces' token IDs, their `last_tokens`, and the recomputed entry count."""
    if len(cached_tokens) != sum(map(len, old)):
        old, cached_tokens = [], []
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    length_delta = sum(map(len, new)) - len(cached_tokens)
    ids, last_tokens, n_recomputed = [], [], 0
    for i, piece in enumerate(new):
        start, n_reused = len(last_tokens), 0
        if i >= len(new) - suffix_len:
            start, n_reused = start - length_delta, len(piece)
        elif i <= prefix_len and i < len(old):
            n_reused = (
                _common_prefix_length(old[i], piece) if i == prefix_len else len(piece)
            )
        piece_last_tokens = cached_tokens[start : start + n_reused]
        if n_reused < len(piece):
            piece_last_tokens = encoder.last_tokens(piece, piece_last_tokens)
        ids += encoder.token_ids(piece, piece_last_tokens)
        last_tokens += piece_last_tokens
        n_recomputed += len(piece) - n_reused
    return ids, last_tokens, n_recomputed


def _decode_token_ids(id_lists: pa.ListArray, token_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = token_table.take(
        np.minimum(ids.view(np.uint32), len(token_table) - 1)
    )
    return pc.binary_join(
        to_list_array(token_bytes, id_lists.value_lengths().to_numpy()), b""
    )
