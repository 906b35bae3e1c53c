import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stationcast.llm.words import WordBatch, iter_text_slices, window_hashes
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("ab\x00é \n\x0b\x1c ", max_size=60), min_size=1, max_size=6)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    words = WordBatch(pa.array(texts))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one([word for text in texts for word in words_of(text)], words.hashes)


@given(TEXTS, st.integers(1, 5))
def test_windows_do_not_cross_document_boundaries(texts, window_size):
    words = WordBatch(pa.array(texts))
    windows = [
        tuple(w[i : i + window_size])
        for w in map(words_of, texts)
        for i in range(len(w))
    ]
    assert_one_to_one(windows, window_hashes(words.hashes, words.counts, window_size))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert_one_to_one(variants, WordBatch(pa.array(variants)).hashes)


def test_slicing_preserves_rows_and_order():
    texts = ["", "x" * 3_000_000, *(["y"] * 3000), ""]
    slices = list(iter_text_slices([pa.record_batch({"text": texts})]))
    assert len(slices) > 2
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
