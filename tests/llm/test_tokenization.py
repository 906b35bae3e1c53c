import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import prefix_bpe, queries, tokenization
from stationcast.llm.prefix_batches import BatchEncoder
from stationcast.llm.prefix_bpe import PrefixEncoder
from stationcast.llm.tokenization import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_editable,
    load_vocabulary,
    reencode,
)
from stationcast.llm.words import raw_bytes
from stationcast.sources.tables import create_local_dataframe
from tests.helpers import read_rows, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_tiktoken_encoder(vocabulary: Vocabulary, pattern: str | None = None):
    return tiktoken.Encoding(
        "own",
        pat_str=pattern or vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocab = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return PrefixEncoder(vocab.ranks), make_tiktoken_encoder(vocab, r"(?s).+")


@settings(max_examples=300, deadline=None)
@given(
    st.one_of(st.text(max_size=30), st.text("aetnhs -=.0", max_size=80)),
    st.integers(0, 80),
)
def test_prefix_encoder_matches_tiktoken_and_resumes_from_prefix(
    encoders, text, prefix_length
):
    encoder, reference_encode = encoders
    piece = text.encode()
    table = encoder.last_tokens(piece)
    assert encoder.token_ids(piece, table) == reference_encode(text)
    assert (
        encoder.last_tokens(piece, encoder.last_tokens(piece[:prefix_length])) == table
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    st.lists(st.text("abcé", max_size=14), max_size=30),
)
def test_batch_encoder_matches_prefix_encoder_for_any_merge_order(merged_tokens, texts):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    batch_encoder = BatchEncoder.of(ranks)
    prefix_encoder = PrefixEncoder(ranks)
    texts = texts + sorted(texts)
    pieces = pa.array(texts, pa.string())
    reference_encode = make_tiktoken_encoder(Vocabulary(ranks, r"(?s).+"))
    assert batch_encoder.encode(pieces).to_pylist() == [
        reference_encode(text) for text in texts
    ]
    expected_last_tokens = [
        token for text in texts for token in prefix_encoder.last_tokens(text.encode())
    ]
    assert (
        batch_encoder.last_tokens(*raw_bytes(pieces)).tolist() == expected_last_tokens
    )


def test_encodes_multilingual_text_and_long_pieces_across_batches(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = load_vocabulary(path)
    rng = random.Random(0)
    alphabets = [
        "的一是不了，",
        "приветЯ .",
        "aZ@[`{'sre\x00\x7f\t ",
        "e\u0301😀٣ 7",
        "=-",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in range(90)
    ]
    monkeypatch.setattr(tokenization, "_PHRASE_BYTES_AT_ONCE", 4000)
    encoded = encode(make_documents_df(spark, enumerate(texts)), vocabulary)
    assert collect_sorted_rows(encoded) == [
        *enumerate(map(make_tiktoken_encoder(vocabulary), texts))
    ]


def test_cache_eviction_does_not_change_encoding(vocabulary, monkeypatch):
    piece = generate_text(0, 200).encode()
    expected = PrefixEncoder(vocabulary.ranks).last_tokens(piece)
    monkeypatch.setattr(prefix_bpe, "_MOST_VERDICTS", 5)
    assert PrefixEncoder(vocabulary.ranks).last_tokens(piece) == expected


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary):
    edge_cases = [
        "<|endoftext|> it's I'LL  two   spaces \n\n 12.5\u0085x\x1f y  ",
        "=" * 1001,
    ]
    rng = random.Random(0)
    characters = "   \n\u00a0as'.7é"
    edge_cases += [
        "".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(3000)
    ]
    rows = [*make_edge_case_rows(0), *enumerate(edge_cases, 50)]
    encoded = encode(make_documents_df(spark, rows), vocabulary)
    reference_encode = make_tiktoken_encoder(vocabulary)
    actual = Counter((row.doc_id, *row.token_ids) for row in encoded.collect())
    assert actual == Counter(
        (doc_id, *reference_encode(text or "")) for doc_id, text in rows
    )
    decoded = Counter(
        (row[0], bytes(row[1])) for row in decode(encoded, vocabulary).collect()
    )
    assert decoded == Counter((doc_id, (text or "").encode()) for doc_id, text in rows)


@pytest.mark.parametrize("texts", [[None, ""], ["a"], ["one two  three", ""]])
@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S*\s+|\S+"])
def test_encode_handles_small_batches_and_custom_split_patterns(
    spark, vocabulary, texts, pattern
):
    encoded = encode(
        make_documents_df(spark, enumerate(texts), 1),
        Vocabulary(vocabulary.ranks, pattern),
        True,
    )
    reference_encode = make_tiktoken_encoder(vocabulary, pattern)
    filled_rows = enumerate(text or "" for text in texts)
    assert collect_sorted_rows(encoded) == [
        (doc_id, reference_encode(text), text.encode()) for doc_id, text in filled_rows
    ]


def test_unknown_tokens_decode_to_null(spark, vocabulary):
    rows = [(0, None), (1, [64, None]), (2, [-5]), (3, [10**6]), (4, [64])]
    encoded = create_local_dataframe(spark, rows, "doc_id bigint, token_ids array<int>")
    assert collect_sorted_rows(decode(encoded, vocabulary)) == [
        *enumerate([b"", None, None, None, b"a"])
    ]


def test_reencode_matches_full_encoding_and_recomputes_only_near_edit(
    spark, vocabulary
):
    rng = random.Random(0)
    text = generate_text(0, 300) + "  it's\n\né😀 unbelievab"
    edits = [text + "le", text, "", None]
    for _ in range(200):
        start = rng.choice([rng.randrange(len(text)), len(text) - rng.randrange(25)])
        inserted = rng.choice(["", " ", "x", "'ll 7", "\n", "é"])
        edits.append(text[:start] + inserted + text[start + rng.randrange(4) :])
    original_df = encode_editable(
        make_documents_df(spark, [(n, text) for n in range(len(edits))]), vocabulary
    )
    edits_df = create_local_dataframe(
        spark, enumerate(edits), "doc_id bigint, new_text string"
    )
    actual = collect_by_id(reencode(original_df.join(edits_df, "doc_id"), vocabulary))
    expected = collect_by_id(
        encode_editable(make_documents_df(spark, enumerate(edits)), vocabulary)
    )
    reference_encode = make_tiktoken_encoder(vocabulary)
    for doc_id, edit in enumerate(edits):
        assert actual[doc_id].token_ids == reference_encode(edit or "")
        assert actual[doc_id].last_tokens == expected[doc_id].last_tokens
        assert actual[doc_id].n_recomputed < 30
    assert [actual[doc_id].n_recomputed for doc_id in range(4)] == [2, 0, 0, 0]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_query_digests_match_tiktoken_output(spark, sample_dir, vocabulary):
    actual = collect_by_id(queries.token_digests(spark, sample_dir))
    reference_encode = make_tiktoken_encoder(vocabulary)
    for doc in read_rows(sample_dir, "documents"):
        text = doc["text"] or ""
        token_ids = reference_encode(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, token_ids)), text)
        ]
        assert actual[doc["doc_id"]][1:] == (len(token_ids), *digests)
