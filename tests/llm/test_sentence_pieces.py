"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlake.llm import sentence_pieces
from leadlake.llm.sentence_pieces import (
    BYTE,
    MARKER,
    NORMAL,
    ChunkTable,
    Piece,
    PieceModel,
)
from leadlake.session import create_local_df
from tests.llm.support import (
    DUPLICATE_ID_DOCS,
    read_documents,
    generate_text,
    make_table_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    MARKER,
    "\n",
    "\t",
    "\0",
    "<s>",
    "<0x41>",
    "a",
    "the",
    "ing",
    "7",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
# UNK, BOS and EOS IDs, byte tokens forming valid and invalid UTF-8, and some whitespace markers.
TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 3, 35, 68, 153, 132, 172, 198, 229, 243, 258, 259, 272, 28705]
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.from_file(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        str(model_file), add_bos=True, add_eos=True
    )


def encode_texts(model: PieceModel, texts: list) -> list[list[int]]:
    cached_chunks = pa.array([b" the", b" a"])
    chunk_table = ChunkTable(cached_chunks, model.segment(cached_chunks))
    return model.encode(pa.array(texts, pa.binary()), chunk_table).to_pylist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS))
def test_encoding_and_decoding_arbitrary_text_match_library(model, library, texts):
    encoded = encode_texts(model, texts)
    assert encoded == [library.encode(text) for text in texts]
    decoded = model.decode(pa.array(encoded, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in encoded]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(TOKEN_IDS | st.integers(0, 31_999), min_size=1)))
def test_decoding_arbitrary_ids_matches_library(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_bpe_merges_leftmost_best_pair_at_any_chunk_length(model, library):
    rng = random.Random(1)
    lengths = [*range(1, 70), 127, 128, 129, 3_000]
    texts = [
        "".join(rng.choices("eh\xe9int\u4e2d\U0001f9ea", k=length))
        for length in lengths
    ]
    texts += [filler * length + "the" for length in lengths for filler in " -a"]
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


def test_encodes_each_invalid_byte_as_one_replacement_character(model, library):
    # Intentionally invalid UTF-8.
    texts = [b"caf\xe9 au lait", b"\xf0\x9f\x98 cut", b"\xed\xa0\x80"]
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


def test_corpus_round_trip_digests_match_library(spark, corpus, library):
    expected = []
    for doc_id, text in read_documents(corpus):
        ids = library.encode(text or "")
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(
                    struct.pack(f"<{len(ids)}I", *ids)
                ).hexdigest(),
                "decoded_sha256": hashlib.sha256(
                    library.decode(ids).encode()
                ).hexdigest(),
            }
        )
    assert_same_rows(
        collect_rows(sentence_pieces.run_tokenizer_round_trip(spark, corpus)), expected
    )


@pytest.mark.parametrize("shared_chunks", [0, 45, 10_000])
def test_preserves_all_rows_regardless_of_chunk_table_size(
    spark, model, library, shared_chunks
):
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", DUPLICATE_ID_DOCS)
    )
    docs_df = docs_df.withColumnsRenamed(
        {"bits": "chunk", "box": "ids", "cut": "token_ids"}
    )
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(docs_df, model, shared_chunks), model
    )
    actual = collect_tuples(decoded_df, "decoded", "token_ids", "n_tokens", "chunk")
    texts = sorted(text or "" for _, text in DUPLICATE_ID_DOCS)
    assert actual == [
        (t, library.encode(t), len(library.encode(t)), "extra") for t in texts
    ]


def test_chunk_table_contains_globally_most_frequent_chunks_without_duplicates(
    spark, model, library
):
    texts = [generate_text(seed, 300, per_line=300) + " the" * 9 for seed in range(20)]
    docs_df = make_table_df(spark, "documents", enumerate(texts)).repartition(4)
    counts = Counter(f" {word}".encode() for text in texts for word in text.split())
    chunk_rows = collect_tuples(
        sentence_pieces.build_chunk_table(docs_df, model, most=500)
    )
    min_count = min(occurrences for _, occurrences, _ in chunk_rows)
    assert 1 < min_count and len(chunk_rows) <= 500
    assert chunk_rows == sorted(
        (chunk, count, library.encode(chunk[1:])[1:-1])
        for chunk, count in counts.items()
        if count >= min_count
    )


def test_invalid_token_id_lists_decode_to_null(spark, model):
    rows = [
        (0, None),
        (1, []),
        (2, [272, None]),
        (3, [32_000]),
        (4, [-1]),
        (5, [1, 272, 2]),
    ]
    decoded_df = sentence_pieces.decode(
        create_local_df(spark, rows, "n int, token_ids array<int>"), model
    )
    assert [text for _, text in collect_tuples(decoded_df, "n", "decoded")] == [
        None,
        "",
        *[None] * 3,
        "the",
    ]


def test_rejects_model_with_cross_word_pieces_or_incomplete_byte_fallback():
    pieces = [Piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    with pytest.raises(ValueError, match="cross"):
        PieceModel([*pieces, Piece(f"of{MARKER}the", -1, NORMAL)], 1, 2, "?")
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(pieces[1:], 1, 2, "?")
