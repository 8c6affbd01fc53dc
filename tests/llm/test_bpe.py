"""Test that byte-pair encoding matches tiktoken and decodes back to the original bytes."""

from __future__ import annotations

import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadlake.llm import bpe
from leadlake.session import create_local_df
from tests.llm.support import (
    DUPLICATE_ID_DOCS,
    read_documents,
    make_table_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "'",
    "a",
    "the",
    "7",
    "!",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def tokenizer(rank_file) -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(rank_file)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, tiktoken_ids, texts
):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_leftmost_best_pair_at_every_bucket_width(tokenizer, tiktoken_ids):
    rng = random.Random(1)
    lengths = [*range(1, 2 * max(bpe.BUCKET_WIDTHS)), 5_000]
    alphabets = ("a", "ab", "etaoin", "-=", "01", "\xe9e")
    texts = [
        "".join(rng.choices(letters, k=n)) for n in lengths for letters in alphabets
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


def test_splits_all_letters_numbers_and_whitespace_like_tiktoken(
    tokenizer, tiktoken_ids
):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    text = "".join(f"{c}'s " for c in regex.findall(r"[\p{L}\p{N}\s]", all_chars))
    assert tokenizer.encode(pa.array([text]))[0].as_py() == tiktoken_ids(text)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_preserves_all_rows_and_columns(spark, tokenizer, tiktoken_ids):
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", DUPLICATE_ID_DOCS)
    )
    expected = collect_rows(docs_df)
    for row in expected:
        ids = tiktoken_ids(row["text"])
        row |= {
            "token_ids": ids,
            "n_tokens": len(ids),
            "decoded": (row["text"] or "").encode(),
        }
    encoded_df = bpe.encode(docs_df.withColumn("token_ids", F.lit("stale")), tokenizer)
    assert collect_rows(bpe.decode(encoded_df, tokenizer)) == expected


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer, tiktoken_ids):
    # The corrupted text is synthetic.
    docs_df = spark.range(1).select(
        F.lit(b"caf\xe9 au lait").cast("string").alias("text")
    )
    ((ids,),) = collect_tuples(bpe.encode(docs_df, tokenizer).select("token_ids"))
    assert ids == tiktoken_ids("caf\N{REPLACEMENT CHARACTER} au lait")


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [[], [64], None, [64, None], [-1], [50_256]]
    tokens_df = create_local_df(
        spark, enumerate(id_lists), "n int, token_ids array<int>"
    )
    decoded = [row["decoded"] for row in collect_rows(bpe.decode(tokens_df, tokenizer))]
    assert decoded == [b"", b"a", None, None, None, None]


def test_corpus_round_trip_matches_expected_checksums(spark, corpus, tiktoken_ids):
    def build_expected_row(doc_id: int, text: str | None) -> dict:
        ids = tiktoken_ids(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
        }

    actual = collect_rows(bpe.bpe_round_trip(spark, corpus))
    assert_same_rows(
        actual, [build_expected_row(*doc) for doc in read_documents(corpus)]
    )


def test_round_trip_encodes_once_without_shuffle(spark, data_root, capsys):
    bpe.bpe_round_trip(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.count("(text#") == 1 and "Exchange" not in plan
