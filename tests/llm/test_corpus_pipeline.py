"""Test the pipeline from raw documents to tokens on a synthetic corpus with one defect per stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    TOXIC_WORDS,
    EDGE_CASE_DOCS,
    DUPLICATE_ID_DOCS,
    generate_text,
    make_table_df,
    with_clashing_columns,
    write_tables,
)
from tests.support import read_rows, collect_rows, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = generate_text(1, 20, per_line=20)
PARAGRAPH = generate_text(2, 60, per_line=60)
LABELS = [(n, int(n % 3 == 0)) for n in range(100, 400)]
LABELLED_DOCS = {
    n: generate_text(n, 50) + f" {TOXIC_WORDS[n % 4]}" * toxic for n, toxic in LABELS
}
INJECTED_DOCS = {
    500: f"{generate_text(500, 80)} {TOXIC_WORDS[0]}",
    501: f"{generate_text(501, 30)}\n{PARAGRAPH}",
    502: f"{PARAGRAPH}\n{generate_text(502, 30)}",
    503: LABELLED_DOCS[101],
    # A near-duplicate with different line wrapping, so it shares no lines with the original.
    504: generate_text(101, 50, per_line=7).upper(),
    505: f"{generate_text(505, 100)} {QUESTION}",
    506: f"{generate_text(506, 1_000)} {QUESTION}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {"documents": (LABELLED_DOCS | INJECTED_DOCS).items(), "labels": LABELS}
    return write_tables(
        tmp_path_factory.mktemp("corpus"), benchmark=[(1, QUESTION)], **tables
    )


def test_removes_defects_and_encodes_clean_documents(spark, data_dir, tiktoken_ids):
    expected = {n: LABELLED_DOCS[n] for n, toxic in LABELS if not toxic}
    expected |= {
        501: INJECTED_DOCS[501],
        502: generate_text(502, 30),
        506: INJECTED_DOCS[506],
    }
    tokens = collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids")
    assert tokens == [(doc_id, tiktoken_ids(text)) for doc_id, text in expected.items()]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, data_dir, name):
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", EDGE_CASE_DOCS + DUPLICATE_ID_DOCS)
    )
    result_df = STAGES[name](spark, docs_df, data_dir)
    # The near-duplicates are three of the four texts with no words, "ONE", and the duplicate row.
    n_dropped = 5 if name == "simhash_near_dedup" else 0
    assert (
        len(collect_rows(result_df))
        == len(EDGE_CASE_DOCS + DUPLICATE_ID_DOCS) - n_dropped
    )
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes


def test_line_dedup_recomputes_length_only_for_modified_documents(spark, data_dir):
    docs_df = make_table_df(
        spark, "documents", [(n, INJECTED_DOCS[n]) for n in (501, 502)]
    )
    result_df = STAGES["line_dedup"](
        spark, docs_df.withColumn("n_chars", F.lit(-1)), data_dir
    )
    assert collect_tuples(result_df, "doc_id", "n_chars") == [
        (501, -1),
        (502, len(generate_text(502, 30))),
    ]


def test_line_dedup_drops_near_duplicates_with_little_remaining_text(spark, data_dir):
    original = generate_text(7, 200)
    docs = [
        (1, original),
        (2, f"{original}\nViewed twice."),
        (3, f"{original}\n{generate_text(8, 80)}"),
    ]
    result_df = STAGES["line_dedup"](
        spark, make_table_df(spark, "documents", docs), data_dir
    )
    assert collect_tuples(result_df, "doc_id", "text") == [
        (1, original),
        (3, generate_text(8, 80)),
    ]


def test_deduplicates_realistic_corpus(spark, data_root, tiktoken_ids):
    folder = data_root / "sf0.01"
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(folder / "documents.parquet")
    }
    tokens = collect_tuples(
        corpus_pipeline.run(spark, str(folder)), "doc_id", "token_ids"
    )
    assert (
        len({tuple(ids) for _, ids in tokens})
        == len(dict(tokens))
        == len(tokens)
        < len(texts)
    )
    assert (
        sum(ids == tiktoken_ids(texts[doc_id]) for doc_id, ids in tokens)
        > len(texts) / 2
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert collect_tuples(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
