"""Tests for content-defined chunking and deduplication against a single-pass Python reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from leadlake.llm import line_dedup
from leadlake.llm.line_dedup import Chunker
from tests.llm.support import (
    DUPLICATE_ID_DOCS,
    read_documents,
    generate_text,
    make_table_df,
    with_clashing_columns,
)
from tests.support import collect_tuples

PASSAGE = generate_text(1, 600)


def expected_dedup_results(
    docs: list[tuple], chunker: Chunker = Chunker()
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = (
            [] if text is None else text.encode().split(b"\n")
        ), set()
        for first, last in sorted({*chunker.spans(lines), *chunker.fringes(lines)}):
            content = b"\n".join(lines[first : last + 1])
            if content in seen and len(content) >= chunker.min_bytes:
                removed_indices.update(range(first, last + 1))
            seen.add(content)
        deduped_text = b"\n".join(
            line for idx, line in enumerate(lines) if idx not in removed_indices
        ).decode()
        results.append(
            (doc_id, text and deduped_text, len(lines), len(removed_indices))
        )
    return results


def remove(spark, docs: list[tuple], chunker: Chunker = Chunker()) -> list[tuple]:
    docs_df = with_clashing_columns(make_table_df(spark, "documents", docs))
    deduped_df = line_dedup.remove_repeated_chunks(docs_df, chunker)
    return collect_tuples(
        deduped_df.select("row.doc_id", "text", "n_lines", "n_lines_removed")
    )


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(window=3, spacing=4)])
def test_prepending_lines_preserves_later_chunk_boundaries(chunker):
    def get_chunk_digests(text: str) -> list[int]:
        return [
            digest
            for *_, is_fringe, digest in chunker.chunks(text.encode())
            if not is_fringe
        ]

    original = get_chunk_digests(PASSAGE)
    assert len(original) > 5
    for n_lines in range(1, 8):
        shifted = get_chunk_digests(f"{generate_text(2, 10 * n_lines)}\n{PASSAGE}")
        assert shifted[1 - len(original) :] == original[1:]


def test_keeps_first_occurrence_of_passage_and_all_unique_lines(spark):
    unique_texts = {
        n: (generate_text(100 + n, 10 * (1 + n % 5)), generate_text(300 + n, 30))
        for n in range(60)
    }
    docs = [
        (n, f"{head}\n{PASSAGE}\n{tail}") for n, (head, tail) in unique_texts.items()
    ]
    first_row, *later_rows = remove(spark, docs)
    assert first_row[:2] == docs[0]
    for doc_id, text, _, n_removed in later_rows:
        assert text.startswith(unique_texts[doc_id][0]) and text.endswith(
            unique_texts[doc_id][1]
        )
        assert n_removed == 60


def test_fully_removes_duplicate_passage_over_fifty_words_regardless_of_wrapping(spark):
    layouts = [
        (n_words, per_line)
        for n_words in (51, 64, 130)
        for per_line in (1, 3, 10, 26, 49)
    ]
    docs, expected = [], []
    for seed, (n_words, per_line) in enumerate(layouts * 2):
        passage = generate_text(seed, n_words, per_line)
        if seed >= len(layouts):
            passage = passage.replace("\n", "\n\n")
        for copy_idx in range(3):
            head = generate_text(1_000 + len(docs), 5 + 10 * copy_idx)
            tail = generate_text(2_000 + len(docs), 25)
            docs.append((len(docs), f"{head}\n{passage}\n{tail}"))
            expected.append(f"{head}\n{tail}" if copy_idx else docs[-1][1])
    assert [text for _, text, *_ in remove(spark, docs)] == expected


def test_removes_short_duplicate_block_at_start_middle_and_end(spark):
    # Synthetic footers.
    blocks = [
        "Thanks for reading our pages\nFollow us for more news",
        "Share this story\n\nSign up for the letter\nBack to the top",
        "Home\nAbout\nContact\nPrivacy\nTerms\nCareers\nHelp",
    ]
    docs, expected = [], []
    for block in blocks:
        for copy_idx in range(12):
            unique_lines = generate_text(100 + len(docs), 30).split("\n")
            insert_idx = (copy_idx + 1) % 4
            docs.append(
                (
                    len(docs),
                    "\n".join(
                        [*unique_lines[:insert_idx], block, *unique_lines[insert_idx:]]
                    ),
                )
            )
            expected.append("\n".join(unique_lines) if copy_idx else docs[-1][1])
    assert [text for _, text, *_ in remove(spark, docs)] == expected


def test_removes_exactly_the_duplicate_spans_of_at_least_two_lines_and_forty_bytes(
    spark,
):
    rng = random.Random(11)
    line_pool = ["", "}", "a" * 8, "b" * 19, "c" * 19, "d" * 20, "e" * 45]
    docs = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 12))))
        for n in range(150)
    ]
    seen, expected = set(), []
    for _, text in docs:
        lines, removed_indices = text.split("\n"), set()
        for first, last in combinations(
            [idx for idx, line in enumerate(lines) if line], 2
        ):
            span_text = "\n".join(lines[first : last + 1])
            if span_text in seen and len(span_text) >= 40:
                removed_indices.update(range(first, last + 1))
            seen.add(span_text)
        expected.append(
            "\n".join(
                line for idx, line in enumerate(lines) if idx not in removed_indices
            )
        )
    assert [text for _, text, *_ in remove(spark, docs)] == expected


def test_fully_removes_long_duplicate_passage_of_single_word_lines(spark):
    text = generate_text(7, 20_000, per_line=1)
    actual = remove(spark, [(1, text), (2, f"top\n{text}\nbottom")])
    assert actual == [(1, text, 20_000, 0), (2, "top\nbottom", 20_002, 20_000)]


def test_deduplicates_passage_shared_by_all_documents_with_sliced_joins(
    spark, sliced_joins
):
    docs = [
        (n, f"{generate_text(100 + n, 15)}\n{PASSAGE}\n{generate_text(300 + n, 15)}")
        for n in range(30)
    ]
    assert remove(spark, docs) == expected_dedup_results(docs)


def test_removes_single_duplicate_line_only_if_paragraph_length(spark):
    line = generate_text(1, 50, per_line=50)
    paragraph = generate_text(2, 51, per_line=51)
    docs = [(n, f"a{n}\n{line}\nb{n}\n{paragraph}\nc{n}") for n in (1, 2)]
    docs += [(n, "}\n}") for n in (3, 4)]
    texts = [text for _, text, *_ in remove(spark, docs)]
    assert texts == [docs[0][1], f"a2\n{line}\nb2\nc2", "}\n}", "}\n}"]


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    rng = random.Random(5)
    lines = ["", " ", *generate_text(3, 60).split("\n")]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(20)))) for n in range(120)]
    expected = expected_dedup_results(docs)
    assert sum(n_removed for *_, n_removed in expected) > 100
    assert remove(spark, docs, Chunker(hash_bits=2)) == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = DUPLICATE_ID_DOCS[0][1]
    actual = remove(spark, [*DUPLICATE_ID_DOCS, (None, text)])
    assert len(actual) == 6 and actual.count((50, text, 4, 0)) == 2
    assert actual[:2] == [(None, None, 0, 0), (None, "", 4, 4)]


def test_corpus_deduplication_matches_reference(spark, corpus):
    actual = collect_tuples(line_dedup.deduplicated_lines(spark, corpus))
    assert actual == expected_dedup_results(read_documents(corpus))
