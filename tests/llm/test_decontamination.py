"""Test the positional index against brute force, and benchmark overlap against reference SQL."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from leadlake.llm import decontamination
from leadlake.session import stage
from tests.llm.support import (
    EDGE_CASE_DOCS,
    DUPLICATE_ID_DOCS,
    generate_text,
    make_table_df,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_rows, run_sql, collect_tuples

_RANDOM = random.Random(3)
# Use a tiny vocabulary so that phrase matches and near misses are frequent.
DOCS, ITEMS = (
    [
        (n, " ".join(_RANDOM.choices("aaabbcD", k=_RANDOM.randrange(word_limit))))
        for n in range(count)
    ]
    for count, word_limit in ((80, 30), (12, 8))
)


def occurrences(window_words: int, slop: int) -> list[tuple]:
    matches = []
    for item_id, item_text in ITEMS:
        item_words = tokenize_words(item_text)
        starts = range(max(len(item_words) - window_words + 1, 1) if item_words else 0)
        for window in {tuple(item_words[i : i + window_words]) for i in starts}:
            for doc_id, text in DOCS:
                words = tokenize_words(text)
                for first in (i for i, word in enumerate(words) if word == window[0]):
                    candidates = iter(
                        enumerate(words[first : first + len(window) + slop], first)
                    )
                    positions = [
                        next((i for i, w in candidates if w == word), None)
                        for word in window
                    ]
                    if (last := positions[-1]) is not None:
                        matches.append(
                            (doc_id, item_id, first, last, last - first < len(window))
                        )
    return sorted(matches)


@pytest.fixture(scope="module")
def index(spark):
    docs_df = make_table_df(spark, "documents", DOCS)
    return stage(decontamination.build_index(docs_df, segment_bytes=150)).rows


@pytest.mark.parametrize(
    ("slop", "shard_bytes"), [(0, 1_000), (0, 40), (1, 1_000), (3, 1_000)]
)
def test_phrase_and_proximity_search_match_brute_force(spark, index, slop, shard_bytes):
    benchmark_df = make_table_df(spark, "benchmark", ITEMS)
    result_df = decontamination.search(index, benchmark_df, 4, slop, shard_bytes)
    columns = ("doc_id", "item_id", "first_word", "last_word", "exact")
    assert collect_tuples(result_df, *columns) == occurrences(4, slop) != []


def test_index_covers_all_words_with_bounded_posting_lists(index):
    segments = map(decontamination.posting_lists, index.toArrow().to_struct_array())
    posting_lists = [positions for _, postings in segments for positions in postings]
    assert sum(map(len, posting_lists)) == sum(
        len(tokenize_words(text)) for _, text in DOCS
    )
    assert max(map(len, posting_lists)) < 100


def test_search_does_not_shuffle_postings(spark, index, capsys):
    decontamination.search(index, make_table_df(spark, "benchmark", ITEMS), 4).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_benchmark_overlap_matches_sql(spark, corpus):
    expected = run_sql(Path(corpus), decontamination.BENCHMARK_OVERLAP_SQL)
    assert_same_rows(
        collect_rows(decontamination.benchmark_overlap(spark, corpus)), expected
    )


def test_contamination_requires_5_percent_overlap_and_13_word_match(spark):
    item_words = [f"q{n}" for n in range(20)]
    texts = [
        f"{' '.join(item_words[:13])} {generate_text(1, 247)}",
        f"{generate_text(2, 248)} {'-'.join(item_words[7:]).upper()}",
        " ".join(item_words[:12]),
        " ".join(item_words[12:] + item_words + item_words),
    ]
    overlap_df = decontamination.measure_overlap(
        make_table_df(spark, "documents", enumerate(texts)).coalesce(1),
        make_table_df(spark, "benchmark", [(7, " ".join(item_words))]),
    )
    assert collect_tuples(overlap_df) == [
        (0, 260, 13, [7], True),
        (1, 261, 13, [7], False),
        (2, 12, 0, [], False),
        (3, 48, 40, [7], True),
    ]


def test_rows_with_duplicate_or_null_ids_are_measured_separately(spark):
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", DUPLICATE_ID_DOCS)
    )
    benchmark_df = make_table_df(
        spark, "benchmark", [(1, generate_text(50, 15)), (None, generate_text(52, 14))]
    )
    assert collect_tuples(
        decontamination.measure_overlap(docs_df, with_clashing_columns(benchmark_df))
    ) == [
        (None, 0, 0, [], False),
        (None, 40, 14, [], True),
        (50, 40, 0, [], False),
        (50, 40, 15, [1], True),
        (50, 40, 15, [1], True),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    docs_df = make_table_df(spark, "documents", EDGE_CASE_DOCS)
    benchmark_df = make_table_df(spark, "benchmark", [])
    assert collect_tuples(
        decontamination.measure_overlap(docs_df, benchmark_df), "n_hit"
    ) == [(0,)] * len(EDGE_CASE_DOCS)
