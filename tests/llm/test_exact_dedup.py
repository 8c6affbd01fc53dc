"""Test exact deduplication against reference SQL and on rows only the final step distinguishes."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pytest

from leadlake.llm import exact_dedup
from tests.llm.support import (
    DUPLICATE_ID_DOCS,
    read_documents,
    ascii_lower,
    make_table_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, run_sql, collect_tuples


def test_exact_duplicates_match_sql_and_brute_force(spark, corpus):
    expected = run_sql(Path(corpus), exact_dedup.EXACT_DUPLICATES_SQL)
    actual = collect_rows(exact_dedup.exact_copies(spark, corpus))
    assert_same_rows(actual, expected)

    groups = defaultdict(list)
    for doc_id, text in read_documents(corpus):
        groups[ascii_lower(text)].append(doc_id)
    expected_by_id = {
        doc_id: (max(ids), len(ids)) for ids in groups.values() for doc_id in ids
    }
    assert {
        row["doc_id"]: (row["keep_id"], row["group_size"]) for row in actual
    } == expected_by_id


@pytest.mark.parametrize(("prefix_chars", "bitmap_words"), [(64, 1 << 20), (1, 1)])
def test_texts_differing_only_in_suffix_are_not_duplicates(
    spark, prefix_chars, bitmap_words
):
    hot_key_rows = [(n, "Same" if n % 2 else "sAME") for n in range(100)]
    shared_prefix_rows = [(n, "x" * 200 + str(n)) for n in range(100, 300)]
    docs_df = make_table_df(spark, "documents", hot_key_rows + shared_prefix_rows)
    result_df = exact_dedup.find_exact_duplicates(
        docs_df, (), prefix_chars, bitmap_words
    )
    assert collect_tuples(result_df) == [
        *((n, 99, 100, n == 99) for n, _ in hot_key_rows),
        *((n, n, 1, True) for n, _ in shared_prefix_rows),
    ]


def test_keeps_one_row_per_duplicate_group_without_python_udfs(spark, capsys):
    docs_df = with_clashing_columns(
        make_table_df(spark, "documents", [*DUPLICATE_ID_DOCS, (1, "")])
    )
    result_df = exact_dedup.find_exact_duplicates(docs_df, carry=["digest"])
    assert collect_tuples(result_df) == [
        (None, None, 1, True, "extra"),
        (None, 1, 2, False, "extra"),
        (1, 1, 2, True, "extra"),
        (50, 50, 1, True, "extra"),
        (50, 50, 2, False, "extra"),
        (50, 50, 2, True, "extra"),
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Window", capsys.readouterr().out)
